"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from tests.measure import measured
from tillwatch.operators.correlation import spearman
from tillwatch.operators.repair import repair_estimates
from tillwatch.plans import encoding, feature_tables, patterns, profiling
from tillwatch.runtime import BROADCAST_BYTES, HOT_KEY_ROWS
from tillwatch.sources.tables import FEED, TRAIN, read_table
from tillwatch.streaming import velocity


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    patterns.monthly_category_spend(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<trans_date_trans_time:timestamp_ntz,category:string,amt:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trans_date_trans_time,2019", plan
    )


@pytest.mark.parametrize(
    "query", [feature_tables.fraud_features, feature_tables.amount_features_score]
)
def test_features_with_small_lookups_avoid_shuffles_python_udfs_and_training_scans(
    spark, sample_dir, query
):
    features_df = query(spark, sample_dir)
    assert count_shuffles(features_df) == 0
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(features_df))
    assert all(file.endswith("txn_test.parquet") for file in features_df.inputFiles())


def test_lookup_above_size_threshold_is_not_broadcast(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    assert "Broadcast" not in get_physical_plan(
        encoding.out_of_fold_card_mean(session, sample_dir)
    )


def test_all_card_windows_share_one_shuffle(spark, sample_dir):
    assert count_shuffles(feature_tables.behavioural_features(spark, sample_dir)) == 1


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (feature_tables.behavioural_features, 5),
        (feature_tables.card_trailing_counts, 3),
    ],
)
def test_hot_card_scans_are_bounded_and_other_cards_share_one_shuffle(
    spark, sample_dir, query, scans
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "500")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    n_rows = read_table(spark, sample_dir, TRAIN).count()
    with measured(spark) as metrics:
        features_df = query(session, sample_dir)
        plan = get_physical_plan(features_df)
        features_df.write.format("noop").mode("overwrite").save()
    assert "Union" in plan and plan.count("REPARTITION_BY_COL") == 1
    assert n_rows <= sum(metrics.read) <= scans * n_rows


def test_amount_training_features_need_at_most_four_scans(spark, sample_dir):
    with measured(spark) as metrics:
        n_rows = len(feature_tables.amount_features_train(spark, sample_dir).toArrow())
    assert n_rows <= sum(metrics.read) <= 4 * n_rows


def test_ranking_shuffles_distinct_values_twice(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "500")
    df = session.range(5000).selectExpr(
        "id", "sin(id) AS x", "cos(id) AS z", "int(id % 2) AS y"
    )
    with measured(spark) as metrics:
        spearman(df, [("x", "y"), ("z", "y")], row_id="id").collect()
    assert [size for size in metrics.shuffled if size > 1000] == [10_000] * 2


def test_repair_shuffles_only_merchants_with_invalid_estimates(spark):
    columns = (
        "id",
        "id % 5 AS category",
        "id % 50 AS merchant",
        "id AS city",
        "double(id) AS amt",
    )
    df = spark.range(5000).selectExpr(*columns)
    with measured(spark) as metrics:
        repaired_df = repair_estimates(
            df, "amt", ["category", "merchant", "city"], row_id="id"
        )
        assert repaired_df.filter("id = 0").first().amt == 2500
    assert 100 <= max(metrics.shuffled) < 1000


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_distinct_counts,
        profiling.approx_amount_quantiles,
        profiling.approx_frequent_values,
    ],
)
def test_sketches_use_two_level_merge_without_coalescing_scan(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Coalesce" not in plan
    assert re.search(
        r"Exchange hashpartitioning\((slot|level)(?s:.*)Exchange hashpartitioning\(.*relay",
        plan,
    )


def test_top_values_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(profiling.top_values(spark, sample_dir)),
    )


def test_card_velocity_applies_group_limit_before_shuffle(spark, sample_dir, tmp_path):
    job = velocity.CardVelocity(spark, str(tmp_path))
    batch_df = job._prepare(read_table(spark, sample_dir, FEED))
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(
            velocity._get_last_two_transactions(batch_df, job._cards.read())
        ),
    )


def test_empty_histogram_bins_are_not_generated_per_input_row(spark, sample_dir):
    assert not re.search(
        r"Filter .*sequence\(",
        get_physical_plan(profiling.numeric_histograms(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [feature_tables.fraud_features, feature_tables.amount_features_train]
)
def test_codegen_for_widest_projections_stays_within_jit_method_limit(
    spark, sample_dir, capsys, query
):
    features_df = query(spark, sample_dir)
    features_df.collect()
    features_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000
