"""Tests for encoders, imputers and outlier scores against hand-computed values."""

from datetime import date, timedelta

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col

from tests.compare import as_tuples, assert_rows_equal, values
from tests.made_up import START, transactions
from tillwatch.features import cards, scores, statistics
from tillwatch.features.amount import AMOUNT_FEATURES, AmountFeatures
from tillwatch.features.fraud import FRAUD_FEATURES, FraudFeatures
from tillwatch.operators import encoders
from tillwatch.operators.balance import oversample, with_balanced_weights
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.moments import compute_group_moments
from tillwatch.plans import encoding
from tillwatch.schema import KEY, TIME, SchemaError
from tillwatch.sources.folders import Folder, get_current_version
from tillwatch.sources.tables import TEST, TRAIN, read_tables


def test_ordinal_encoding_uses_training_vocabulary_in_code_point_order(spark):
    train_df = transactions(spark, job=["\U0001f6d2", "b", "Ａ", "a", "b", None])
    test_df = transactions(spark, job=["b", "Ａ", "\U0001f6d2", "B", None])
    encoded_df = encoders.fit_vocabularies(train_df, ["job"]).attach_to(test_df)
    assert values(encoded_df, "job_code") == [1, 2, 3, None, None]


def test_null_key_is_count_encoded_but_not_mean_encoded(spark):
    train_df = transactions(spark, city=["a", "a", "b", None], amt=[1, 3, 5, 7])
    fitted = statistics.fit_amount_statistics(train_df, ["city"])
    test_df = fitted.attach_to(transactions(spark, city=["a", None, "z"]))
    assert values(test_df, encoders.encode_count("city")) == [2, 1, 0]
    assert values(test_df, encoders.encode_frequency("city", fitted)) == [
        0.5,
        0.25,
        None,
    ]
    assert values(test_df, encoders.encode_mean("city")) == [2, None, None]
    assert values(test_df, encoders.encode_mean("city", fallback=fitted)) == [2, 4, 4]


def test_out_of_fold_mean_excludes_own_fold(spark):
    train_df = transactions(
        spark, cc_num=[1, 1, 1, 1, 2], zip=[0, 0, 1, 2, 3], amt=[10, 20, 30, 60, 80]
    )
    fold = col("zip")
    global_stats = FittedStatistics({"overall_mean": 40.0})
    card_stats = encoders.fit_fold_means(train_df, "cc_num", "amt", fold)
    out_of_fold_mean = encoders.encode_out_of_fold_mean("cc_num", fold, global_stats)
    assert values(card_stats.attach_to(train_df), out_of_fold_mean) == [
        45,
        45,
        30,
        20,
        40,
    ]
    test_df = card_stats.attach_to(transactions(spark, cc_num=[1, 2, 9]))
    assert values(test_df, encoders.encode_mean("cc_num", global_stats)) == [30, 80, 40]


def test_robust_z_score_flags_outlier_missed_by_standard_z_score(spark):
    scored_df = scores.with_in_sample_scores(transactions(spark, amt=[1, 2, 3, 4, 100]))
    (row,) = as_tuples(scored_df.filter("amt = 100").select(*scores.GLOBAL_SCORES))
    assert row == pytest.approx((1.7883, 0, 65.4265, 1), abs=1e-4)


def test_zero_dispersion_uses_fallback_or_returns_null_score(spark):
    fitted = statistics.fit_amount_statistics(
        transactions(spark, amt=[5, 5, 5]), ["category"], medians=True
    )
    test_df = transactions(spark, amt=[9])
    columns = (*scores.GLOBAL_SCORES, "amt_z_cat")
    assert_rows_equal(
        scores.with_amount_scores(test_df, fitted).select(*columns),
        [(4.0, 1, 2.698, 0, None)],
    )
    assert_rows_equal(
        scores.with_amount_scores(test_df, fitted, None).select(*columns),
        [(None, 0, None, 0, None)],
    )


def test_group_moments_suppress_floating_point_error(spark):
    df = transactions(
        spark, cc_num=[1] * 49 + [2] * 3, amt=[0.1] * 49 + [0.1, 0.2, -0.3]
    )
    constant_group, zero_sum_group = sorted(
        compute_group_moments(df.repartition(7), ["cc_num"], "amt").collect()
    )
    assert (constant_group.mean, constant_group.std, zero_sum_group.mean) == (0.1, 0, 0)


def test_imputers_fall_back_to_defaults_for_invalid_medians(spark):
    zero_age_df = transactions(spark, dob=[date(2020, 1, 6)])
    assert statistics.fit_age_fill(zero_age_df).constants == {"age_fill": 40}
    assert statistics.fit_time_fill(
        transactions(spark, **{TIME: [None]})
    ).constants == {"unix_time_fill": 0}


def test_card_history_handles_tied_timestamps_and_window_boundary(spark):
    offsets = [0, 10, 10, 604_800, 604_811, 5_000_000]
    df = transactions(
        spark, **{TIME: [START + timedelta(seconds=offset) for offset in offsets]}
    )
    history_df = cards.with_card_features(df, cards.trailing_counts, cards.sequence)
    assert values(history_df, "count_7_days") == [0, 0, 1, 2, 0, 0]
    assert values(history_df, "count_30_days") == [0, 0, 1, 2, 3, 0]
    assert values(history_df, "time_since_last_transaction") == [
        0,
        10,
        0,
        604_790,
        11,
        4_395_189,
    ]


def test_single_class_has_unit_weight_and_is_not_oversampled(spark):
    df = transactions(spark, is_fraud=[0, 0, None, 2])
    assert values(with_balanced_weights(df, "is_fraud"), "weight") == [1, 1]
    assert values(oversample(df, "is_fraud"), "copy_no") == [1, 1]


@pytest.mark.parametrize(("ratio", "copies"), [(1, 23), (0.5, 11), (0.01, 1)])
def test_oversampled_copies_are_numbered_consecutively(spark, ratio, copies):
    oversampled_df = oversample(
        transactions(spark, is_fraud=[1] + [0] * 23), "is_fraud", ratio
    )
    assert sorted(values(oversampled_df.filter("is_fraud = 1"), "copy_no")) == list(
        range(1, copies + 1)
    )


def test_refit_replaces_stored_statistics(spark, awkward_dir, sample_dir, tmp_path):
    for data_dir in (awkward_dir, sample_dir):
        encoding.fit_amount_statistics(spark, data_dir, str(tmp_path))
    stored_stats = FittedStatistics.load(
        spark, get_current_version(Folder(spark, str(tmp_path))).path
    )
    assert stored_stats.constants["overall_n_rows"] == 10_000


@pytest.mark.parametrize(
    ("estimator", "features", "unknown"),
    [
        (AmountFeatures, AMOUNT_FEATURES, ["amt", "is_fraud"]),
        (FraudFeatures, FRAUD_FEATURES, ["is_fraud"]),
    ],
)
def test_saved_feature_pipeline_is_independent_of_targets_and_other_rows(
    spark, awkward_dir, tmp_path, estimator, features, unknown
):
    train_df, test_df = read_tables(spark, awkward_dir, TRAIN, TEST)
    model = Pipeline(stages=[estimator()]).fit(train_df)
    model.save(str(tmp_path / "model"))
    in_subset = col(KEY) < "8"
    subset_df = PipelineModel.load(str(tmp_path / "model")).transform(
        test_df.filter(in_subset).drop(*unknown)
    )
    all_rows = as_tuples(model.transform(test_df).select(KEY, *features))
    assert_rows_equal(
        subset_df.select(KEY, *features), [row for row in all_rows if row[0] < "8"]
    )


def test_fit_fails_fast_and_lists_missing_columns(spark):
    with pytest.raises(SchemaError, match="job, dob"):
        FraudFeatures().fit(transactions(spark, amt=[1]).drop("job", "dob"))
