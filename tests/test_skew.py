"""Tests that lookups, running totals and windows match brute-force results and split hot keys across partitions."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from tests.compare import assert_rows_equal
from tests.made_up import create_df
from tillwatch.operators.lookups import Lookup, join_lookups, find_hot_keys
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.quantiles import (
    Distribution,
    compute_column_quantiles,
    rank_bucket,
)
from tillwatch.operators.windows import SkewAwareWindows

SCHEMA = "id int, key string, at bigint"


@pytest.fixture(scope="module")
def events():
    """Return skewed rows: half share the same key and timestamp, and a third have a null key."""
    rng = random.Random(1)
    rows = [("hot", 50)] * 300 + [(None, rng.randrange(100)) for _ in range(200)]
    rows += [
        (rng.choice(["hot", "a", "b", "c"]), rng.randrange(100)) for _ in range(100)
    ]
    rng.shuffle(rows)
    return [(index, *row) for index, row in enumerate(rows)]


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_only_keys_above_skew_threshold_are_hot(spark, strained, events):
    assert_rows_equal(
        find_hot_keys(create_df(strained, SCHEMA, events), ["key"]),
        [("hot", 3), (None, 2)],
    )
    assert find_hot_keys(create_df(strained, SCHEMA, events), ["id"]) is None
    assert find_hot_keys(create_df(spark, SCHEMA, events), ["key"]) is None


def test_join_lookups_performs_null_safe_left_join(either, events):
    sizes = {"hot": 1, "a": 2, None: 3, "unused": 4}
    names = {"hot": "H", "b": "B"}
    joined_df = join_lookups(
        create_df(either, SCHEMA, events),
        Lookup.of(create_df(either, "key string, size int", sizes.items()), ["key"]),
        Lookup.of(create_df(either, "key string, name string", names.items()), ["key"]),
        row_id="id",
    )
    assert_rows_equal(
        joined_df, [(*row, sizes.get(row[1]), names.get(row[1])) for row in events]
    )


def test_non_broadcast_lookup_splits_hot_key_across_partitions(strained):
    df = strained.range(4000).withColumn("key", least("id", lit(400)))
    lookup = Lookup.of(
        strained.range(401).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert max_partition_share(join_lookups(df, lookup, row_id="id")) < 0.6


def test_lookup_size_includes_string_bytes(spark):
    short_lookup, long_lookup = (
        Lookup.of(create_df(spark, "key string", [("é" * n,)]), ["key"])
        for n in (1, 501)
    )
    assert long_lookup.size_bytes - short_lookup.size_bytes == 1000


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_totals_match_brute_force(either, events, groups):
    def sum_before(row, end_index):
        return sum(
            at
            for index, key, at in events
            if index < end_index and (not groups or key == row[1])
        )

    expected = [
        (*row, sum_before(row, row[0]), sum_before(row, len(events))) for row in events
    ]
    assert_rows_equal(
        with_running_totals(create_df(either, SCHEMA, events), groups, ["id"], ["at"]),
        expected,
    )


def test_skew_aware_windows_match_brute_force(either, events):
    windows = (
        SkewAwareWindows.over(create_df(either, SCHEMA, events), "key", "id")
        .aggregate({"tied": count("*")}, by=["at"])
        .trailing_counts("at", {"same": 0, "near": 7})
        .sequence("at", ["id"])
    )

    def build_expected_row(index, key, at):
        key_rows = sorted(
            (other_at, other_id)
            for other_id, other_key, other_at in events
            if other_key == key
        )
        preceding = key_rows[: key_rows.index((at, index))]
        counts = [
            sum(other_at >= at - span for other_at, _ in preceding) for span in (0, 7)
        ]
        previous = {"id": preceding[-1][1]} if preceding else None
        return (
            index,
            key,
            at,
            sum(row[0] == at for row in key_rows),
            *counts,
            len(preceding) + 1,
            previous,
        )

    assert_rows_equal(windows.result(), [build_expected_row(*row) for row in events])


def test_windows_split_hot_key_across_partitions_when_all_timestamps_tie(strained):
    df = strained.range(4000).selectExpr("id", "least(id, 400) AS key", "0L AS at")
    windows = SkewAwareWindows.over(df, "key", "id").sequence("at", ["id"])
    assert max_partition_share(windows.result()) < 0.6


@pytest.mark.loses_executor
def test_results_are_unchanged_after_shuffle_file_loss(strained, events):
    df = create_df(strained, SCHEMA, events)
    count_lookup = Lookup.of(df.groupBy("key").count(), ["key"])
    windows = SkewAwareWindows.over(
        join_lookups(df, count_lookup, row_id="id"), "key", "id"
    )
    result_df = windows.sequence("at", ["id"]).result()
    expected = sorted(result_df.collect())

    shuffle_files = list(
        Path(strained.conf.get("spark.local.dir")).glob("blockmgr-*/*/shuffle_*")
    )
    for file in shuffle_files:
        file.unlink(missing_ok=True)
    assert shuffle_files
    assert sorted(result_df.collect()) == expected


def test_quantile_interpolation_matches_numpy(either, events):
    probabilities = (0, 0.01, 0.3333, 0.5, 0.99, 1)
    values = np.array([at for _, _, at in events])
    distribution = Distribution.of(create_df(either, SCHEMA, events), "at", ["key"])
    assert distribution.quantiles(*probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )
    assert distribution.around(20).quantiles(0.2) == pytest.approx(
        [np.quantile(abs(values - 20), 0.2)]
    )
    keys = {key for _, key, _ in events}
    medians = [
        (key, float(np.median([at for _, row_key, at in events if row_key == key])))
        for key in keys
    ]
    assert_rows_equal(distribution.quantiles_by(["key"], {"median": 0.5}), medians)


@pytest.mark.parametrize("size", [7, 2_002, 30_000])
def test_column_quantiles_remain_exact_with_bracketing(either, size):
    rng = np.random.default_rng(size)
    columns = {
        "unique": rng.lognormal(size=size),
        "ascending": np.arange(size) ** 2.0,
        "two_halves": np.arange(size) // (size // 2) * 10.0,
        "mostly_null": np.where(np.arange(size) < 4, rng.normal(size=size), np.nan),
    }
    df = create_df(
        either, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    quantiles = {"max": 1, "min": 0, "low": 0.25, "median": 0.5, "next": 0.501}
    result_df = compute_column_quantiles(
        df.repartition(5), {name: col(name) for name in columns}, quantiles
    )
    probabilities = list(quantiles.values())
    assert_rows_equal(
        result_df,
        [
            (name, *np.nanquantile(values, probabilities).tolist())
            for name, values in columns.items()
        ],
    )


def test_quantiles_are_none_when_all_values_are_null_or_nan(either):
    df = create_df(either, "x double", [(None,), (float("nan"),)])
    assert Distribution.of(df, "x").quantiles(0.5) == (None,)


def test_equal_values_share_a_rank_bucket(strained, events):
    df = create_df(strained, SCHEMA, [*events, (-1, "a", None)])
    expected = [
        (at, 10 * sum(row[2] < at for row in events) // len(events))
        for _, _, at in events
    ]
    assert_rows_equal(df.select("at", rank_bucket(df, "at")), [*expected, (None, None)])
