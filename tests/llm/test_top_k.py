"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import embeddings
from tillwatch.llm.top_k import TopK, quantize

INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan, 1.0]),
    (930, [-math.inf]),
    (None, [1.0]),
    (940, [1e30]),
]


def search(spark, rows, settings):
    df = embeddings(spark, rows).withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return settings.search(df.filter("vec_id % 10 = 0"), df)


def brute_force_top_k(rows, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in dict(quantized).items():
        if query_id % 10 == 0:
            candidates = (row for row in quantized if row[0] != query_id)
            scores = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            ]
            for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
                yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "settings",
    [TopK(), TopK(k=3, bins=16, block=20)],
    ids=["default", "many passes and blocks"],
)
def test_handles_ties_duplicates_and_edge_case_vectors(spark, settings):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.gauss(0, 0.5) for _ in range(4)]) for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, [1.0, 1.0, -1.0, 0.5]) for vec_id in range(200, 300)]
    rows += [
        (300, [0.0] * 4),
        (310, []),
        (320, [2.0]),
        (321, [0.5] * 9),
        rows[30],
        rows[31],
    ]
    assert_rows_equal(
        search(spark, rows + INVALID_VECTORS, settings),
        brute_force_top_k(rows, settings.k),
    )


def test_top_k_is_exact_when_a_partition_is_scored_in_batches(spark):
    vectors = np.random.default_rng(1).integers(-40, 40, (3000, 3))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = [
        (query_id, rank + 1, int(vec_id), int(scores[query_id, vec_id]))
        for (query_id, rank), vec_id in np.ndenumerate(top_ids)
    ]
    df = embeddings(spark, enumerate(vectors.astype(float).tolist())).coalesce(1)
    assert sorted(as_tuples(TopK().search(df, df))) == expected


def test_scores_beyond_double_precision_are_exact_with_fewer_than_k_candidates(spark):
    rows = [
        (0, [4e6, 1 / 256]),
        (1, [4e6, 1 / 256]),
        (2, [4e6, 2 / 256]),
        (3, [-4e6, 0.0]),
    ]
    assert_rows_equal(search(spark, rows, TopK(bins=4096)), brute_force_top_k(rows, 5))


def test_query_without_candidates_returns_no_rows(spark):
    assert search(spark, [(0, [1.0]), *INVALID_VECTORS], TopK()).isEmpty()
