"""Tests for tokenization, caching, sampling, prefix sums, tiled joins and connected components."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, connected_components
from tests.made_up import create_df
from tillwatch.llm.cluster import iter_chunks
from tillwatch.llm.columns import seeded_uniform
from tillwatch.llm.components import component_ids
from tillwatch.llm.sampling import TrainingSample
from tillwatch.llm.seeded_order import with_exclusive_prefix_sum
from tillwatch.llm.tiles import tiled_join
from tillwatch.llm.words import WordCache, TokenizedBatch


def test_tokenization_of_sliced_array_splits_only_on_ascii_whitespace():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [" x\x1cy  z\x85w ", "last"]
    batch = TokenizedBatch.of(pa.array(["skipped text", *texts])[1:])
    actual = list(zip(batch.owners, batch.vocabulary.take(batch.codes).to_pylist()))
    assert actual == [
        (doc_index, word)
        for doc_index, text in enumerate(texts)
        for word in re.findall("[^ \t-\r]+", text)
    ]


def test_chunking_preserves_rows_in_order_and_limits_multi_row_chunk_size():
    texts = pa.array(["x" * size for size in (5, 900, 5, 5, 0, 60, 60, 5)])
    chunks = list(iter_chunks(texts, 100))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)


def test_word_cache_returns_correct_results_after_eviction():
    rng, cache_misses = random.Random(0), Counter()

    def to_uppercase(words):
        cache_misses["words"] += len(words)
        return pc.utf8_upper(words)

    cache = WordCache(to_uppercase, limit=1500)
    for _ in range(30):
        words = [f"word{number}" for number in rng.sample(range(100), 40)]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert 100 < cache_misses["words"] < 30 * 40


def test_training_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [f"text number {number:04d}" for number in range(400)] + ["x" * 5000]
    )
    labels = spark.range(401).selectExpr("id AS doc_id", "int(id >= 390) AS label")
    count_limited_df = TrainingSample(max_documents=50, max_characters=10_000).draw(
        docs, labels
    )
    class_counts = dict(as_tuples(count_limited_df.groupBy("label").count()))
    assert 30 <= class_counts[0] <= 50 and class_counts[1] == 11

    size_limited_sampler = TrainingSample(max_documents=50, max_characters=320)
    sampled_rows = as_tuples(size_limited_sampler.draw(docs, labels))
    assert Counter(label for _, label, _ in sampled_rows) == {0: 20, 1: 10}
    assert_rows_equal(
        size_limited_sampler.draw(docs.coalesce(1), labels.repartition(5)), sampled_rows
    )


def test_prefix_sum_splits_skewed_group_across_partitions(strained):
    df = strained.range(3000).select(
        "id", least("id", lit(5)).alias("group"), seeded_uniform(1, "id").alias("draw")
    )
    group_fraction = when(col("group") == 5, 1.0).otherwise(0.001)
    prefix_sums_df = with_exclusive_prefix_sum(
        df, "group", col("id"), [col("id")], group_fraction
    )
    actual = as_tuples(
        prefix_sums_df.select("draw", "group", "id", "before", spark_partition_id())
    )
    running_totals = Counter()
    for _, group, weight, prefix_sum, _ in sorted(actual):
        assert prefix_sum == running_totals[group]
        running_totals[group] += weight
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.6 * len(actual)


def test_tiled_join_emits_each_pair_once_and_splits_hot_key_across_partitions(either):
    df = either.range(210).select(least("id", lit(10)).alias("cell"), "id")
    joined_df = tiled_join(
        df.filter("id > 0").toDF("cell", "a"),
        df.toDF("cell", "b"),
        "cell",
        tile_rows=25,
    )
    actual = as_tuples(joined_df.select("a", "b", spark_partition_id()))
    expected = [
        (a, b) for a in range(1, 210) for b in range(210) if min(a, 10) == min(b, 10)
    ]
    assert sorted((a, b) for a, b, _ in actual) == expected
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.5 * len(actual)


def test_connected_components_of_chain_star_and_cycle(either):
    chain = [(n, n + 1) for n in range(12)]
    star = [(150, n) for n in range(100, 200)]
    edges = [*chain, *star, (300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    nodes = either.range(500).selectExpr("id AS node", "id AS first_id")
    connected_nodes = {node for edge in edges for node in edge} - {400}
    expected = connected_components(connected_nodes, edges[:-1])
    assert_rows_equal(
        component_ids(nodes, create_df(either, "a bigint, b bigint", edges)),
        expected.items(),
    )


def test_converged_components_stay_separate_while_long_chain_contracts(either):
    pairs = [(100, 101), (102, 103), (104, 105)]
    edges = [*pairs, *((node, node + 1) for node in range(12))]
    nodes = either.range(106).selectExpr("id AS node", "id AS first_id")
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        component_ids(nodes, create_df(either, "a bigint, b bigint", edges)),
        expected.items(),
    )
