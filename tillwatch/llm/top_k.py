"""Exact top-k inner product search, using distributed histograms to find each query's kth score.

Queries are broadcast in blocks of bounded size, and the corpus is never shuffled. For each block,
every pass scores all rows and aggregates one histogram per query. The bin containing the kth score
becomes the range of the next pass, until the bin width is 1. A final pass keeps the rows that score
at or above that threshold. Scores are recomputed rather than stored, since there is one for every
(query, row) pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from tillwatch.llm.cluster import materialize_table, iter_chunks, prepare_workers
from tillwatch.llm.columns import EMBEDDING, VEC_ID, seeded_uniform
from tillwatch.llm.seeded_order import with_exclusive_prefix_sum
from tillwatch.llm.words import places
from tillwatch.runtime import BROADCAST_BYTES, materialize, get_setting
from tillwatch.sources.folders import create_scratch_folder

# Below this squared norm, every score and every difference between two scores fits in a long.
MAX_SQUARED_LENGTH = 2.0**61

_MAX_EXACT_DOUBLE_INT = 2**53
_SCORE_BATCH_SIZE = 1 << 20
_SCORE_SENTINEL = -(2**62)
_MATCH_SCHEMA = f"query_id long, rank int, {VEC_ID} long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Compute floor(scale * x) for each component x cast to double. Null or non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < float("inf"), floor(x * scale)))


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, where `reach` is an upper bound on the absolute value of each query's scores."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray

    def scored(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of rows, yield its ids in ascending order and a score matrix with one row per query."""
        dtype = np.float64 if self.reach.max() < _MAX_EXACT_DOUBLE_INT else np.int64
        queries = self.vectors.astype(dtype)
        slice_size = max(1, _SCORE_BATCH_SIZE // len(self.ids))
        for chunk in (
            chunk.sort_by(VEC_ID) for batch in batches for chunk in iter_chunks(batch)
        ):
            for start in range(0, len(chunk), slice_size):
                rows = chunk.slice(start, slice_size)
                ids = rows[VEC_ID].to_numpy()
                vectors = _to_padded_matrix(rows[EMBEDDING], queries.shape[1])
                scores = (queries @ vectors.astype(dtype).T).astype(np.int64)
                scores[self.ids[:, None] == ids] = _SCORE_SENTINEL
                yield ids, scores


@dataclass(frozen=True)
class TopK:
    """Finds the top `k` rows per query, using `bins` bins per histogram and `block` queries at a time."""

    k: int = 5
    bins: int = 512
    block: int = 4096

    def __post_init__(self) -> None:
        if self.k < 1 or self.bins < 2 or self.block < 1:
            raise ValueError("k and block must be at least 1, and bins at least 2")

    def search(self, queries_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` for up to `k` top matches per query.

        Both inputs need a `vec_id` and an integer `embedding`; other columns are ignored. Rows with
        the query's own id are excluded, and ties are broken by the smaller id. Shorter vectors are
        zero-padded. Duplicate corpus rows are ranked individually, while queries are deduplicated by
        id, keeping the smallest vector. Rows with a null id, vector or component are dropped, as are
        vectors with a squared norm of at least `MAX_SQUARED_LENGTH`. Empty input returns no rows.
        """
        spark = corpus_df.sparkSession
        prepare_workers(spark)
        corpus_df = materialize_table(_filter_valid_vectors(corpus_df))
        max_norm = corpus_df.agg(sqrt(F.max("squared_length"))).first()[0] or 0.0

        candidates_df = corpus_df.select(VEC_ID, EMBEDDING)
        matches_path = create_scratch_folder(spark).path
        for block in self._blocks(queries_df, max_norm):
            broadcast_block = spark.sparkContext.broadcast(block)
            self._best(
                candidates_df,
                broadcast_block,
                self._kth_scores(candidates_df, broadcast_block),
            ).write.parquet(matches_path, mode="append")
            broadcast_block.destroy()
        return spark.read.schema(_MATCH_SCHEMA).parquet(matches_path)

    def _blocks(self, queries_df: DataFrame, max_norm: float) -> Iterator[_QueryBlock]:
        """Yield the queries in blocks small enough to broadcast.

        Queries are numbered and materialized in that order once, so reading a block skips all the others.
        """
        distinct_df = (
            _filter_valid_vectors(queries_df)
            .groupBy(VEC_ID)
            .agg(F.min(EMBEDDING).alias(EMBEDDING))
        )
        randomized_df = materialize(
            distinct_df.withColumns(
                {"queue": lit(0), "draw": seeded_uniform(0, VEC_ID)}
            )
        )
        n_queries, n_dims = randomized_df.agg(
            count("*"), greatest(F.max(size(EMBEDDING)), lit(1))
        ).first()
        block_size = max(
            1,
            min(
                self.block,
                get_setting(queries_df.sparkSession, BROADCAST_BYTES) // (8 * n_dims),
            ),
        )
        numbered_df = materialize_table(
            with_exclusive_prefix_sum(
                randomized_df, "queue", lit(1), [col(VEC_ID)], share=lit(1.0)
            )
        )
        for start in range(0, n_queries, block_size):
            block_table = (
                numbered_df.filter(col("before").between(start, start + block_size - 1))
                .select(VEC_ID, EMBEDDING)
                .toArrow()
            )
            ids = block_table[VEC_ID].to_numpy()
            vectors = _to_padded_matrix(block_table[EMBEDDING].combine_chunks(), n_dims)
            score_bounds = np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9)
            yield _QueryBlock(ids, vectors, np.ceil(score_bounds).astype(np.int64))

    def _kth_scores(
        self, corpus_df: DataFrame, block: Broadcast[_QueryBlock]
    ) -> np.ndarray:
        """Return each query's kth highest score, or its lowest if it has fewer than k scores."""
        lower_bounds = -block.value.reach
        widths = 2 * block.value.reach + 1
        descending_window = Window.partitionBy("query").orderBy(desc("bin"))
        while widths.max() > 1:
            widths = -(-widths // self.bins)
            counts_df = (
                self._histograms(corpus_df, block, lower_bounds, widths)
                .groupBy("query", "bin")
                .agg(F.sum("n").alias("n"))
            )
            cumulative_df = counts_df.withColumn(
                "above", F.sum("n").over(descending_window) - col("n")
            )
            kth_bins = (
                cumulative_df.filter(col("above") < self.k)
                .groupBy("query")
                .agg(F.min("bin"))
                .toArrow()
            )
            query_indices, bins = (column.to_numpy() for column in kth_bins.columns)
            lower_bounds[query_indices] += bins * widths[query_indices]
        return lower_bounds

    def _histograms(
        self,
        corpus_df: DataFrame,
        block: Broadcast[_QueryBlock],
        lower_bounds: np.ndarray,
        widths: np.ndarray,
    ) -> DataFrame:
        """Return per-task counts `n` by `query` and `bin`, with an overflow bin for scores above the range.

        The global kth score is at least the kth score of any subset of rows. A bin with k scores above
        it is therefore not emitted, and once a task detects such a bin, it stops adding scores to it.
        """

        def get_active_bin_mask(counts: np.ndarray) -> np.ndarray:
            return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1) < self.k

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(lower_bounds), self.bins + 1), np.int64)
            thresholds = lower_bounds
            for step, (_, scores) in enumerate(block.value.scored(batches), 1):
                query_indices, row_indices = np.divmod(
                    np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
                )
                bins = np.minimum(
                    (scores[query_indices, row_indices] - lower_bounds[query_indices])
                    // widths[query_indices],
                    self.bins,
                )
                np.add.at(counts.reshape(-1), query_indices * counts.shape[1] + bins, 1)
                # The thresholds rise more slowly over time, so only update them when the step is a power of two.
                if step.bit_count() == 1:
                    thresholds = lower_bounds + widths * get_active_bin_mask(
                        counts
                    ).argmax(axis=1)
            query_indices, bins = np.nonzero((counts > 0) & get_active_bin_mask(counts))
            yield pa.record_batch(
                {"query": query_indices, "bin": bins, "n": counts[query_indices, bins]}
            )

        return corpus_df.mapInArrow(build_histograms, "query long, bin long, n long")

    def _best(
        self,
        corpus_df: DataFrame,
        block: Broadcast[_QueryBlock],
        kth_scores: np.ndarray,
    ) -> DataFrame:
        def filter_by_threshold(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, scores in block.value.scored(batches):
                has_match = scores.max(axis=1) >= kth_scores
                query_ids = block.value.ids[has_match]
                scores = scores[has_match]
                thresholds = kth_scores[has_match, None]
                # Any number of rows may tie at the kth score, but only the k smallest ids can rank in the top k.
                is_tie = scores == thresholds
                query_indices, row_indices = np.nonzero(
                    (scores > thresholds) | (is_tie & (is_tie.cumsum(axis=1) <= self.k))
                )
                columns = {
                    "query_id": query_ids[query_indices],
                    VEC_ID: ids[row_indices],
                    "score": scores[query_indices, row_indices],
                }
                yield pa.record_batch(columns)

        matches_df = corpus_df.mapInArrow(
            filter_by_threshold, f"query_id long, {VEC_ID} long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), VEC_ID)
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), VEC_ID, "score"
        ).filter(col("rank") <= self.k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col(VEC_ID).cast("long"), col(EMBEDDING).cast("array<long>"))
    squared_norm = aggregate(
        EMBEDDING, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms_df = typed_df.withColumn("squared_length", squared_norm)
    return with_norms_df.filter(
        col(VEC_ID).isNotNull() & (col("squared_length") < MAX_SQUARED_LENGTH)
    )


def _to_padded_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert the vectors to a matrix, truncating or zero-padding each to `n_dims` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = values[places(lengths) < n_dims]
    return matrix
