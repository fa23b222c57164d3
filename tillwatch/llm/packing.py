"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Best fit depends only on lengths, and the number of distinct lengths is bounded by the sequence
capacity. Spark therefore counts the pieces of each length, the driver packs that histogram, and
each piece is assigned a position from its rank among pieces of the same length. The result matches
a single best-fit decreasing run over the whole corpus, avoiding the waste of per-shard packing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    struct,
    when,
)

from tillwatch.llm.cluster import materialize_table, map_chunks
from tillwatch.llm.columns import (
    DOC_ID,
    ROW_STRUCT,
    TEXT,
    seeded_uniform,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.seeded_order import with_exclusive_prefix_sum
from tillwatch.llm.tokens import Tokenizer
from tillwatch.llm.words import pack_binary_array, places


class Placement(NamedTuple):
    """Assigns `pieces` of one `length`, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity with a segment tree.

    A leaf stores its capacity while any sequence has that much free space; an internal node stores
    the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Add a range of sequences that each have `free_space` tokens remaining."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a range with the least free space that fits `length`, in logarithmic time."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements given the number of pieces of each length.

    A sequence that receives a piece becomes the best fit for the next piece of that length, so whole
    ranges of sequences are filled in one step. Each length adds at most two ranges, so the number of
    placements is bounded by the capacity, regardless of the number of pieces.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            free_space, sequence_ids = open_sequences.take_tightest(length) or (
                capacity,
                range(n_sequences, n_sequences + remaining),
            )
            per_sequence = min(free_space // length, remaining)
            filled_ids = sequence_ids[: remaining // per_sequence]
            if free_space == capacity:
                n_sequences += len(filled_ids)
            else:
                open_sequences.add(free_space, sequence_ids[len(filled_ids) :])
            open_sequences.add(free_space - per_sequence * length, filled_ids)
            yield Placement(
                length,
                length_counts[length] - remaining,
                per_sequence * len(filled_ids),
                sequence_ids[0],
                per_sequence,
                capacity - free_space,
            )
            remaining -= per_sequence * len(filled_ids)


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, and only the first piece may be shorter. `ids`
    holds little-endian unsigned 32-bit token ids. A null or empty text yields one piece containing
    only the end token. Each row is treated as a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """

    def tokenize_and_split(chunk: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_lengths = tokenizer.encode(chunk[TEXT])
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = places(piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        return pa.record_batch(
            {
                DOC_ID: chunk[DOC_ID].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": pack_binary_array(
                    token_ids.astype("<u4", copy=False), ends - starts
                ),
            }
        )

    schema = f"{docs.select(DOC_ID).schema.toNullable().toDDL()}, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select(DOC_ID, sanitized_text().alias(TEXT)), tokenize_and_split, schema
    )


def pack(pieces_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, without gaps.

    `pieces_df` requires `doc_id`, `piece` and a `length` from 1 to `capacity`. All input columns are
    preserved, except that `sequence_id` and `offset` are overwritten. Pieces of equal length are placed
    in a random order determined by `seed`. Duplicate rows are each placed, and empty input returns no rows.
    """
    sort_key = seeded_uniform(seed, DOC_ID, "piece")
    keyed_df = materialize_table(
        pieces_df.select(
            col("length").cast("long"),
            sort_key.alias("draw"),
            struct("*").alias(ROW_STRUCT),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    total = max(1, sum(length_counts.values()))
    length_fractions = [
        length_counts.get(length, 0) / total for length in range(capacity + 1)
    ]
    fraction = from_json(lit(str(length_fractions)), "array<double>")[col("length")]
    ranked_df = with_exclusive_prefix_sum(
        keyed_df,
        "length",
        lit(1),
        [col(ROW_STRUCT)[DOC_ID], col(ROW_STRUCT)["piece"]],
        fraction,
    )

    placements = np.array(
        list(best_fit_decreasing(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    placements_df = pieces_df.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )
    packed_df = (
        ranked_df.join(broadcast(placements_df), "length")
        .withColumn("turn", col("before") - col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            ROW_STRUCT,
            "first_sequence + turn div per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )
    return unpack_row_struct(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", DOC_ID, "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts")[DOC_ID].alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
