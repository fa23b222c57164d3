"""Corpus-wide exact substring deduplication using fixed-block anchors.

1. Split each text into non-overlapping blocks of half a window, so that every window contains a
   complete block. These blocks are the anchors of the index.
2. Probe the index with every word n-gram of the same length. An anchor that matches only itself
   is not part of any repeat.
3. Extend each matched anchor left and right into every possible window. A window is a confirmed
   duplicate if a window extended from another match has the same words.
4. Merge overlapping or adjacent duplicate windows into maximal spans.

Matches are never compared pairwise, so the cost is linear rather than quadratic in the number of
documents that share a passage. Probes compare 64-bit hashes, since a false positive only costs
time; extended windows compare 128-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, struct

from tillwatch.llm.cluster import apply_chunked_udf, checkpoint_and_clean_shuffles
from tillwatch.llm.columns import CONTENT_KEY, DOC_ID, TEXT, content_key, sanitized_text
from tillwatch.llm.singletons import KeyBatch, ShardRouter
from tillwatch.llm.words import TokenizedBatch, offsets, splitmix64_mix
from tillwatch.runtime import get_shuffle_partitions

# Odd multipliers for the rolling hashes, one per 64-bit lane.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_CLEANED_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class RepeatRemover:
    """Removes every word covered by a sequence of `window` words that also occurs at another position.

    All occurrences are removed, including the first one and repeats within a single document.
    Duplicates are detected on the original input. Words are split on ASCII whitespace and compared
    without normalization. Each index shard covers `shard_bytes` of text, and a task writes to at
    most `max_fan_out` shards; neither setting affects the result.
    """

    window: int = 35
    shard_bytes: int = 8 * 1024 * 1024
    max_fan_out: int = 1024

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_bytes < 1 or self.max_fan_out < 2:
            raise ValueError(
                "window and shard_bytes must be at least 1, and max_fan_out at least 2"
            )

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete block."""
        return (self.window + 1) // 2

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the deduplicated `text`, `n_words`, `n_removed` and `repeats` for each row.

        Remaining words are joined with a single space. `repeats` lists the removed spans by word
        position, from `start` (inclusive) to `end` (exclusive). A null text has no words, and no
        words are removed from a text shorter than a window. Repeated rows count as duplicates of
        each other; ids may be null or non-unique. Other columns are ignored, and empty input
        returns no rows.
        """
        spark = docs.sparkSession
        total_bytes = docs.agg(F.sum(octet_length(TEXT))).first()[0] or 0
        n_partitions = get_shuffle_partitions(spark)
        n_shards = n_partitions * max(
            1, math.ceil(total_bytes / self.shard_bytes / n_partitions)
        )
        anchor_router, window_router = (
            ShardRouter.at_least(n_shards, lanes, self.max_fan_out) for lanes in (1, 2)
        )

        texts_df = docs.select(DOC_ID, *content_key(), sanitized_text().alias(TEXT))
        unique_anchors_df = checkpoint_and_clean_shuffles(
            _collect_positions_by_document(
                anchor_router.singletons(texts_df, self._anchors_and_probes), "missed"
            )
        )
        probed_df = texts_df.join(
            unique_anchors_df.hint("merge"), list(CONTENT_KEY), "left"
        )
        unique_windows_df = _collect_positions_by_document(
            window_router.singletons(probed_df, self._extensions), "failed"
        )
        verified_df = probed_df.join(
            unique_windows_df.hint("merge"), list(CONTENT_KEY), "left"
        )
        cleaned = apply_chunked_udf(
            spark, self._cleaned, _CLEANED_SCHEMA, struct(TEXT, "missed", "failed")
        )
        return verified_df.select(DOC_ID, cleaned.alias("cleaned")).select(
            DOC_ID, "cleaned.*"
        )

    def _anchors_and_probes(self, chunk: pa.RecordBatch) -> KeyBatch:
        words = TokenizedBatch.of(chunk[TEXT])
        hashes = _rolling_hashes(words, self.block, lanes=1)
        in_bounds = _window_fits(words, self.block)
        is_anchor = words.positions % self.block == 0
        anchors = np.flatnonzero(in_bounds & is_anchor)
        return KeyBatch(
            hashes[anchors],
            _word_locations(chunk, words, anchors),
            hashes[in_bounds & ~is_anchor],
        )

    def _extensions(self, chunk: pa.RecordBatch) -> KeyBatch:
        words = TokenizedBatch.of(chunk[TEXT])
        starts = np.flatnonzero(self._extends_a_hit(words, chunk["missed"]))
        hashes = _rolling_hashes(words, self.window, lanes=2)[starts]
        return KeyBatch(hashes, _word_locations(chunk, words, starts), hashes[:0])

    def _extends_a_hit(
        self, words: TokenizedBatch, unique_anchors: pa.Array
    ) -> np.ndarray:
        """Return a mask of the words that start a window whose first anchor was matched."""
        is_candidate = _window_fits(words, self.window)
        starts = np.flatnonzero(is_candidate)
        is_candidate[starts] = ~_position_mask(words, unique_anchors)[
            starts + -words.positions[starts] % self.block
        ]
        return is_candidate

    def _cleaned(self, chunk: pa.StructArray) -> pa.StructArray:
        words = TokenizedBatch.of(chunk.field(TEXT))
        is_duplicate_start = self._extends_a_hit(
            words, chunk.field("missed")
        ) & ~_position_mask(words, chunk.field("failed"))
        cumulative_starts = np.cumsum(
            np.concatenate([np.zeros(self.window, bool), is_duplicate_start])
        )
        is_removed = (
            cumulative_starts[self.window :] > cumulative_starts[: -self.window]
        )

        n_removed = np.bincount(words.owners[is_removed], minlength=words.n_texts)
        remaining_words = words.vocabulary.cast(pa.string()).take(
            words.codes[~is_removed]
        )
        text = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets(words.counts - n_removed), remaining_words
            ),
            " ",
        )
        fields = [text, words.counts, n_removed, _runs(words, is_removed)]
        return pa.StructArray.from_arrays(
            fields, [TEXT, "n_words", "n_removed", "repeats"]
        )


def _collect_positions_by_document(
    locations_df: DataFrame, output_col: str
) -> DataFrame:
    """Collect positions into one list per document. The list size is bounded by the document length."""
    return (
        locations_df.repartition(*CONTENT_KEY)
        .groupBy(*CONTENT_KEY)
        .agg(collect_list("position").alias(output_col))
    )


def _window_fits(words: TokenizedBatch, length: int) -> np.ndarray:
    return words.positions + length <= words.counts[words.owners]


def _rolling_hashes(words: TokenizedBatch, length: int, lanes: int) -> np.ndarray:
    """Compute polynomial hashes of the `length`-word window starting at each word.

    Values are undefined where the window extends past the end of its text.
    """
    n_words = len(words.codes)
    hashes = np.zeros((n_words, lanes), np.uint64)
    for lane, (digests, base) in enumerate(zip(words.digests().T, _HASH_BASES[:lanes])):
        powers, inverse_powers = (
            np.full(n_words, factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(digests[words.codes] * powers)]
        )
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        hashes[: len(window_sums), lane] = splitmix64_mix(
            window_sums * inverse_powers[: len(window_sums)]
        )
    return hashes


def _word_locations(
    chunk: pa.RecordBatch, words: TokenizedBatch, word_indices: np.ndarray
) -> np.ndarray:
    row_indices = words.owners[word_indices]
    return np.column_stack(
        [
            *(chunk[name].to_numpy()[row_indices] for name in CONTENT_KEY),
            words.positions[word_indices],
        ]
    )


def _position_mask(words: TokenizedBatch, positions: pa.Array) -> np.ndarray:
    """Return a mask of the words whose position appears in their text's `positions` list."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    mask = np.zeros(len(words.codes), bool)
    mask[
        np.repeat(offsets(words.counts)[:-1], counts) + positions.flatten().to_numpy()
    ] = True
    return mask


def _runs(words: TokenizedBatch, mask: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive words selected by `mask` in each text."""
    is_continuation = mask & np.roll(mask, 1) & (words.positions > 0)
    is_first = mask & ~is_continuation
    is_last = mask & ~np.roll(is_continuation, -1)
    spans = pa.StructArray.from_arrays(
        [words.positions[is_first], words.positions[is_last] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        offsets(np.bincount(words.owners[is_first], minlength=words.n_texts)), spans
    )
