"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    struct,
)

from tillwatch.llm.cluster import apply_chunked_udf
from tillwatch.llm.columns import (
    CONTENT_KEY,
    DOC_ID,
    ROW_STRUCT,
    content_key,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.components import component_ids
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import materialize

BITS = 64
MAX_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within a Hamming distance of `max_distance`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, including repeated shingles. Words are split on ASCII whitespace, and only A-Z are
    lowercased. A text shorter than a shingle is treated as a single shingle. Null and empty texts
    have fingerprint 0 and are matched like any other text.

    The fingerprint is split into `segments`, each with its own hash table. A bucket with more than
    `crowd` distinct fingerprints is considered skewed and skips pairwise comparison. Its members
    look up every possible fingerprint within the distance instead, which finds the same matches
    at a fixed cost per member.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowd: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
        if not 1 <= self.segments <= BITS or self.shingle_words < 1:
            raise ValueError(
                f"segments must be from 1 to {BITS}, and shingle_words at least 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` for each row.

        `component_id` is the smallest id in the row's connected component, and is null only if all
        ids in the component are null. Repeated rows count as duplicates of each other. Other columns
        are ignored, and empty input returns no rows.
        """
        return self._grouped(docs).select(
            DOC_ID, col("node").alias("fingerprint"), "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        If several rows share that id, or all ids are null, one row is kept per fingerprint.
        """
        min_id_df = self._grouped(docs).filter(
            col(DOC_ID).eqNullSafe(col("component_id"))
        )
        canonical_keys_df = min_id_df.groupBy("id_hash", "node").agg(
            F.min("text_hash").alias("text_hash")
        )
        distinct_df = docs.select(
            *content_key(), struct("*").alias(ROW_STRUCT)
        ).dropDuplicates(CONTENT_KEY)
        return unpack_row_struct(distinct_df.join(canonical_keys_df, list(CONTENT_KEY)))

    def links(self, nodes_df: DataFrame) -> DataFrame:
        """Return all pairs (`a`, `b`) within `max_distance` among the distinct fingerprints in column `node`."""
        bucket_sizes_df = self._probes(nodes_df, 0).groupBy("segment", "bucket").count()
        skewed_buckets = Lookup.of(
            bucket_sizes_df.filter(col("count") > self.crowd), ["segment", "bucket"]
        )
        if not skewed_buckets.size_bytes:
            return self._table_matches(nodes_df)

        flagged_df = nodes_df.select("node", lit(False).alias("crowded"))
        for segment, bits in enumerate(self._segment_bits()):
            segment_buckets_df = skewed_buckets.table.filter(col("segment") == segment)
            keyed_df = flagged_df.withColumn("bucket", _masked_fingerprint(bits))
            joined_df = join_lookups(
                keyed_df,
                replace(skewed_buckets, table=segment_buckets_df, keys=("bucket",)),
                row_id="node",
            )
            flagged_df = joined_df.selectExpr(
                "node", "crowded OR count IS NOT NULL AS crowded"
            )
        flagged_df = materialize(flagged_df)
        unskewed_matches_df = self._table_matches(flagged_df.filter("NOT crowded"))
        return unskewed_matches_df.unionByName(
            self._ball_matches(flagged_df.filter("crowded"), nodes_df)
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        fingerprint = apply_chunked_udf(
            docs.sparkSession, self._fingerprints, "long", sanitized_text()
        )
        fingerprints_df = materialize(
            docs.select(DOC_ID, *content_key(), fingerprint.alias("node"))
        )
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(
                F.min(DOC_ID).alias("first_id"), count("*").alias("copies")
            )
        )
        duplicate_nodes_df = (
            nodes_df.join(component_ids(nodes_df, self.links(nodes_df)), "node", "left")
            .filter("copies > 1 OR component_id IS NOT NULL")
            .select("node", coalesce("component_id", "first_id").alias("component_id"))
        )
        labeled_df = join_lookups(
            fingerprints_df, Lookup.of(duplicate_nodes_df, ["node"]), row_id=DOC_ID
        )
        return labeled_df.withColumn("component_id", coalesce("component_id", DOC_ID))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        bits = np.array(
            [self._majority_bits(text) for text in texts.cast(pa.binary()).to_pylist()]
        )
        return pa.array(np.packbits(bits, axis=1).view("<i8").ravel())

    def _majority_bits(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(self.seed),
        )
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while len(
            batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        ):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return 2 * bit_counts > n_shingles

    def _segment_bits(self) -> list[range]:
        boundaries = [
            BITS * segment // self.segments for segment in range(self.segments + 1)
        ]
        return list(itertools.starmap(range, itertools.pairwise(boundaries)))

    def _probes(self, nodes_df: DataFrame, distance: int) -> DataFrame:
        """Return the buckets each node probes for neighbors within `distance` (its own buckets for 0).

        The sum of (radius + 1) over all segments exceeds the distance, so every neighbor falls in
        the Hamming ball of at least one segment. For two different buckets, only the higher one
        probes the lower one.
        """
        radii = [
            math.floor((distance - segment) / self.segments)
            for segment in range(self.segments)
        ]
        hamming_balls = [
            struct(
                lit(segment).alias("segment"),
                _masked_fingerprint(bits).alias("own"),
                _hamming_ball_masks(bits, radius),
            )
            for segment, (bits, radius) in enumerate(zip(self._segment_bits(), radii))
            if radius >= 0 or distance == 0
        ]
        masks_df = nodes_df.select("node", inline(array(*hamming_balls))).withColumn(
            "flip", explode("ball")
        )
        probes_df = masks_df.withColumn("bucket", col("own").bitwiseXOR(col("flip")))
        return probes_df.filter("bucket <= own").select("node", "segment", "bucket")

    def _table_matches(self, nodes_df: DataFrame) -> DataFrame:
        probes_df = self._probes(nodes_df, self.max_distance).withColumnRenamed(
            "node", "a"
        )
        index_df = self._probes(nodes_df, 0).withColumnRenamed("node", "b")
        distance = bit_count(col("a").bitwiseXOR(col("b")))
        candidates_df = probes_df.join(index_df.hint("merge"), ["segment", "bucket"])
        return candidates_df.filter(distance.between(1, self.max_distance)).select(
            "a", "b"
        )

    def _ball_matches(self, skewed_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        masks_df = skewed_df.select(
            "node",
            explode(_hamming_ball_masks(range(BITS), self.max_distance)).alias("flip"),
        )
        candidates_df = masks_df.filter("flip != 0").selectExpr(
            "node AS a", "node ^ flip AS b"
        )
        return candidates_df.join(
            nodes_df.selectExpr("node AS b").hint("merge"), "b", "left_semi"
        )


def _mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with exactly the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _masked_fingerprint(bits: range) -> Column:
    return col("node").bitwiseAND(lit(_mask(bits)).cast("long"))


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return all XOR masks that flip at most `radius` of the given bits, including the zero mask."""
    bit_subsets = [
        (),
        *(
            subset
            for size in range(1, radius + 1)
            for subset in itertools.combinations(bits, size)
        ),
    ]
    return from_json(
        lit(str([_mask(subset) for subset in bit_subsets])), "array<long>"
    ).alias("ball")
