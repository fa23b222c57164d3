"""Find keys that occur exactly once when there are far too many keys to shuffle as rows.

Keys are shuffled as binary packets, one per shard. Every map task and intermediate hop combines
equal keys first, so even a hot key that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillwatch.llm.cluster import map_chunks
from tillwatch.llm.columns import CONTENT_KEY
from tillwatch.llm.words import pack_binary_array, get_bytes_and_offsets, splitmix64_mix
from tillwatch.runtime import get_shuffle_partitions

LOCATION_COLUMNS = (*CONTENT_KEY, "position")

_PACKET_SCHEMA = "shard int, asking binary, places binary, silent binary"


@dataclass(frozen=True)
class KeyBatch:
    """A batch of keys, each stored as a row of 64-bit hashes.

    `asking` holds the singleton candidates and `places` their locations. `silent` holds keys that
    count as occurrences but are never reported.
    """

    asking: np.ndarray
    places: np.ndarray
    silent: np.ndarray

    def merged(self) -> KeyBatch:
        """Deduplicate the keys, moving repeated ones to `silent` because they cannot be singletons."""
        keys = np.concatenate([self.asking, self.silent])
        order = np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T)
        keys = keys[order]
        is_new = np.ones(len(keys) + 1, bool)
        is_new[1:-1] = (keys[1:] != keys[:-1]).any(axis=1)
        is_candidate = is_new[:-1] & is_new[1:] & (order < len(self.asking))
        return KeyBatch(
            keys[is_candidate],
            self.places[order[is_candidate]],
            keys[is_new[:-1] & ~is_candidate],
        )


@dataclass(frozen=True)
class ShardRouter:
    """Partitions keys of `lanes` hashes across `fan_out ** hops` shards, resolving one shard id digit per hop."""

    lanes: int
    fan_out: int
    hops: int

    @classmethod
    def at_least(cls, min_shards: int, lanes: int, max_fan_out: int) -> ShardRouter:
        """Create a router with at least `min_shards` shards.

        Above `max_fan_out` shards, routing uses multiple hops to keep packets large.
        """
        hops = max(1, math.ceil(math.log(min_shards, max_fan_out)))
        return cls(lanes, math.ceil(min_shards ** (1 / hops)), hops)

    def singletons(
        self, df: DataFrame, extract_keys: Callable[[pa.RecordBatch], KeyBatch]
    ) -> DataFrame:
        """Return the `LOCATION_COLUMNS` of each candidate key that occurs exactly once across all chunks."""
        packets_df = map_chunks(
            df, lambda chunk: self._send(extract_keys(chunk).merged()), _PACKET_SCHEMA
        )
        for hop in range(1, self.hops):
            packets_df = _group_by_shard(packets_df).applyInArrow(
                self._relay(hop), _PACKET_SCHEMA
            )

        def locate_singletons(packets: pa.Table) -> pa.Table:
            return pa.table(
                list(self._unpacked(packets).merged().places.T), names=LOCATION_COLUMNS
            )

        return _group_by_shard(packets_df).applyInArrow(
            locate_singletons, ", ".join(f"{name} long" for name in LOCATION_COLUMNS)
        )

    def _send(self, keys: KeyBatch) -> pa.RecordBatch:
        checksum = splitmix64_mix(
            keys.asking.sum(keepdims=True) + keys.silent.sum(keepdims=True)
        ).item()
        return self._packed(keys, checksum % self.fan_out**self.hops, hop=0)

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_forward(packets: pa.Table) -> pa.Table:
            return pa.table(
                self._packed(
                    self._unpacked(packets).merged(), packets["shard"][0].as_py(), hop
                )
            )

        return merge_and_forward

    def _packed(self, keys: KeyBatch, source_shard: int, hop: int) -> pa.RecordBatch:
        stride = self.fan_out**hop

        def partition_and_pack(
            values: np.ndarray, partition_keys: np.ndarray
        ) -> pa.Array:
            digits = (partition_keys[:, 0] // stride % self.fan_out).astype(
                np.min_scalar_type(self.fan_out)
            )
            counts = np.bincount(digits, minlength=self.fan_out)
            return pack_binary_array(values[np.argsort(digits, kind="stable")], counts)

        target_shards = (
            source_shard
            + (np.arange(self.fan_out) - source_shard // stride % self.fan_out) * stride
        )
        return pa.record_batch(
            {
                "shard": target_shards.astype(np.int32),
                "asking": partition_and_pack(keys.asking, keys.asking),
                "places": partition_and_pack(keys.places, keys.asking),
                "silent": partition_and_pack(keys.silent, keys.silent),
            }
        )

    def _unpacked(self, packets: pa.Table) -> KeyBatch:
        def unpack_column(name: str, dtype: type, width: int) -> np.ndarray:
            return (
                get_bytes_and_offsets(packets[name].combine_chunks())[0]
                .view(dtype)
                .reshape(-1, width)
            )

        candidate_keys, count_only_keys = (
            unpack_column(name, np.uint64, self.lanes) for name in ("asking", "silent")
        )
        return KeyBatch(
            candidate_keys,
            unpack_column("places", np.int64, len(LOCATION_COLUMNS)),
            count_only_keys,
        )


def _group_by_shard(packets_df: DataFrame) -> GroupedData:
    return packets_df.repartitionById(
        get_shuffle_partitions(packets_df.sparkSession), "shard"
    ).groupBy("shard")
