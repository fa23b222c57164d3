"""Exactly-once Parquet sinks whose write cost scales with the micro-batch size.

Plain Parquet does not support MERGE, so each batch writes a new part directory and then a commit
marker listing the table's parts. Readers use the latest marker. Files are immutable, so a failed
write cannot corrupt a table.
"""

from __future__ import annotations

import math
import textwrap
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64

from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import BUCKET_ROWS, materialize, get_setting
from tillwatch.schema import to_ddl
from tillwatch.sources.folders import Folder

NO_BATCH_ID = -1

_BATCH, _BUCKET = "_batch", "bucket"

# Marker numbers are split into digit groups that form a nested path, keeping directory listings small.
_MARKER_LEVELS, _MARKER_DIGITS = 4, 3


class _Part(NamedTuple):
    """A directory of Parquet files, hash-partitioned by key when `buckets` is greater than one."""

    name: str
    rows: int
    buckets: int


class AppendTable:
    """A table with a fixed schema that micro-batches append to.

    Compaction limits it to `max_parts` parts. Setting `keys` enables key lookups.
    """

    def __init__(
        self,
        folder: Folder,
        types: Mapping[str, str],
        keys: Sequence[str] = (),
        max_parts: int = 20,
    ):
        self.folder = folder
        self.types = types
        self.keys = keys
        self.max_parts = max_parts
        self._markers = folder.child("_finished")

    def has(self, batch: int) -> bool:
        """Return whether the batch is already committed. Assumes batches arrive in order."""
        return self._newest_marker()[0] >= batch

    def add(
        self,
        df: DataFrame,
        batch: int,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch's rows, skipping the batch if it is already committed.

        If the table would exceed `max_parts`, the newest parts are compacted with the batch, applying
        `compact_fn` if given. An older part is included only once the merged rows reach half its size,
        which keeps write amplification logarithmic.
        """
        last_batch_id, parts = self._newest_marker()
        if last_batch_id >= batch:
            return
        df = materialize(
            df.select(*(col(name).cast(dtype) for name, dtype in self.types.items()))
        )
        row_count, merged_parts = df.count(), []
        while len(parts) >= self.max_parts or (
            merged_parts and parts and parts[-1].rows <= 2 * row_count
        ):
            merged_parts.append(parts.pop())
            row_count += merged_parts[-1].rows
        if merged_parts:
            df = df.unionByName(self._read(part.name for part in merged_parts))
            df = compact_fn(df) if compact_fn else df
        parts.append(self._write(df, row_count, batch))

        digits = f"{batch - NO_BATCH_ID:0{_MARKER_LEVELS * _MARKER_DIGITS}d}"
        *folders, name = textwrap.wrap(digits, _MARKER_DIGITS)
        self._markers.child("/".join(folders)).write_json(
            name, {"batch": batch, "parts": parts}
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._read(part.name for part in self._newest_marker()[1])

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`, scanning only the matching buckets."""
        parts = self._newest_marker()[1]
        if not parts:
            return self._read([])
        lookup = Lookup.of(
            keys_df.select(*self.keys, lit(True).alias("_wanted")).distinct(), self.keys
        )
        unbucketed, bucketed = (
            [part for part in parts if (part.buckets > 1) == flag]
            for flag in (False, True)
        )
        bucket_aggs = [collect_set(self._bucket(part.buckets)) for part in bucketed]
        bucket_ids = lookup.table.agg(*bucket_aggs).first() if bucketed else []
        folders = [
            f"{part.name}/{_BUCKET}={bucket}"
            for part, ids in zip(bucketed, bucket_ids)
            for bucket in ids
        ]
        existing = {
            f"{part.name}/{name}"
            for part in bucketed
            for name in self.folder.child(part.name).names()
        }
        df = self._read(
            [*(part.name for part in unbucketed), *existing.intersection(folders)]
        )
        row_id_col = next(name for name in self.types if name not in self.keys)
        return (
            join_lookups(df, lookup, row_id=row_id_col)
            .filter("_wanted")
            .drop("_wanted")
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(*(col(key).cast(self.types[key]) for key in self.keys)),
            num_buckets,
        )

    def _write(self, df: DataFrame, row_count: int, batch: int) -> _Part:
        num_buckets = (
            math.ceil(row_count / get_setting(self.folder.spark, BUCKET_ROWS))
            if self.keys
            else 1
        )
        part = _Part(
            f"part-{batch - NO_BATCH_ID:012d}-{uuid.uuid4().hex}",
            row_count,
            num_buckets,
        )
        path = self.folder.child(part.name).path
        if num_buckets > 1:
            bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(path)
        else:
            df.hint("rebalance").write.parquet(path)
        return part

    def _read(self, names: Iterable[str]) -> DataFrame:
        paths = [self.folder.child(name).path for name in names]
        return self.folder.spark.read.schema(to_ddl(self.types)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_marker(self) -> tuple[float, list[_Part]]:
        """Return the last committed batch ID and the table's parts as of that commit, oldest first."""
        for marker in _read_json_newest_first(self._markers, _MARKER_LEVELS):
            return marker["batch"], [_Part(*part) for part in marker["parts"]]
        return -math.inf, []


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes only the rows it changes."""

    def __init__(
        self,
        folder: Folder,
        types: Mapping[str, str],
        keys: Sequence[str],
        max_parts: int = 20,
    ):
        self.columns = list(types)
        self.keys = keys
        self._changes = AppendTable(
            folder, {**types, _BATCH: "bigint"}, keys, max_parts
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch is already committed."""
        return self._changes.has(batch)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch's rows, skipping the batch if it is already committed."""
        self._changes.add(df.withColumn(_BATCH, lit(batch)), batch, self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._changes.read()).select(*self.columns)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in `keys_df`, deduplicating only those keys."""
        return self._newest(self._changes.read_keys(keys_df)).select(*self.columns)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        values = struct(*(name for name in changes_df.columns if name not in self.keys))
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(values, _BATCH).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")


def _read_json_newest_first(folder: Folder, levels: int) -> Iterator[dict]:
    for name in filter(str.isdigit, reversed(folder.names())):
        if levels > 1:
            yield from _read_json_newest_first(folder.child(name), levels - 1)
        else:
            yield folder.read_json(name)
