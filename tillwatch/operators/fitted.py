"""Apply, save and load statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.functions.numbers import double
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import run_concurrently
from tillwatch.schema import KEY, to_ddl
from tillwatch.sources.folders import Folder

_MANIFEST_FILE = "fitted.json"


@dataclass(frozen=True)
class FittedStatistics:
    """Scalar constants and materialized per-key lookup tables.

    Neither retains lineage to the training data, so applying them never rescans it.
    """

    constants: Mapping[str, float | None] = field(default_factory=dict)
    lookups: Mapping[str, Lookup] = field(default_factory=dict)

    @classmethod
    def combine(cls, *fits: FittedStatistics) -> FittedStatistics:
        """Merge the constants and lookups of several fits."""
        return cls(
            {
                name: value
                for fitted in fits
                for name, value in fitted.constants.items()
            },
            {
                name: lookup
                for fitted in fits
                for name, lookup in fitted.lookups.items()
            },
        )

    def constant(self, name: str) -> Column:
        """Return a fitted constant as a literal column."""
        return double(self.constants[name])

    def attach_to(
        self, df: DataFrame, row_id: str = KEY, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Left join every lookup to `df`; see `join_lookups`."""
        return join_lookups(
            df, *self.lookups.values(), row_id=row_id, keys_from=keys_from
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table per lookup, then the manifest required to load them."""
        folder = Folder(spark, path)
        write_tasks = [
            partial(lookup.table.write.parquet, folder.child(name).path)
            for name, lookup in self.lookups.items()
        ]
        run_concurrently(spark, *write_tasks)
        lookup_metadata = {
            name: {
                "keys": lookup.keys,
                "size_bytes": lookup.size_bytes,
                "schema": to_ddl(dict(lookup.table.dtypes)),
            }
            for name, lookup in self.lookups.items()
        }
        folder.write_json(
            _MANIFEST_FILE,
            {"constants": dict(self.constants), "lookups": lookup_metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedStatistics:
        """Load statistics written by `save`."""
        folder = Folder(spark, path)
        manifest = folder.read_json(_MANIFEST_FILE)
        lookups = {
            name: Lookup(
                spark.read.schema(entry["schema"]).parquet(folder.child(name).path),
                tuple(entry["keys"]),
                entry["size_bytes"],
            )
            for name, entry in manifest["lookups"].items()
        }
        return cls(manifest["constants"], lookups)
