"""Ingest CSV exports into a typed Parquet table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwatch.runtime import run_concurrently
from tillwatch.sources.exports import parse_export
from tillwatch.sources.tables import write_table

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The written `table`, its shape, and the counts of rejected lines and invalid headers."""

    table: DataFrame
    n_rows: int
    n_columns: int
    n_rejected: int
    n_bad_headers: int


def load_export(
    lines_df: DataFrame, output_dir: str, skip_spaces: bool = False
) -> LoadResult:
    """Parse CSV lines and write `transactions`, `rejected_lines` and `bad_headers` to `output_dir`."""
    export = parse_export(lines_df, skip_spaces)

    def write_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        written_df = write_table(df, output_dir, name)
        return written_df, written_df.count()

    (transactions_df, n_rows), (_, n_rejected), (_, n_bad_headers) = run_concurrently(
        lines_df.sparkSession,
        lambda: write_and_count(export.transactions, "transactions"),
        lambda: write_and_count(export.rejected, "rejected_lines"),
        lambda: write_and_count(export.bad_headers, "bad_headers"),
    )
    log.info(
        "Loaded %d rows and %d columns into %s",
        n_rows,
        len(transactions_df.columns),
        output_dir,
    )
    log.info("Set %d broken lines aside in rejected_lines", n_rejected)
    if n_bad_headers:
        log.warning(
            "%d files do not name the expected columns; see bad_headers", n_bad_headers
        )
    return LoadResult(
        transactions_df, n_rows, len(transactions_df.columns), n_rejected, n_bad_headers
    )
