"""Run exploratory analysis on a transaction table and write the reports as CSV tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.jobs.ingest import load_export
from tillwatch.operators import profile
from tillwatch.reports import activity, distributions, spending, studies
from tillwatch.runtime import run_concurrently, materialize
from tillwatch.schema import CARD
from tillwatch.sources.csv_files import write_csv

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]


def exploration_tables(years: Sequence[int] | None) -> dict[str, dict[str, Report]]:
    """Return the report builders by section and name. `years` optionally filters monthly category spend."""
    return {
        "correlation": {
            "fraud_ranking": lambda df: studies.fraud_study(df).ranking,
            "amount_ranking": studies.amount_study,
            "card_spending": partial(spending.spend_summary, key=CARD, prefix="cust"),
            "merchant_spending": partial(
                spending.spend_summary, key="merchant", prefix="merchant"
            ),
            "pearson_matrix": studies.pearson_matrix,
            "top_correlated": studies.strongest_correlations,
        },
        "profile": {
            "row_summary": profile.row_summary,
            "column_profile": profile.column_profile,
            "numeric_summary": profile.describe,
            "top_values": profile.top_values,
        },
        "distribution": {
            "numeric_histograms": distributions.numeric_histograms,
            "amount_histograms": distributions.amount_histograms,
            "amount_histogram_by_class": distributions.amount_histogram_by_class,
            "age_histogram": distributions.age_histogram,
            "density_curves": distributions.smooth_curves,
            "class_balance": activity.class_balance,
        },
        "season": {
            "monthly_category_spend": partial(
                spending.monthly_category_spend, years=years
            ),
            "spend_by_category_age": spending.spend_by_category_age,
            "travel_spend_by_month": spending.spend_by_month,
        },
        "hour": {
            "fraud_by_hour": activity.fraud_by_hour,
            "age_hour_share": activity.age_hour_share,
        },
    }


def write_exploration(
    df: DataFrame, output_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Write all `exploration_tables` to `<section>/<name>`, then write and return their index."""

    def write_report(
        section: str, name: str, report: Report
    ) -> tuple[str, str, int, int]:
        # Rebalance so that small tables are written as one file and large ones are split as needed.
        report_df = materialize(report(df).hint("rebalance"))
        log.info("Wrote %s", write_csv(report_df, output_dir, f"{section}/{name}"))
        return section, name, report_df.count(), len(report_df.columns)

    write_tasks = [
        partial(write_report, section, name, report)
        for section, reports in exploration_tables(years).items()
        for name, report in reports.items()
    ]
    index_df = df.sparkSession.createDataFrame(
        run_concurrently(df.sparkSession, *write_tasks),
        "section string, table_name string, n_rows bigint, n_columns int",
    )
    write_csv(index_df.hint("rebalance"), output_dir, "index")
    return index_df


def explore_export(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Ingest CSV lines into `loaded`, skipping spaces after delimiters, and write all exploration reports.

    Returns the `column_overview` of the loaded rows, which is also written as `overview`.
    """
    transactions_df = load_export(
        lines_df, f"{output_dir.rstrip('/')}/loaded", skip_spaces=True
    ).table
    _, overview_df = run_concurrently(
        transactions_df.sparkSession,
        lambda: write_exploration(transactions_df, output_dir),
        lambda: materialize(studies.column_overview(transactions_df).hint("rebalance")),
    )
    write_csv(overview_df, output_dir, "overview")
    return overview_df
