"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.jobs import exploration, ingest, scoring
from tillwatch.models import presets
from tillwatch.models.learners import PENALTY_UNIT, Learner
from tillwatch.models.predictors import DEFAULT_THRESHOLD
from tillwatch.models.settings import read_settings, read_threshold
from tillwatch.plans import named_queries
from tillwatch.reports import trials
from tillwatch.runtime import build_session
from tillwatch.schema import AMOUNT, FREE_TEXT_COLUMNS, LABEL
from tillwatch.sources.csv_files import read_predictions
from tillwatch.sources.exports import read_lines
from tillwatch.sources.folders import IncompleteStoreError
from tillwatch.sources.tables import write_table
from tillwatch.streaming.alerts import FraudScoring, OutlierAlerts
from tillwatch.streaming.feed import read_feed
from tillwatch.streaming.landing import FeedIngestion
from tillwatch.streaming.monitors import HourlyFraud, StatisticsRefresh
from tillwatch.streaming.velocity import CardVelocity

log = logging.getLogger("tillwatch")

FEED_JOBS = {"land": FeedIngestion, "hours": HourlyFraud, "velocity": CardVelocity}
TRAINED_FEED_JOBS = {
    "labels": FraudScoring,
    "outliers": OutlierAlerts,
    "statistics": StatisticsRefresh,
}

_TRANSACTIONS_HELP = (
    "transactions: CSV with a header, or Parquet if the path ends in .parquet"
)

# Each model's default and long-running presets, and the hyperparameters exposed as CLI options.
_PRESETS = {
    "amount": (presets.AMOUNT_BOOSTING, presets.LONG_AMOUNT_BOOSTING),
    "fraud": (presets.FRAUD_BOOSTING, presets.LONG_FRAUD_BOOSTING),
}
_HYPERPARAMETER_OPTIONS = {
    "trees": (int, "number of trees"),
    "depth": (int, "depth of a tree"),
    "rate": (float, "learning rate"),
    "penalty": (float, f"least gain of a split, in {PENALTY_UNIT}"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Exit with 2 on invalid arguments, before Spark starts; return 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # Spark's 1 GB default slows training down; any explicit Spark setting takes precedence over this.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    spark = SparkSession.getActiveSession() or build_session(
        f"tillwatch {args.command}"
    )
    try:
        args.job(spark, args)
    except (ValueError, IncompleteStoreError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _train_and_score(spark: SparkSession, args: Namespace) -> None:
    """Train both models and write their predictions for the test transactions."""
    paths = (args.train, args.test, args.output)
    csv_options = (args.multiline, args.skip_spaces)
    scoring.train_and_score(spark, *paths, *_build_learners(spark, args), *csv_options)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save both models."""
    learners = _build_learners(spark, args)
    scoring.Models.train(_read(spark, args.train, args), *learners).save(
        spark, args.models
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write predictions for new transactions using saved models."""
    models = scoring.Models.load(spark, args.models)
    threshold = (
        read_threshold(spark, args.threshold_from)
        if args.threshold_from
        else args.threshold
    )
    models.score(
        _read(spark, args.test, args, scoring.NOT_NEEDED_TO_SCORE),
        args.output,
        threshold,
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Validate and evaluate the amount and fraud prediction files."""
    test_df = _read(spark, args.test, args)
    amounts_df, labels_df = (
        read_predictions(spark, path, value_col, args.multiline).withColumn(
            trials.TRIAL, lit("given")
        )
        for path, value_col in ((args.amounts, AMOUNT), (args.labels, LABEL))
    )
    trials.validate_trials(amounts_df, labels_df, test_df).show()
    trials.evaluate(amounts_df, labels_df, test_df).show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed table, quarantining malformed lines."""
    ingest.load_export(read_lines(spark, args.exports), args.output, args.skip_spaces)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write all profile, distribution, correlation, seasonality and hourly tables."""
    exploration.write_exploration(
        _read(spark, args.train, args, optional=()), args.output, args.years
    )


def _explore_exports(spark: SparkSession, args: Namespace) -> None:
    """Explore CSV exports, skipping spaces after delimiters and quarantining malformed lines."""
    exploration.explore_export(read_lines(spark, args.exports), args.output).show(100)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job on the live feed."""
    job_class = (FEED_JOBS | TRAINED_FEED_JOBS)[args.kind]
    if args.train and args.kind in TRAINED_FEED_JOBS:
        job = job_class.set_up(_read(spark, args.train, args), args.output)
    else:
        job = job_class(spark, args.output)
    job.start(read_feed(spark, args.feed), args.every, args.distinct).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables, and show or save its result."""
    query = partial(named_queries()[args.name], spark, args.data)
    if not args.output:
        query().show(100)
        return
    if "output_dir" in inspect.signature(query).parameters:
        query = partial(query, output_dir=f"{args.output.rstrip('/')}/{args.name}")
    write_table(query(), args.output, args.name)


def _read(
    spark: SparkSession,
    path: str,
    args: Namespace,
    optional: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    return scoring.import_transactions(
        spark, path, optional, args.multiline, args.skip_spaces
    )


def _build_learners(spark: SparkSession, args: Namespace) -> list[Learner]:
    """Build each learner from saved settings or a preset, applying shared and then per-model overrides."""
    provided = {name: value for name, value in vars(args).items() if value is not None}

    def build_learner(
        model: str, default_preset: Learner, long_preset: Learner
    ) -> Learner:
        settings_path = provided.get(f"{model}_settings")
        base = (
            read_settings(spark, settings_path)
            if settings_path
            else long_preset if args.long else default_preset
        )
        options = (
            (name, prefix + name)
            for prefix in ("", f"{model}_")
            for name in _HYPERPARAMETER_OPTIONS
        )
        return replace(
            base,
            **{
                name: provided[option] for name, option in options if option in provided
            },
        )

    return [
        build_learner(model, *model_presets)
        for model, model_presets in _PRESETS.items()
    ]


def _build_parser() -> ArgumentParser:
    csv_options = ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--multiline", action="store_true", help="CSV fields may hold line breaks"
    )
    csv_options.add_argument(
        "--skip-spaces", action="store_true", help="drop spaces after separators"
    )
    model_options = ArgumentParser(add_help=False)
    model_options.add_argument(
        "--long", action="store_true", help="start from hundreds of deep trees; slow"
    )
    for name, (arg_type, help_text) in _HYPERPARAMETER_OPTIONS.items():
        model_options.add_argument(
            f"--{name}", type=arg_type, help=f"{help_text}, for both models"
        )
    for model in _PRESETS:
        model_options.add_argument(
            f"--{model}-settings",
            help=f"stored best_settings to start the {model} model from",
        )
        for name, (arg_type, _) in _HYPERPARAMETER_OPTIONS.items():
            model_options.add_argument(
                f"--{model}-{name}",
                type=arg_type,
                help=f"--{name} for the {model} model alone",
            )

    parser = ArgumentParser(
        prog="tillwatch", description="Analytics for card transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser, **path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    input_help = _TRANSACTIONS_HELP
    output_help = "folder to write to"
    models_help = "folder of stored models"
    train_and_score = add_command(
        "train-and-score",
        _train_and_score,
        csv_options,
        model_options,
        train=input_help,
        test=input_help,
    )
    train_and_score.add_argument(
        "output",
        nargs="?",
        default=".",
        help=f"{output_help}; default: the current one",
    )

    add_command(
        "train",
        _train,
        csv_options,
        model_options,
        train=input_help,
        models=models_help,
    )
    score = add_command(
        "score",
        _score,
        csv_options,
        models=models_help,
        test=input_help,
        output=output_help,
    )
    threshold_group = score.add_mutually_exclusive_group()
    threshold_group.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="flag probabilities above this",
    )
    threshold_group.add_argument("--threshold-from", help="a stored best_threshold")

    add_command(
        "evaluate",
        _evaluate,
        csv_options,
        test=input_help,
        amounts="amount file",
        labels="fraud file",
    )

    load = add_command("load", _load, exports="CSV file or folder", output=output_help)
    load.add_argument(
        "--skip-spaces", action="store_true", help="drop spaces after separators"
    )

    explore = add_command(
        "explore", _explore, csv_options, train=input_help, output=output_help
    )
    explore.add_argument(
        "--years", type=int, nargs="+", help="years to show by month; default: all"
    )

    add_command(
        "explore-exports",
        _explore_exports,
        exports="CSV file or folder",
        output=output_help,
    )

    stream = add_command("stream", _stream, csv_options)
    stream.add_argument("kind", choices=[*FEED_JOBS, *TRAINED_FEED_JOBS])
    stream.add_argument("feed", help="folder in which the feed's Parquet files arrive")
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--train",
        help=f"on the first run of a job that learns from history; {input_help}",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--distinct",
        action="store_true",
        help="the feed is a landed table; keep no keys",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="folder for <name>.parquet and the query's own files; default: show some rows",
    )
    return parser
