"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from tests import accuracy
from tests.compare import as_tuples, assert_matches_sql, assert_rows_equal, run_sql
from tests.made_up import HEADER, DEFAULT_TRANSACTION, to_csv_line
from tillwatch.cli import main
from tillwatch.plans import patterns_sql
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.tables import FEED, TEST, TRAIN, read_table, table_path
from tillwatch.streaming.monitors import StatisticsRefresh

FAST_TRAINING_ARGS = ["--trees", "2", "--depth", "3"]


def read_parts(directory: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, dtype={"trans_num": str}) for part in directory.glob("*.csv")
    )


@pytest.mark.parametrize(
    "arguments", [[], ["train-and-score", "only.csv"], ["stream", "nothing", "a", "b"]]
)
def test_invalid_arguments_print_usage_and_exit_nonzero(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: tillwatch" in capsys.readouterr().err


def test_missing_column_fails_job_and_logs_column_name(spark, tmp_path, caplog):
    path = tmp_path / "rows.csv"
    path.write_text(HEADER.replace("category,", "") + "\n")
    assert main(["train-and-score", str(path), str(path), str(tmp_path / "out")]) == 1
    assert "lacks the columns: category" in caplog.text


def test_train_and_score_overwrites_stale_output_with_valid_files(
    spark, awkward_dir, tmp_path, caplog, capsys
):
    train_path, test_path = (
        write_csv(read_table(spark, awkward_dir, name), str(tmp_path), name)
        for name in (TRAIN, TEST)
    )
    amount_dir, fraud_dir, unrelated_dir = (
        tmp_path / "out" / name
        for name in ("amount_predictions", "fraud_predictions", "notes")
    )
    for directory in (amount_dir, unrelated_dir):
        directory.mkdir(parents=True)
        (directory / "stale.csv").write_text("trans_num,amt\nstale,1\n")

    with caplog.at_level(logging.INFO, "tillwatch"):
        assert (
            main(
                [
                    "train-and-score",
                    train_path,
                    test_path,
                    str(tmp_path / "out"),
                    *FAST_TRAINING_ARGS,
                ]
            )
            == 0
        )
    assert "601 rows and 22 columns" in caplog.text
    assert "120 rows and 22 columns" in caplog.text
    ground_truth = accuracy.read(awkward_dir, TEST)
    assert list(
        accuracy.align_predictions(read_parts(amount_dir), ground_truth).columns
    ) == ["amt"]
    assert list(
        accuracy.align_predictions(read_parts(fraud_dir), ground_truth).columns
    ) == ["is_fraud"]
    assert (unrelated_dir / "stale.csv").exists()

    assert main(["evaluate", test_path, str(amount_dir), str(fraud_dir)]) == 0
    assert "|given|true|true|" in capsys.readouterr().out.replace(" ", "")


def test_load_command_ingests_csv_export(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"{HEADER}\n{to_csv_line(DEFAULT_TRANSACTION).replace(',', ', ')}\n"
    )
    assert (
        main(
            [
                "load",
                str(tmp_path / "export.csv"),
                str(tmp_path / "out"),
                "--skip-spaces",
            ]
        )
        == 0
    )
    assert (
        read_table(spark, str(tmp_path / "out"), "transactions").first().asDict()
        == DEFAULT_TRANSACTION
    )


def test_query_command_saves_result_under_query_name(spark, awkward_dir, tmp_path):
    assert main(["query", "class_balance", awkward_dir, "--output", str(tmp_path)]) == 0
    saved_df = read_table(spark, str(tmp_path), "class_balance")
    assert_matches_sql(saved_df, patterns_sql.CLASS_BALANCE, awkward_dir)


def test_query_command_writes_artifacts_alongside_result(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "profile_columns", awkward_dir, "--output", str(tmp_path)]) == 0
    )
    assert len(read_parts(tmp_path / "profile_columns" / "column_profile")) == 22


def test_stream_command_resumes_without_training_table(spark, awkward_dir, tmp_path):
    command = ["stream", "statistics", table_path(awkward_dir, FEED), str(tmp_path)]
    assert main([*command, "--train", table_path(awkward_dir, TRAIN)]) == 0
    first_run_rows = as_tuples(StatisticsRefresh(spark, str(tmp_path)).result())
    assert main(command) == 0
    assert_rows_equal(StatisticsRefresh(spark, str(tmp_path)).result(), first_run_rows)


def test_explore_command_writes_every_table_listed_in_index(
    spark, awkward_dir, tmp_path
):
    assert main(["explore", table_path(awkward_dir, TRAIN), str(tmp_path)]) == 0
    index = read_parts(tmp_path / "index")
    assert set(index.section) == {
        "profile",
        "distribution",
        "correlation",
        "season",
        "hour",
    }
    for entry in index.itertuples():
        table = read_parts(tmp_path / entry.section / entry.table_name)
        assert table.shape == (entry.n_rows, entry.n_columns)
    hourly_df = read_csv(
        spark, str(tmp_path / "hour" / "fraud_by_hour"), inferSchema=True
    )
    assert_rows_equal(
        hourly_df, as_tuples(run_sql(patterns_sql.FRAUD_BY_HOUR, awkward_dir))
    )


def test_explore_exports_handles_spaces_after_delimiters(spark, tmp_path, caplog):
    travel_line = to_csv_line({**DEFAULT_TRANSACTION, "category": "travel"})
    lines = [
        HEADER,
        travel_line,
        travel_line.replace(",", ", ").replace("2020-", "2023-"),
        to_csv_line(DEFAULT_TRANSACTION),
        '1,"cut',
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with caplog.at_level(logging.INFO, "tillwatch"):
        assert (
            main(
                [
                    "explore-exports",
                    str(tmp_path / "export.csv"),
                    str(tmp_path / "report"),
                ]
            )
            == 0
        )
    assert "Loaded 3 rows" in caplog.text and "Set 1 broken lines aside" in caplog.text
    category_stats = (
        read_parts(tmp_path / "report" / "overview")
        .set_index("column_name")
        .loc["category"]
    )
    assert (
        category_stats.n_distinct,
        category_stats.top_value,
        category_stats.top_count,
    ) == (2, "travel", 2)
    monthly_csv = read_parts(
        tmp_path / "report" / "season" / "monthly_category_spend"
    ).to_csv()
    assert "2020-01" in monthly_csv and "2023-01" in monthly_csv
