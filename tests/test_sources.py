"""Tests for CSV reads and writes and for versioned storage. All malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from tests.compare import as_tuples, assert_rows_equal
from tests.made_up import (
    HEADER,
    DEFAULT_TRANSACTION,
    TYPES,
    to_csv_line,
    create_df,
    transactions,
)
from tillwatch.jobs.ingest import load_export
from tillwatch.schema import TIME, TRANSACTION_TYPES, SchemaError
from tillwatch.sources.csv_files import (
    read_csv,
    read_predictions,
    read_transactions,
    write_csv,
)
from tillwatch.sources.folders import (
    Folder,
    IncompleteStoreError,
    get_current_version,
    new_version,
)
from tillwatch.sources.tables import read_table
from tillwatch.sources.text_fields import parse_fields

VALID_LINE = to_csv_line(DEFAULT_TRANSACTION)


def create_lines_df(spark, *lines):
    numbered_lines = [
        ("file", line_no, line) for line_no, line in enumerate([HEADER, *lines], 1)
    ]
    return create_df(
        spark, "file_name string, line_no bigint, line string", numbered_lines
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "broken",
    [
        '2020-01-06 12:00:00,1,"Corner, ',
        VALID_LINE[:-1] + '"',
        "extra," + VALID_LINE,
        "," * 21_000,
        VALID_LINE[:40],
    ],
    ids=[
        "open quote",
        "open quote in the last field",
        "23 fields",
        "21,000 fields",
        "cut short",
    ],
)
def test_malformed_record_fails_read_and_is_reported(
    spark, tmp_path, broken, multiline
):
    valid_lines = [
        VALID_LINE,
        to_csv_line({**DEFAULT_TRANSACTION, "merchant": "Corner, Shop"}),
        "",
    ] * 10
    (tmp_path / "rows.csv").write_text(
        "\n".join([HEADER, *valid_lines, broken, *valid_lines])
    )
    with pytest.raises(
        SchemaError, match="has 1 records with an open quote or other than 22 fields"
    ) as exc_info:
        read_transactions(spark, str(tmp_path), multiline=multiline)
    assert f"rows.csv, begins: {broken[:30]}" in str(exc_info.value)


def test_two_truncated_lines_are_not_parsed_as_one_multiline_field(spark, tmp_path):
    quoted_line = to_csv_line({**DEFAULT_TRANSACTION, "merchant": "Corner, Shop"})
    truncated_line = quoted_line[: quoted_line.index("Shop")]
    (tmp_path / "rows.csv").write_text(
        "\n".join([HEADER, truncated_line, VALID_LINE, truncated_line, quoted_line])
    )
    with pytest.raises(SchemaError, match="open quote"):
        read_transactions(spark, str(tmp_path), multiline=True)


def test_read_transactions_can_skip_spaces_after_delimiters(spark, tmp_path):
    padded_lines = [
        line.replace(",", ", ").replace("Corner Shop", '"Corner, Shop"')
        for line in (HEADER, VALID_LINE)
    ]
    (tmp_path / "rows.csv").write_text("\n".join(padded_lines))
    (row,) = read_transactions(spark, str(tmp_path), skip_spaces=True).collect()
    assert row.asDict() == {**DEFAULT_TRANSACTION, "merchant": "Corner, Shop"}


def test_read_predictions_requires_exactly_two_fields_per_row(spark, tmp_path):
    (tmp_path / "amounts.csv").write_text(
        'trans_num,amt\nk0,4,50\nk1,1,234.5\nk2,"3,5"\nk3,7\n'
    )
    with pytest.raises(SchemaError, match="has 2 records .* begins: k0,4,50"):
        read_predictions(spark, str(tmp_path), "amt")


def test_strict_parsing_rejects_invalid_timestamp_but_allows_missing(spark):
    def create_raw_df(timestamp):
        schema = ", ".join(f"`{name}` string" for name in TYPES)
        return create_df(
            spark, schema, [tuple(timestamp if name == TIME else "x" for name in TYPES)]
        )

    assert parse_fields(create_raw_df("NA"), strict=True).first().n_unreadable == 11
    with pytest.raises(PySparkException, match="Unreadable transaction time: pending"):
        parse_fields(create_raw_df("pending"), strict=True).collect()


def test_transactions_round_trip_through_csv(spark, tmp_path):
    df = transactions(
        spark,
        merchant=[
            " padded ",
            'a "b", c',
            "back\\slash",
            "two\nlines",
            "\U0001f6d2",
            None,
        ],
        amt=[0.1 + 0.2, -1e-7, 1e21, 0, None, 5],
    )
    path = write_csv(df.selectExpr("1 AS extra", "*"), str(tmp_path), "rows")
    assert_rows_equal(
        read_transactions(spark, path, multiline=True).select(*df.columns),
        as_tuples(df),
    )


def test_only_optional_columns_may_be_missing(spark, tmp_path):
    path = write_csv(
        transactions(spark, amt=[1]).drop("is_fraud"), str(tmp_path), "rows"
    )
    assert (
        read_transactions(spark, path, optional=["is_fraud"]).columns
        == list(TRANSACTION_TYPES)[:-1]
    )
    with pytest.raises(SchemaError, match="lacks the columns: is_fraud"):
        read_transactions(spark, path)


def test_read_csv_supports_schema_inference(spark, tmp_path):
    (tmp_path / "other.csv").write_text('n,x,text\n1,1.5,"a ""b"""\n')
    df = read_csv(spark, str(tmp_path), inferSchema=True)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("text", "string")]
    assert_rows_equal(df, [(1, 1.5, 'a "b"')])


@pytest.mark.parametrize(
    "header", ["amt,trans_num", "trans_num,amt,note", "trans_num,AMT"]
)
def test_read_predictions_requires_exact_header(spark, tmp_path, header):
    (tmp_path / "amounts.csv").write_text(header + "\n")
    with pytest.raises(SchemaError, match="not trans_num,amt"):
        read_predictions(spark, str(tmp_path), "amt")


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    store = Folder(spark, str(tmp_path))
    with pytest.raises(IncompleteStoreError):
        get_current_version(store)
    with new_version(store) as version:
        version.write_json("content.json", "first")
    with pytest.raises(InterruptedError), new_version(store) as version:
        version.write_json("content.json", "second")
        raise InterruptedError
    assert get_current_version(store).read_json("content.json") == "first"
    with new_version(store) as version:
        version.write_json("content.json", "third")
    assert get_current_version(store).read_json("content.json") == "third"
