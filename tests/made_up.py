"""Synthetic test data. All card numbers, names and addresses are fictitious."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schema import FEED_TYPES, KEY, RECEIVED_AT, TIME, TRANSACTION_TYPES
from tillwatch.sources import tables

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TYPES = {KEY: "string", **TRANSACTION_TYPES}
TABLE_TYPES = {
    tables.TRAIN: TYPES,
    tables.TEST: TYPES,
    tables.FEED: FEED_TYPES,
    tables.RAW: dict.fromkeys(TYPES, "string"),
    tables.CSV_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    tables.TRIAL_AMOUNTS: {"trial": "string", KEY: "string", "amt": "double"},
    tables.TRIAL_FLAGS: {"trial": "string", KEY: "string", "is_fraud": "int"},
}

START = datetime(2020, 1, 6, 12)
HOT_CARD = 1000
HEADER = ",".join(TRANSACTION_TYPES)
DEFAULT_TRANSACTION = {
    KEY: "t",
    TIME: START,
    "cc_num": 1,
    "merchant": "Corner Shop",
    "category": "groceries",
    "amt": 10.0,
    "first": "Ann",
    "last": "Example",
    "gender": "F",
    "street": "1 Test Road",
    "city": "Testville",
    "state": "TS",
    "zip": 11111,
    "lat": 40.0,
    "long": -100.0,
    "city_pop": 500,
    "job": "Tester",
    "dob": date(1980, 1, 1),
    "unix_time": 1578312000,
    "merch_lat": 40.5,
    "merch_long": -100.5,
    "is_fraud": 0,
}

# Timestamps skipped or repeated by a daylight-saving transition in New York, and one before the Unix epoch.
_EDGE_CASE_TIMES = (
    datetime(2020, 3, 8, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
)
_EDGE_CASE_TEXTS = ("", " ", "NA", "Café", "Café", "Ａ", "\U0001f6d2", 'a "b", c')
_EDGE_CASE_FIELDS = (
    *(
        None,
        "",
        " NA ",
        "null",
        "na",
        " 12 ",
        "+007",
        "1.",
        ".5e1",
        "1e999",
        "inf",
        "4,50",
        "1d",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "2021-02-30",
        "2021-1-1",
        " 2020-02-29",
        "\t1",
    ),
    *("2021-04-01 24:00:00", "2021-04-01T10:00:00", "2021-03-14 02:30:00 "),
)


def arrow_table(rows: Iterable[Mapping], types: Mapping[str, str] = TYPES) -> pa.Table:
    """Convert rows to an Arrow table using the given Spark column types."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that using it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def transactions(spark: SparkSession, **columns: list) -> DataFrame:
    """Create default transactions keyed t0, t1, etc., overriding the given columns."""
    overrides = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    rows = [
        {**DEFAULT_TRANSACTION, KEY: f"t{index}", **override}
        for index, override in enumerate(overrides)
    ]
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in TYPES.items())
    return create_df(
        spark, schema, [tuple(row[name] for name in TYPES) for row in rows]
    )


def make_edge_case_transactions(count: int, seed: int) -> list[dict]:
    """Generate transactions with nulls, NaN, infinities, ties, edge-case text and a hot card (about a third of rows)."""
    rng = random.Random(seed)
    rows: list[dict] = []
    for index in range(count):
        card = HOT_CARD if rng.random() < 0.35 else rng.randrange(seed, seed + 25)
        time = START + timedelta(
            days=rng.randrange(-70, 70), seconds=rng.randrange(86_400)
        )
        category = rng.choice(
            ["travel", "travel", "fuel", "fuel", "TRAVEL", "fee", "check", f"new{seed}"]
        )
        amount = round(rng.lognormvariate(3, 1.2) * rng.choice([1] * 9 + [-1]), 2)
        row = {
            TIME: time + timedelta(microseconds=rng.choice([0, 0, 0, 250_000])),
            "cc_num": card,
            "merchant": rng.choice(
                ["Chain"] * 6
                + [f"Shop {rng.randrange(seed + 9)}"] * 8
                + [*_EDGE_CASE_TEXTS]
            ),
            "category": category,
            "amt": {"fee": 0.1, "check": 0.0}.get(category, amount),
            "first": rng.choice(["Ann", "Bo", "2020-02-29"]),
            "last": "Example",
            "gender": rng.choice("FFFMMMfX"),
            "street": f"{index} Test Road",
            "city": rng.choice(["North", "South", "north", f"Town {seed}"]),
            "state": rng.choice(["AA", "BB", " AA"]),
            "zip": rng.choice([0, 11111, 99999]),
            "lat": 30 + card % 17 * 0.7,
            "long": -120 + card % 23 * 1.9,
            "city_pop": rng.choice([-1, 0, 500, 2_000_000]),
            "job": rng.choice(["Tester", "Tester, senior", f"Job {card % 4}"]),
            "dob": date(1915, 1, 1) + timedelta(days=card * 1693 % 42_000),
            "unix_time": 1_578_000_000 + rng.randrange(10**7),
            "merch_lat": 30 + card % 17 * 0.7 + rng.uniform(-1, 1),
            "merch_long": rng.uniform(-180, 180),
            "is_fraud": rng.choice([0] * 16 + [1, 1, 1, 2]),
        }
        if rng.random() < 0.02:
            row[TIME] = rng.choice(_EDGE_CASE_TIMES)
        for name, dtype in TRANSACTION_TYPES.items():
            if rng.random() < 0.06:
                row[name] = (
                    rng.choice([None, math.nan, math.inf, -math.inf])
                    if dtype == "double"
                    else None
                )
        if rows and rng.random() < 0.15:
            row = dict(rng.choice(rows))
            row[TIME] = row[TIME] and row[TIME] + timedelta(
                days=rng.choice([0, 0, 7, 30])
            )
        rows.append({**row, KEY: f"{rng.getrandbits(48):012x}"})
    return rows


def make_edge_case_feed(count: int, seed: int) -> list[dict]:
    """Generate an out-of-order feed from `make_edge_case_transactions`, plus 20% duplicate deliveries."""
    rng = random.Random(seed)
    rows = [
        {**row, RECEIVED_AT: START + timedelta(hours=5 * index)}
        for index, row in enumerate(make_edge_case_transactions(count, seed))
    ]
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def to_csv_line(row: Mapping, column_names: Iterable[str] = TRANSACTION_TYPES) -> str:
    """Serialize a row as one CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([row[name] for name in column_names])
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables of a data directory, including malformed text and invalid prediction files."""
    rng = random.Random(0)
    test_rows = make_edge_case_transactions(120, seed=8)

    def corrupt_row(row: dict) -> dict:
        string_fields = {name: str(value) for name, value in row.items()}
        corrupted_fields = {
            name: rng.choice(_EDGE_CASE_FIELDS) for name in row if rng.random() < 0.3
        }
        preserved_fields = {
            name: string_fields[name] for name in (KEY, "last", "cc_num")
        }
        return (
            string_fields
            | corrupted_fields
            | preserved_fields
            | {"lat": "1.5", "job": "NA"}
        )

    raw_rows = [corrupt_row(row) for row in make_edge_case_transactions(100, seed=3)]
    lines = [to_csv_line(row) for row in raw_rows]
    lines += [line.replace(",", ", ") for line in lines[:15]]
    lines += [line[: rng.randrange(len(line))] for line in lines[:40]]
    lines += [lines[0], lines[1] + ",surplus", lines[2] + ",", "", "   ", HEADER]
    keys = [row[KEY] for row in test_rows]
    keys_by_trial = {
        "whole": keys,
        "twin": keys,
        "short": keys[5:],
        "messy": [*keys, *keys[:3] * 9, None, "?"],
    }
    predicted_amounts = [
        rng.choice([-5.0, 0.0, 0.4, 12.5, 30.25, 80.0]) for _ in keys_by_trial["messy"]
    ]
    predicted_flags = [rng.choice([0, 0, 0, 1]) for _ in keys_by_trial["messy"]]
    return {
        tables.TRAIN: [*make_edge_case_transactions(600, seed=1), test_rows[0]],
        tables.TEST: test_rows,
        tables.FEED: make_edge_case_feed(150, seed=5),
        tables.RAW: raw_rows + raw_rows[:7] * 2,
        tables.CSV_LINES: [
            {
                "line_id": line_no,
                "file_name": "export.csv",
                "line_no": line_no,
                "line": line,
            }
            for line_no, line in enumerate([HEADER, *lines], 1)
        ],
        tables.TRIAL_AMOUNTS: [
            *_make_prediction_rows(keys_by_trial, "amt", predicted_amounts),
            *_make_prediction_rows(
                {"messy": keys, "amounts only": keys}, "amt", [None, math.nan, math.inf]
            ),
            *_make_prediction_rows({"all bad": keys}, "amt", [-1.0] * 9),
        ],
        tables.TRIAL_FLAGS: [
            *_make_prediction_rows(keys_by_trial, "is_fraud", predicted_flags),
            *_make_prediction_rows(
                {"messy": keys, "flags only": keys}, "is_fraud", [None, 2, -1]
            ),
        ],
    }


def make_learnable_tables() -> dict[str, list[dict]]:
    """Generate edge-case tables where amounts depend on category, and fraud is higher-value and likelier at night."""

    def add_signal(row: dict) -> dict:
        rng = random.Random(row[KEY])
        is_night = row[TIME] is not None and row[TIME].hour < 4
        is_fraud = rng.random() < (0.3 if is_night else 0.005)
        amount = {"travel": 300, "fuel": 50}.get(row["category"], 10) * rng.uniform(
            0.8, 1.2
        )
        amount *= (3 if row["city"] == "South" and row["gender"] == "F" else 1) * (
            1.8 if is_fraud else 1
        )
        has_valid_amount = row["amt"] is not None and 0 <= row["amt"] < math.inf
        return row | {
            "amt": round(amount, 2) if has_valid_amount else row["amt"],
            "is_fraud": int(is_fraud) if row["is_fraud"] in (0, 1) else row["is_fraud"],
        }

    edge_case_tables = {
        tables.TRAIN: make_edge_case_transactions(4000, seed=1),
        tables.TEST: make_edge_case_transactions(1000, seed=8),
        tables.FEED: make_edge_case_feed(800, seed=5),
    }
    return {
        name: list(map(add_signal, rows)) for name, rows in edge_case_tables.items()
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all tables to `data_dir` as Parquet; those missing from `rows_by_table` are written empty."""
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), types),
            tables.table_path(str(data_dir), name),
        )
    return str(data_dir)


def _make_prediction_rows(
    keys_by_trial: Mapping[str, list], column: str, values: list
) -> list[dict]:
    return [
        {"trial": trial, KEY: key, column: value}
        for trial, keys in keys_by_trial.items()
        for key, value in zip(keys, values)
    ]
