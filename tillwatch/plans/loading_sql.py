"""DuckDB reference queries for `loading`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import (
    CALENDAR,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    TS,
    COLUMN_TYPES,
    finite_or_null,
    flag,
    union_all,
)
from tillwatch.schema import TRANSACTION_TYPES

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
_TYPE_PATTERNS = {
    "int": ("INT", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}
_NON_STRING_COLUMNS = [
    name for name, dtype in COLUMN_TYPES.items() if dtype != "string"
]


def _parse_value_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return f"CASE WHEN {expr} NOT IN {_NULL_TOKENS} THEN {expr} END"
    (sql_type, pattern), trimmed = _TYPE_PATTERNS[dtype], f"trim({expr}, ' ')"
    parsed = f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000-%'
        THEN try_cast({trimmed} AS {sql_type}) END"""
    return finite_or_null(parsed) if dtype == "double" else parsed


def _is_datetime_sql(expr: str) -> str:
    return f"({_parse_value_sql(expr, 'date')} IS NOT NULL OR {_parse_value_sql(expr, 'timestamp_ntz')} IS NOT NULL)"


def _split_lines_sql(padding: str) -> str:
    quoted_field_pattern = '^"((?:[^"]|"")*)"([^"].*|)$'
    return f"""(
    SELECT *,
        regexp_extract_all(',' || line, ',{padding}("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw,
        [CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '{quoted_field_pattern}', 1), '""', '"')
                || regexp_extract(field, '{quoted_field_pattern}', 2)
            ELSE field END FOR field IN raw] AS fields,
        CASE WHEN regexp_full_match(raw[-1], '"([^"]|"")*') THEN 'unclosed quote'
            WHEN len(raw) > 22 THEN 'too many fields'
            WHEN coalesce(fields[18], '') IN {_NULL_TOKENS} THEN 'missing key' END AS reason
    FROM txn_csv_lines WHERE line_no <> 1 AND line <> '')"""


def _load_csv_sql(padding: str) -> str:
    columns = ", ".join(
        f'{_parse_value_sql(f"fields[{index}]", dtype)} AS "{name}"'
        for index, (name, dtype) in enumerate(TRANSACTION_TYPES.items(), 1)
    )
    return f"SELECT {columns} FROM {_split_lines_sql(padding)} WHERE reason IS NULL"


LOAD_CSV = _load_csv_sql(padding="")

LOAD_CSV_FOR_EXPLORATION = f"""
SELECT "first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob,
    merchant, merch_lat, merch_long, category, amt, cc_num, trans_num, {TS}, unix_time, is_fraud,
    {CALENDAR}
FROM ({_load_csv_sql(padding=" *")})"""

_CALENDAR_PARTS = ("hour", "dayofweek", "month")


def _column_profile_sql(name: str) -> str:
    def correlation_sql(target: str) -> str:
        has_variance = f"min(value) < max(value) AND min({target}) < max({target})"
        return f"(SELECT corr(value, {target}) FROM own WHERE value + {target} IS NOT NULL HAVING {has_variance})"

    top_value_clause = "FROM own WHERE value IS NOT NULL GROUP BY value ORDER BY count(*) DESC, value LIMIT 1"
    string_stats = (
        f"(SELECT value {top_value_clause}), (SELECT count(*) {top_value_clause})"
    )
    numeric_stats = f"avg(value::DOUBLE), median(value::DOUBLE), {correlation_sql('amt')}, {correlation_sql('is_fraud')}"
    return f"""
    WITH own AS (SELECT "{name}" AS value, amt, is_fraud::DOUBLE AS is_fraud FROM loaded)
    SELECT '{name}', count(*) - count(value), count(DISTINCT value),
        {string_stats if name in STRING_COLUMNS else "NULL::VARCHAR, NULL::BIGINT"},
        {numeric_stats if name in (*NUMERIC_COLUMNS, *_CALENDAR_PARTS) else ", ".join(["NULL::DOUBLE"] * 4)}
    FROM own"""


EXPLORE_CSV_EXPORTS = f"""
WITH loaded AS MATERIALIZED ({LOAD_CSV_FOR_EXPLORATION})
SELECT * FROM {union_all(map(_column_profile_sql, (*COLUMN_TYPES, *_CALENDAR_PARTS)))} AS overview(
    column_name, n_missing, n_distinct, top_value, top_count, mean, median, corr_amt, corr_is_fraud)"""

REJECTED_CSV_LINES = f"""
SELECT line_id, file_name, line_no, line, reason FROM {_split_lines_sql("")} WHERE reason IS NOT NULL"""

_PARSE_ERROR_COUNT = " + ".join(
    flag(
        f"""{_parse_value_sql(f'raw."{name}"', COLUMN_TYPES[name])} IS NULL AND trim(raw."{name}", ' ') NOT IN {_NULL_TOKENS}"""
    )
    for name in _NON_STRING_COLUMNS
)
_TYPED_COLUMNS = ", ".join(
    f"""{_parse_value_sql(f'raw."{name}"', COLUMN_TYPES[name])} AS "{name}" """
    for name in dict.fromkeys([TS, "dob", *_NON_STRING_COLUMNS])
)
PARSE_DATES_AND_NUMBERS = f"SELECT trans_num, {_TYPED_COLUMNS}, {_PARSE_ERROR_COUNT} AS n_unreadable FROM txn_raw raw"


def _infer_type_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'decimal') AS n_decimal,
        count(*) FILTER (kind = 'datetime') AS n_datetime,
        count(*) FILTER (kind = 'other') AS n_other,
        first(kind ORDER BY trans_num, v) FILTER (kind <> 'missing') AS first_kind
    FROM (
        SELECT trans_num, trim("{name}", ' ') AS v,
            CASE WHEN coalesce(v, '') IN {_NULL_TOKENS} THEN 'missing'
                WHEN {_parse_value_sql("v", "bigint")} IS NOT NULL THEN 'integer'
                WHEN {_parse_value_sql("v", "double")} IS NOT NULL THEN 'decimal'
                WHEN {_is_datetime_sql("v")} THEN 'datetime' ELSE 'other' END AS kind
        FROM txn_raw)"""


INFER_COLUMN_TYPES = f"""
SELECT column_name,
    CASE WHEN n_datetime + n_other > 0 THEN 'string'
        WHEN n_decimal > 0 OR n_integer = 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
    n_missing, n_integer, n_decimal, n_datetime, n_other,
    CASE WHEN inferred_type = 'string' THEN first_kind = 'datetime' END AS parseable_date_pos
FROM {union_all(map(_infer_type_sql, COLUMN_TYPES))}"""

ROW_SUMMARY = """
UNPIVOT (
    SELECT count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_raw)) AS duplicate_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_raw)) AS unique_rows,
        22::BIGINT AS num_columns
    FROM txn_raw)
ON COLUMNS(*) INTO NAME metric VALUE count"""
