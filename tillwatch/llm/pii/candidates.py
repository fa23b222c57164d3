"""PII candidate span generation and feature extraction."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tillwatch.llm.pii.arrays import let, prefix_scan
from tillwatch.schema import alias_columns

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_LENGTH = 32


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches become PII candidates.

    Matches from different generators may overlap. A match from a `strict` generator that passes
    validation for its kind is a rule-based detection.
    """

    kind: str
    pattern: str
    strict: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| ?@ ?)"
_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
GENERATORS = (
    CandidateGenerator(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}(?:\.{_HOST})++", strict=True
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", strict=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", strict=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++(?:{_AT}{_HOST}(?:(?:{_DOT}|\.){_HOST})++| (?i:at) {_HOST}(?:{_DOT}{_HOST})++)",
    ),
    CandidateGenerator(
        "ip", rf"\d(?<!\d\d)\d{{0,2}}(?:(?:{_DOT}|\.)\d{{1,3}}){{3}}(?!\d)"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:[ .-]\d{4}){3}|\d{3}[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\) ?|\d{3}[ .-]?)\d{3,4}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", r"[+0](?<![\d+].)\d{1,4}(?:[ ./-]\d{1,8}+(?!\d)){1,5}+"
    ),
)

# Context words that often precede PII, and those that often precede similar-looking non-PII numbers.
PERSONAL_CUES = (
    "call",
    "phone",
    "tel",
    "mobile",
    "fax",
    "contact",
    "mail",
    "write",
    "card",
    "visa",
    "paid",
    "ip",
    "host",
    "login",
)
IMPERSONAL_CUES = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "ticket",
    "tracking",
    "version",
    "build",
    "part",
    "total",
    "time",
    "date",
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text.

    Each candidate has `generator`, `kind`, `value`, the context `before` and `after` it, and `by_rule`.
    `start` and `end` are code point offsets; `first_byte` and `end_byte` are byte offsets.
    End offsets are exclusive.
    """

    def extract_candidates(bound_text: Column) -> Column:
        def locate_matches(search_result: Column) -> Column:
            return let(
                split(bound_text, search_result["pattern"]),
                lambda gaps: _located(search_result, gaps),
            )

        search_results = [
            _named_struct(
                generator=lit(generator_index),
                kind=lit(kind),
                strict=lit(strict),
                pattern=lit(pattern),
                values=regexp_extract_all(bound_text, lit(pattern), 0),
            )
            for generator_index, (kind, pattern, strict) in enumerate(GENERATORS)
        ]
        # Prefilter: every pattern requires one of these, so a single regex search skips most prose.
        may_match = bound_text.rlike(r"[0-9@:\[({]|(?i:dot )")
        matched = F.filter(
            when(may_match, array(*search_results)).otherwise(array()),
            lambda s: size(s["values"]) > 0,
        )
        return flatten(transform(matched, locate_matches))

    return let(text, extract_candidates)


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    digits = _digits(value)

    def has_preceding_cue(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?i)\b(?:{'|'.join(cues)})\b\D*$")

    format_features = [
        array_position(lit(list(KINDS)), candidate["kind"]),
        candidate["generator"],
        candidate["by_rule"],
        length(value),
        length(digits),
        regexp_count(value, lit(r"\w+")),
        length(regexp_extract(value, r"\d+", 0)),
        length(regexp_extract(reverse(value), r"\d+", 0)),
        F.ascii(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (r"\.", "-", " ", ":", r"[\[({]", "[A-Za-z]")
        ),
        when(length(digits).between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(
            False
        ),
        _has_octet_overflow(value),
    ]
    context_features = [
        has_preceding_cue(PERSONAL_CUES),
        has_preceding_cue(IMPERSONAL_CUES),
        before.rlike(r"[\p{L}\d=/_]\z"),
        after.rlike(r"^[\p{L}\d=/_]"),
        before.rlike(r"\d[.:-]\z|[+(]\z"),
        after.rlike(r"^[.:-]\d"),
        before.rlike(r"[\d)] \z"),
        after.rlike(r"^ [\d(]"),
    ]
    return array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum is a multiple of 10 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )


def _located(search_result: Column, gaps: Column) -> Column:
    """Convert a generator's matches to candidates, deriving offsets from cumulative match and gap lengths."""
    values = search_result["values"]
    context_length = lit(_CONTEXT_LENGTH)

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            lambda a, b: a + b,
        )

    def build_candidate(ends: Column, value: Column, i: Column) -> Column:
        return _named_struct(
            generator=search_result["generator"],
            kind=search_result["kind"],
            start=ends["characters"][i] - length(value),
            end=ends["characters"][i],
            first_byte=ends["bytes"][i] - octet_length(value),
            end_byte=ends["bytes"][i],
            by_rule=search_result["strict"]
            & _passes_validation(search_result["kind"], value),
            value=value,
            before=right(concat_ws("", get(values, i - 1), gaps[i]), context_length),
            after=left(concat_ws("", gaps[i + 1], get(values, i + 1)), context_length),
        )

    end_offsets = _named_struct(
        characters=compute_end_offsets(length), bytes=compute_end_offsets(octet_length)
    )
    return let(
        end_offsets,
        lambda ends: transform(
            values, lambda value, i: build_candidate(ends, value, i)
        ),
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (
        when(kind == "ip", ~_has_octet_overflow(value))
        .when(
            kind == "card",
            length(digits).between(14, 19) & (luhn_sum(digits) % 10 == 0),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _has_octet_overflow(value: Column) -> Column:
    """Check whether any digit sequence exceeds 255."""
    return value.rlike(r"[1-9]\d{3}|[3-9]\d\d|2[6-9]\d|25[6-9]")


def _digits(value: Column) -> Column:
    return regexp_replace(value, r"\D+", "")


def _named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))
