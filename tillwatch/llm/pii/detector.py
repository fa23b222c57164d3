"""PII model training, threshold calibration, span detection and redaction."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    exists,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lead,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tillwatch.llm.columns import (
    LABEL,
    ROW_STRUCT,
    TEXT,
    map_lookup,
    seeded_uniform,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.pii.arrays import let, prefix_scan
from tillwatch.llm.pii.candidates import KINDS, candidates, features
from tillwatch.llm.pii.trees import BoostedTrees
from tillwatch.runtime import materialize


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII model: a SQL `margin` expression over a feature array `x`, and a threshold per kind.

    Detection and redaction depend only on the full text, so duplicate rows get identical results.
    A null text has no spans.
    """

    margin: str
    thresholds: Mapping[str, float]

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` column of detected PII, replacing any existing column with that name.

        Each span has `kind`, `start` and exclusive `end` offsets in code points, `by_rule` and
        `margin`. Spans are sorted by start, kind (in `KINDS` order) and end. Rule-based spans are
        always kept; model-predicted spans are dropped if contained in another span.
        """

        def with_sort_key(span: Column) -> Column:
            output_span = struct(
                *(
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "by_rule", "margin")
                )
            )
            return struct(
                span["start"],
                array_position(lit(list(KINDS)), span["kind"]),
                output_span.alias("span"),
            )

        sorted_spans = sort_array(transform("spans", with_sort_key))["span"]
        return unpack_row_struct(
            self._selected(docs).withColumn("spans", sorted_spans), "spans"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`, keeping all rows and columns."""
        row = col(ROW_STRUCT)
        text = when(
            size("spans") > 0, _redact_spans(row[TEXT], col("spans"))
        ).otherwise(row[TEXT])
        return unpack_row_struct(
            self._selected(docs).select(row.withField(TEXT, text).alias(ROW_STRUCT))
        )

    def _selected(self, docs: DataFrame) -> DataFrame:
        """Return each row with its accepted spans, sorted by start and then by descending length."""

        def is_accepted(span: Column) -> Column:
            return span["by_rule"] | (
                span["margin"]
                >= map_lookup(span["kind"], self.thresholds, float("inf"))
            )

        featurized = transform(
            candidates(sanitized_text()),
            lambda span: span.withField("x", features(span)),
        )
        candidates_df = docs.select(
            struct("*").alias(ROW_STRUCT),
            _evaluate_once(featurized).alias("candidates"),
        )
        margins = expr(f"transform(candidates.x, x -> {self.margin})")
        scored = zip_with(
            "candidates", margins, lambda span, margin: span.withField("margin", margin)
        )
        return candidates_df.select(
            ROW_STRUCT,
            _evaluate_once(_outermost_spans(F.filter(scored, is_accepted))).alias(
                "spans"
            ),
        )


@dataclass(frozen=True)
class PiiDetector:
    """Fits a `PiiModel` on at most `max_candidates` spans, holding out `calibration_share` of the texts.

    Thresholds are calibrated on all held-out spans. Each kind's threshold is the margin at which
    the PII probability, estimated by isotonic calibration, reaches `min_probability`.
    """

    trees: BoostedTrees = BoostedTrees()
    max_candidates: int = 20_000
    calibration_share: float = 0.3
    min_probability: float = 0.6
    seed: int = 0

    def fit(self, annotated_df: DataFrame) -> PiiModel:
        """Fit on rows with `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

        A candidate is positive if it exactly matches a ground-truth span. The model never predicts
        a kind with no true positives, so without annotations it detects only rule-based spans.
        """
        texts_df = materialize(
            annotated_df.select(sanitized_text().alias(TEXT), "spans")
        )
        candidate = col("found")
        is_positive = exists(
            "spans", lambda span: _span_key(span) == _span_key(candidate)
        )
        labelled_df = materialize(
            texts_df.select(
                TEXT, "spans", explode_outer(candidates(col(TEXT))).alias("found")
            )
            .filter(~candidate["by_rule"])
            .select(
                seeded_uniform(self.seed, TEXT).alias("draw"),
                features(candidate).alias("x"),
                coalesce(is_positive, lit(False)).cast("double").alias(LABEL),
            )
        )
        draw = col("draw")
        holdout_share = self.calibration_share
        in_sample = draw < holdout_share + 2 * self.max_candidates / max(
            1, labelled_df.count()
        )
        sample = (
            labelled_df.filter((draw >= holdout_share) & in_sample)
            .orderBy(draw, "x", LABEL)
            .take(self.max_candidates)
        )
        margin_sql = self.trees.margin_sql(
            *(np.array([row[name] for row in sample]) for name in ("x", LABEL))
        )
        return PiiModel(
            margin_sql,
            self.calibrate(labelled_df.filter(draw < holdout_share), expr(margin_sql)),
        )

    def calibrate(self, holdout_df: DataFrame, margin: Column) -> dict[str, float]:
        """Compute a margin threshold per kind from candidates with features `x` and a `label`.

        Isotonic calibration reaches probability p exactly at the cutoff that maximizes the sum of
        (label - p) above it. The threshold is the midpoint between that cutoff and the next lower margin.
        """
        margin_bins = holdout_df.groupBy(
            col("x")[0].cast("int").alias("kind"),
            (floor(margin * 100) / 100).alias("level"),
        )
        gains_df = margin_bins.agg(
            (F.sum(LABEL) - self.min_probability * count("*")).alias("gain")
        )
        desc_window = Window.partitionBy("kind").orderBy(desc("level"))
        cutoffs_df = gains_df.select(
            "kind",
            F.sum("gain").over(desc_window).alias("gain"),
            (
                (
                    col("level")
                    + coalesce(lead(col("level") + 0.01).over(desc_window), "level")
                )
                / 2
            ).alias("cut"),
        )
        thresholds_df = (
            cutoffs_df.filter("gain > 0")
            .groupBy("kind")
            .agg(F.max(struct("gain", "cut"))["cut"])
        )
        return {
            KINDS[kind - 1]: threshold for kind, threshold in thresholds_df.collect()
        }


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer does not inline it into downstream expressions."""
    return explode(array(value))


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end_byte` over the spans."""
    return prefix_scan(spans["end_byte"], greatest)


def _outermost_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["by_rule"],
            -span["margin"],
            span.alias("span"),
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["by_rule"]
            | (i == 0)
            | (span["end_byte"] > get(max_ends, i - 1)),
        )

    sorted_spans = sort_array(transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _running_max_end(ordered), lambda max_ends: drop_nested(ordered, max_ends)
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    Slicing by byte offset takes constant time per span; character offsets would rescan the text.
    """

    def rebuild_text(content: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substring(content, prev_end + 1, span["first_byte"] - prev_end).cast(
                "string"
            )
            return when(
                span["end_byte"] > prev_end,
                concat(gap, lit("["), upper(span["kind"]), lit("]")),
            )

        suffix = substring(content, element_at(max_ends, -1) + 1, length(content)).cast(
            "string"
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    encoded = make_valid_utf8(text).cast("binary")
    return let(
        encoded,
        lambda content: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(content, max_ends)
        ),
    )
