"""Tests for rule-based PII detection against reference regexes, and for the boosted-tree classifier.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read
from tests.made_up import create_df
from tillwatch.llm import queries
from tillwatch.llm.pii.candidates import KINDS
from tillwatch.llm.pii.detector import PiiDetector, PiiModel
from tillwatch.llm.pii.examples import generate_synthetic_examples
from tillwatch.llm.pii.trees import BoostedTrees

RULES_ONLY = PiiModel("0D", {})


def digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def by_rule(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def redact_texts(model, spark, texts):
    return [
        text
        for _, text in sorted(
            as_tuples(model.redact(documents(spark, texts)).select("doc_id", "text"))
        )
    ]


@pytest.fixture(scope="module")
def contexts(spark):
    rng = random.Random(0)
    return documents(spark, [*(prose(rng, 40) for _ in range(50)), *EDGE_CASE_TEXTS])


@pytest.fixture(scope="module")
def model(contexts):
    return queries.fit_pii_model(contexts)


def test_rule_based_spans_match_reference_regexes(model, spark):
    rng = random.Random(1)
    fragments = [*"  ..--+@_()é\n\U0001f6d2", "a", "0", "7", "255", "256", "0255"]
    fragments += ["jo@x.io", "10.0.0.1", "4111111111111111", "+1 (555) 010-0199"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    spans_by_doc_id = dict(
        as_tuples(model.detect(documents(spark, texts)).select("doc_id", "spans"))
    )
    for doc_id, text in enumerate(texts):
        assert places(
            span for span in spans_by_doc_id[doc_id] if span["by_rule"]
        ) == by_rule(text), text


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    long_non_matches = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*long_non_matches, "x@y" + ".z" * 100_000, "é jo@x.io " * 5000]
    assert redact_texts(RULES_ONLY, spark, texts) == [
        *long_non_matches,
        "[EMAIL]",
        "é [EMAIL] " * 5000,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001f6d2 jo@10.0.0.1, é 10.0.0.2",
        "+49 30 1234 5678@x.io!",
    ]
    assert redact_texts(RULES_ONLY, spark, texts) == [
        *EDGE_CASE_TEXTS,
        "\U0001f6d2 [EMAIL], é [IP]",
        "[PHONE][EMAIL]!",
    ]
    docs = documents(spark, ["jo@x.io"] * 2, ids=[None, None])
    assert_rows_equal(
        RULES_ONLY.redact(docs), as_tuples(docs.withColumn("text", lit("[EMAIL]")))
    )


def test_classifier_detects_pii_missed_by_rules_and_ignores_hard_negatives(
    model, spark
):
    expected_redactions = {
        "write to jo [at] example [dot] org soon": "write to [EMAIL] soon",
        "or (555) 210-0199, ba": "or [PHONE], ba",
        "phone: 5552100199 ku": "phone: [PHONE] ku",
        "from 203[.]0[.]113[.]7 and 2001:db8::8a2e:370 ne": "from [IP] and [IP] ne",
        "ba +1 (555) 210-0199 4111111111111111 ne": "ba [PHONE] [CARD] ne",
        "ba 4111111111111111 203.0.113.7 ne": "ba [CARD] [IP] ne",
    }
    hard_negatives = [
        "order 5552100199 ku",
        "version 10.0.19041.928",
        "ISBN 9783161484100",
    ]
    hard_negatives += ["at 12:30:05 on 03.04.2021", "in 1999 2004"]
    assert redact_texts(model, spark, [*expected_redactions, *hard_negatives]) == [
        *expected_redactions.values(),
        *hard_negatives,
    ]


def test_precision_and_recall_on_unseen_examples(model, contexts):
    test_df = generate_synthetic_examples(
        contexts, count=1500, seed=7
    ).withColumnRenamed("spans", "truth")
    pairs = [
        (set(places(expected)), set(places(detected)))
        for _, expected, detected in as_tuples(model.detect(test_df))
    ]
    true_positives = sum(len(expected & detected) for expected, detected in pairs)
    assert true_positives > 0.92 * sum(len(expected) for expected, _ in pairs)
    assert true_positives > 0.92 * sum(len(detected) for _, detected in pairs)


def test_calibrated_threshold_corresponds_to_min_probability(spark):
    positives_by_margin = {-1.0: 0, 0.0: 5, 0.25: 3, 0.5: 8, 1.0: 10}
    rows = [
        ([kind, margin], float(kind == 1 and n < num_positives))
        for kind in (1.0, 2.0)
        for margin, num_positives in positives_by_margin.items()
        for n in range(10)
    ]
    held_out_df = create_df(spark, "x array<double>, label double", rows)
    margin = col("x")[1]
    assert PiiDetector(min_probability=0.45).calibrate(held_out_df, margin) == {
        "email": pytest.approx(0.38)
    }
    assert PiiDetector(min_probability=0.9).calibrate(held_out_df, margin) == {
        "email": pytest.approx(0.755)
    }


def test_boosted_trees_sql_converges_to_empirical_log_odds(spark):
    positive_counts = {
        (0.0, 1e-7): 10,
        (0.0, 3e-7): 80,
        (-2.0, 1e-7): 50,
        (-2.0, 3e-7): 25,
    }
    labels = np.array(
        [n < count for count in positive_counts.values() for n in range(100)], float
    )
    margin_expr = BoostedTrees(min_gain=0).margin_sql(
        np.repeat(list(positive_counts), 100, axis=0), labels
    )
    features_df = create_df(
        spark, "x array<double>", [(features,) for features in positive_counts]
    )
    actual = [
        log_odds for (log_odds,) in as_tuples(features_df.selectExpr(margin_expr))
    ]
    assert actual == pytest.approx(
        [np.log(count / (100 - count)) for count in positive_counts.values()], abs=1e-3
    )


def test_redaction_plan_has_no_python_udf_or_shuffle(model, spark, sample_dir):
    plan = (
        model.redact(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.toString())


def test_sample_document_spans_match_reference_rules(spark, sample_dir):
    rows_by_doc_id = {
        row["doc_id"]: row
        for row in queries.find_personal_data(spark, sample_dir).toArrow().to_pylist()
    }
    for doc in read(sample_dir, "documents").itertuples():
        spans, row = by_rule(doc.text), rows_by_doc_id[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert spans or not row["spans"]
