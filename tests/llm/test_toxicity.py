"""Tests for the string kernel and for toxicity scoring on held-out text. All insults are synthetic test data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import as_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read
from tests.made_up import create_df
from tillwatch.llm import queries
from tillwatch.llm.string_kernel import Landmarks, SubsequenceKernel
from tillwatch.llm.toxicity import ToxicityClassifier, fit_svm

INSULTS = ("dimwit", "blockhead", "numskull")


def reference_kernel(a, b, kernel):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for positions in itertools.combinations(range(len(padded)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[pos] for pos in positions)] += kernel.decay**gaps
        return weights

    left = extract_features(a)
    right = extract_features(b)
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        (sum(weight * right[key] for key, weight in left.items()) / norm_product)
        ** kernel.degree
        if norm_product
        else 0
    )


def make_toxic_text(rng, n_words, insult):
    return f"{prose(rng, n_words // 2)} {insult} {prose(rng, n_words // 2)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(make_toxic_text(rng, 8, insult), 1) for insult in INSULTS * 40] + [
        (prose(rng, 9), 0) for _ in range(400)
    ]
    return ToxicityClassifier().fit(
        create_df(
            spark, "text string, label int", [*rows, (None, 0), ("ba", None), ("ba", 7)]
        )
    )


def scores(model, spark, texts):
    return [
        score
        for _, score in sorted(
            as_tuples(model.score(documents(spark, texts)).select("doc_id", "score"))
        )
    ]


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=2, max_gaps=9, decay=0.5, degree=1)],
)
def test_kernel_and_nystroem_features_match_reference(kernel):
    landmark_words = ["dimwit", "banana", "aaaaaa", "été"]
    other_words = ["dimxwit", "ananas", "aaa", "a", "", "étés", "zzzz"]
    landmarks = Landmarks(kernel, pa.array(landmark_words))
    expected = np.array(
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmark_words]
            for word in landmark_words + other_words
        ]
    )
    assert landmarks.project(
        pa.array(landmark_words + other_words), np.eye(4)
    ) == pytest.approx(expected)
    features = landmarks.project(
        pa.array(landmark_words + other_words), landmarks.whitening()
    )
    assert features @ features[:4].T == pytest.approx(expected)


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(0, 0.3, 300))
    weights = fit_svm(features, labels, cost=2.0, bias=-0.5)
    slack = np.maximum(0, 1 - labels * (features @ weights - 0.5))
    assert weights == pytest.approx(2.0 * (slack * labels) @ features, abs=0.02)


def test_flags_obfuscated_insults_but_not_clean_text(model, spark):
    rng = random.Random(1)
    obfuscated = ["dimwit", "DIMWIT!!", "d.i.m.w.i.t", "d i m w i t"]
    obfuscated += ["dimxwit", "blocckhead", "bl0ockheads", "numsskulll"]
    assert (
        min(
            scores(
                model,
                spark,
                [make_toxic_text(rng, 200, insult) for insult in obfuscated],
            )
        )
        > 0.5
    )
    assert (
        max(
            scores(
                model,
                spark,
                [prose(rng, 2000), "a dim light on the block ahead, a number"],
            )
        )
        < 0.5
    )


def test_scores_edge_case_duplicate_and_long_texts_without_truncation(model, spark):
    long_text = prose(random.Random(2), 100_000).replace(".", "")
    *clean_scores, toxic_score = scores(
        model,
        spark,
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text,
            "x" * 200_000,
            f"{long_text} numskull",
        ],
    )
    assert all(0 < score < 0.5 for score in clean_scores) and toxic_score > 0.5
    assert clean_scores[0] == clean_scores[1] and clean_scores[-2] == clean_scores[-3]
    row = model.score(documents(spark, ["Ba ne. Ku dimwit fi! Ga wen"])).first()
    assert (row["worst_sentence"], row["verdict"]) == ("Ku dimwit fi!", "mine")


def test_infers_sentence_labels_from_document_labels_despite_near_duplicates(spark):
    rng = random.Random(3)
    shared_prefix = "zorvex quilpa yandor " + " ".join(
        make_toxic_text(rng, 30, insult) for insult in INSULTS
    )
    toxic_texts = [make_toxic_text(rng, 150, insult) for insult in INSULTS * 20]
    toxic_texts += [f"{shared_prefix} {prose(rng, 3)}" for _ in range(30)]
    docs_df = documents(
        spark,
        toxic_texts + [prose(rng, 150) for _ in range(300)] + list(EDGE_CASE_TEXTS),
    )
    fitted = ToxicityClassifier().fit_documents(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS label"),
    )
    unseen_texts = [
        make_toxic_text(rng, 400, word) for word in (*INSULTS, "zorvex", "quilpa", "ba")
    ]
    assert [score > 0.5 for score in scores(fitted, spark, unseen_texts)] == [
        True
    ] * 3 + [False] * 3


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored = queries.score_toxicity(spark, larger_sample_dir).toArrow().to_pandas()
    held_out = scored[scored.held_out].merge(read(larger_sample_dir, "labels"))
    assert (
        len(scored) == len(read(larger_sample_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
