"""Tests for attention network gradients and quality scoring trained only on document-level labels."""

import random

import numpy as np
import pytest

from tests.compare import as_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read
from tillwatch.llm import queries
from tillwatch.llm.attention import GatedAttention
from tillwatch.llm.quality import QualityClassifier


def make_corrupted_text(rng, num_passages, corrupted_index):
    """Generate text made of 64-word passages and corrupt the one at `corrupted_index`."""
    passages = [prose(rng, 64) for _ in range(num_passages)]
    passages[corrupted_index] = passages[corrupted_index].upper().replace(" ", "$$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    low_quality_texts = [
        make_corrupted_text(rng, 8, rng.randrange(8)) for _ in range(100)
    ]
    docs = documents(
        spark,
        [
            *low_quality_texts,
            *(prose(rng, rng.randint(20, 900)) for _ in range(200)),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = docs.selectExpr(
        "doc_id", "if(doc_id < 301, int(doc_id >= 100), NULL) AS label"
    )
    return QualityClassifier().fit(docs, labels)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(size=param.shape) for param in GatedAttention.initial(3, 2, rng))
    )
    instances = rng.normal(size=(7, 3))
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(param, index, delta):
        param[index] += delta
        scores = network.forward(instances, bag_sizes).scores
        param[index] -= delta
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for param, grad in zip(network, network.gradient(instances, bag_sizes, labels)):
        for index in np.ndindex(param.shape):
            assert grad[index] == pytest.approx(
                (
                    compute_perturbed_loss(param, index, 1e-6)
                    - compute_perturbed_loss(param, index, -1e-6)
                )
                / 2e-6,
                abs=1e-7,
            )


def test_attention_locates_corrupted_passage_in_unseen_document(model, spark):
    rng = random.Random(1)
    corrupted_indices = [0, 7, 19]
    texts = [
        *(make_corrupted_text(rng, 20, index) for index in corrupted_indices),
        prose(rng, 20 * 64),
        prose(rng, 30),
    ]
    scored = sorted(
        as_tuples(
            model.score(documents(spark, texts)).select("doc_id", "score", "attention")
        )
    )
    assert [score > 0.5 for _, score, _ in scored] == [False] * 3 + [True] * 2
    assert [np.argmax(attention) for *_, attention in scored[:3]] == corrupted_indices


def test_scores_edge_case_duplicate_and_long_texts(model, spark):
    long_text = prose(random.Random(2), 64 * 1500)
    scored = (
        model.score(documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]))
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        for row in scored
    )
    assert [len(row["attention"]) for row in scored] == [1] * len(EDGE_CASE_TEXTS) + [
        1500
    ] * 2
    assert scored[0]["score"] == pytest.approx(scored[1]["score"])
    assert 0.5 < scored[-1]["score"] == pytest.approx(scored[-2]["score"])


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    scored = queries.score_quality(spark, sample_dir).toArrow().to_pandas()
    held_out = scored[scored.held_out].merge(read(sample_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95
