"""Tests for codewords, decoding and language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from tests.compare import as_tuples
from tests.llm.corpus import documents, prose, read
from tests.made_up import create_df
from tillwatch.llm import queries
from tillwatch.llm.language import LanguageIdentifier, LanguageModel, NGrams, codewords

SYLLABLES = {
    "north": ("sko", "vin", "ul", "ta", "ri"),
    "south": ("mba", "zo", "we", "ta", "ri"),
    "east": ("語", "文", "日", "本", "の"),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 60, syllables), language)
        for language, syllables in SYLLABLES.items()
        for _ in range(40)
    ]
    rows += [(None, "north"), ("1 2 3", "digits"), ("unlabelled words", None)]
    docs = create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    return LanguageIdentifier().fit(docs)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (6, 11), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codebook = codewords(languages)
    hamming_distances = (codebook[:, None] != codebook[None]).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)

    def decode(margins, reliability):
        weights = reliability / reliability.sum(axis=1, keepdims=True)
        decoder = LanguageModel(
            tuple("abcd"), NGrams(), np.zeros((0, 7)), codebook, weights, 1.5
        )
        return decoder.distances(margins).argmin(axis=1)

    assert (
        decode(codebook[2] * (1 - 2 * np.eye(7)), np.ones((4, 7))).tolist() == [2] * 7
    )
    unreliable_bits = np.isin(
        np.arange(7), np.flatnonzero(codebook[2] != codebook[3])[:3]
    )
    corrupted_margins = np.where(unreliable_bits, codebook[3], codebook[2])[None]
    assert decode(corrupted_margins, np.ones((4, 7))).tolist() == [3]
    assert decode(
        corrupted_margins, np.tile(np.where(unreliable_bits, 0.05, 1), (4, 1))
    ).tolist() == [2]


def test_identifies_unseen_short_long_and_duplicate_texts(model, spark):
    rng = random.Random(1)
    cases = [
        (prose(rng, size, SYLLABLES[language]), language)
        for language in SYLLABLES
        for size in (8, 50_000)
    ]
    cases += [cases[0], (cases[2][0].upper().replace(" ", "!! "), "south")]
    predictions = (
        model.identify(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [row["lang_pred"] for row in predictions] == [
        language for _, language in cases
    ]
    assert all(
        0.7 < row["score"] <= 1 and not row["ambiguous"] and row["verdict"] == "mine"
        for row in predictions
    )


def test_flags_and_filters_non_alphabetic_or_ambiguous_texts(model, spark):
    rng = random.Random(2)
    unambiguous_texts = [
        prose(rng, 30, SYLLABLES[language]) for language in ("north", "south")
    ]
    docs = documents(
        spark, [None, "", "12 + 34 \U0001f6d2", "ta ri tari", *unambiguous_texts]
    )
    predictions = sorted(
        as_tuples(
            model.identify(docs).select(
                "doc_id", "lang_pred", "score", "ambiguous", "runner_up"
            )
        )
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, True, None)] * 3
    assert predictions[3][3] and {predictions[3][1], predictions[3][4]} == {
        "north",
        "south",
    }
    assert sorted(as_tuples(model.keep(docs).select("doc_id"))) == [(4,), (5,)]
    assert as_tuples(model.keep(docs, ["south"])) == as_tuples(docs.where("doc_id = 5"))


def test_single_language_needs_no_classifier(spark):
    docs = create_df(
        spark, "doc_id bigint, text string, lang string", [(1, "some words", "only")]
    )
    predictions = LanguageIdentifier().fit(docs).identify(docs)
    assert as_tuples(predictions) == [
        (1, "some words", "only", "only", 1.0, False, None)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = (
        queries.identify_languages(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(read(sample_dir, "documents"))
    )
    assert 0.25 < predictions.held_out.mean() < 0.4
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99
    assert predictions.ambiguous.mean() < 0.01
