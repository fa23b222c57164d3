"""Tests for SimHash grouping against a brute-force pairwise fingerprint comparison."""

import itertools
import random
import re

import pytest
import xxhash

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read,
    connected_components,
)
from tests.made_up import create_df
from tillwatch.llm import queries
from tillwatch.llm.simhash import SimHash


def fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def brute_force_dedup(docs):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in connected_components(fingerprints, edges).items()
    ]


def signed(number):
    return number - (number >> 63 << 64)


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = read(sample_dir, "documents")
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_dedup(zip(docs.doc_id, docs.text))
    ]
    assert len({component_id for *_, component_id in expected}) < len(docs)
    assert_rows_equal(queries.group_similar_documents(spark, sample_dir), expected)


def test_groups_distant_fingerprints_transitively(spark):
    rng = random.Random(2)
    texts = list(
        itertools.accumulate(
            [prose(rng, 3000), *(" " + prose(rng, 4) for _ in range(60))]
        )
    )
    expected = brute_force_dedup(enumerate(texts))
    assert (
        max(
            (bits ^ expected[component_id][1]).bit_count()
            for _, bits, component_id in expected
        )
        > 2
    )
    assert_rows_equal(
        SimHash().groups(documents(spark, texts)),
        [(row[0], signed(row[1]), row[2]) for row in expected],
    )


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = prose(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO  Words",
        "ÉTÉ",
        "Été",
        "été",
        "a tie of four",
        long_text,
        long_text + " more",
    ]
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in brute_force_dedup(enumerate(texts))
    ]
    assert_rows_equal(SimHash().groups(documents(spark, texts)), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(crowd=6),
        SimHash(max_distance=3),
        SimHash(segments=3),
        SimHash(max_distance=1, segments=4),
    ],
    ids=["default", "crowded", "three bits", "three segments", "spare segments"],
)
def test_finds_exactly_the_pairs_within_max_hamming_distance(spark, settings):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    fingerprints = {
        centre
        ^ sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 20, 21, 31, 32, 33, 42, 43, 62, 63], rng.randrange(5)
            )
        )
        for size, centre in enumerate(centres, 1)
        for _ in range(5 * size)
    }
    expected_pairs = (
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= settings.max_distance
    )
    edges_df = settings.links(
        create_df(spark, "node bigint", [(signed(bits),) for bits in fingerprints])
    )
    assert set(map(frozenset, as_tuples(edges_df))) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


def test_deduplicate_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    texts = (
        ["one two three"] * 3
        + ["four five six"] * 2
        + ["seven eight nine", "ten and more", None, ""]
    )
    docs_df = documents(spark, texts, ids=[5, 5, 9, None, 7, None, None, 3, 4])
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, texts[0]),
        (7, texts[4]),
        (None, texts[5]),
        (None, texts[6]),
        (3, None),
    ]
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_rejects_max_distance_too_large_to_enumerate():
    with pytest.raises(ValueError, match="max_distance"):
        SimHash(max_distance=9)


@pytest.mark.parametrize("crowd", [1024, 4])
def test_skewed_near_duplicate_groups_match_brute_force(spark, crowd):
    rng = random.Random(3)
    originals = [(prose(rng, 400), copies) for copies in (300, *[2] * 20)]
    texts = [
        f"{text} {prose(rng, 3)}" for text, copies in originals for _ in range(copies)
    ]
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in brute_force_dedup(enumerate(texts))
    ]
    assert_rows_equal(SimHash(crowd=crowd).groups(documents(spark, texts)), expected)
