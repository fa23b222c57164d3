"""Tests for substring deduplication against a brute-force count of all word n-grams."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tillwatch.llm.singletons import KeyBatch, ShardRouter
from tillwatch.llm.substrings import RepeatRemover


def brute_force_remove_repeats(ids, texts, window):
    tokenized = [re.findall("[^ \t-\r]+", text or "") for text in texts]
    ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(itertools.chain.from_iterable(ngrams))
    for doc_id, words, doc_ngrams in zip(ids, tokenized, ngrams):
        removed = {
            start + step
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for step in range(window)
        }
        starts, ends = (
            sorted(pos for pos in removed if pos + step not in removed)
            for step in (-1, 1)
        )
        repeats = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduplicated_text, len(words), len(removed), repeats


def test_passages_near_window_length_at_every_alignment(spark):
    rng = random.Random(0)
    texts = []
    for length, shift in itertools.product((18, 34, 35, 36, 53), range(19)):
        passage = prose(rng, length)
        texts += [
            f"{prose(rng, offset)} only{len(texts)}{offset} {passage} end{len(texts)}{offset}"
            for offset in (shift, 40)
        ]
    expected = list(brute_force_remove_repeats(range(len(texts)), texts, 35))
    assert {n_removed for *_, n_removed, _ in expected} == {0, 35, 36, 53}
    assert_rows_equal(RepeatRemover().remove(documents(spark, texts)), expected)


def test_edge_case_long_and_self_repeating_texts_with_null_and_duplicate_ids(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    repeated_line = prose(rng, 40)
    long_text = prose(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 35,
        "ho " * 36,
        f"{repeated_line}\n{repeated_line}",
        f"{long_text} {passage}",
        passage.upper(),
        passage,
    ]
    ids = list(range(len(texts)))
    for doc_id, same_text in ((100, True), (101, False), (None, True), (None, False)):
        text = prose(rng, 50)
        ids += [doc_id, doc_id]
        texts += [text, text if same_text else prose(rng, 50)]
    assert_rows_equal(
        RepeatRemover().remove(documents(spark, texts, ids)),
        brute_force_remove_repeats(ids, texts, 35),
    )


@pytest.mark.parametrize(
    "remover",
    [
        RepeatRemover(window=1),
        RepeatRemover(window=12),
        RepeatRemover(window=11, shard_bytes=300, max_fan_out=3),
    ],
    ids=["one word", "even window", "several hops"],
)
def test_matches_brute_force_on_two_word_vocabulary(spark, remover):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)] + [
        "lonely a"
    ]
    assert_rows_equal(
        remover.remove(documents(spark, texts)),
        brute_force_remove_repeats(range(81), texts, remover.window),
    )


def test_merging_a_batch_deduplicates_hot_keys():
    candidate_keys = np.array([[7, 1]] * 1000 + [[7, 2], [8, 1]], np.uint64)
    merged = KeyBatch(
        candidate_keys, np.arange(3006).reshape(-1, 3), np.array([[8, 1]], np.uint64)
    ).merged()
    assert (merged.asking.tolist(), merged.places.tolist()) == (
        [[7, 2]],
        [[3000, 3001, 3002]],
    )
    assert sorted(merged.silent.tolist()) == [[7, 1], [8, 1]]


def test_router_reaches_many_shards_in_few_hops():
    router = ShardRouter.at_least(20_000_000, lanes=1, max_fan_out=1024)
    assert (
        router.hops == 3 and router.fan_out <= 1024 and router.fan_out**3 >= 20_000_000
    )
