"""Tests for sequence packing against the reference tokenizer and naive best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillwatch.llm import packing, queries
from tillwatch.llm.tokens import Tokenizer

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "Bé",
    "'s",
    "'",
    "12",
    "!",
    "語",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = tokenizers.Tokenizer.from_file(queries.load_tokenizer().path)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def naive_best_fit(lengths, capacity):
    """Return sorted sequence lengths from best-fit decreasing, scanning all sequences for each piece."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index
            for index, used in enumerate(sequence_lengths)
            if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def checked_sequence_lengths(placements):
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    token_ids, counts = queries.load_tokenizer().encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == list(map(ids_of, texts))


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  MIXED text"
    expected = (
        tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert Tokenizer(path, end_id=7).encode(pa.array([text]))[0].tolist() == [
        *expected,
        7,
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    lengths=st.lists(st.integers(1, 20), max_size=80),
    capacity=st.sampled_from([20, 31, 32, 33]),
)
def test_histogram_packing_matches_naive_best_fit(lengths, capacity):
    placements = [
        (
            step.first_sequence + sequence_index,
            step.first_offset + slot * step.length,
            step.length,
        )
        for step in packing.best_fit_decreasing(Counter(lengths), capacity)
        for sequence_index, slot in (
            divmod(piece_index, step.per_sequence) for piece_index in range(step.pieces)
        )
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert checked_sequence_lengths(placements) == naive_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = list(packing.best_fit_decreasing(counts, 1024))
    assert sum(step.pieces for step in plan) == sum(counts.values())
    assert len(plan) < 10_000


def test_splits_and_packs_sample_documents(spark, sample_dir, ids_of):
    expected = []
    for doc in read(sample_dir, "documents").itertuples():
        token_ids = np.array(ids_of(doc.text), "<u4")
        end_offsets = range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed = queries.pack_documents(spark, sample_dir).toArrow()
    assert_rows_equal(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    placements = as_tuples(packed.select(["sequence_id", "offset", "length"]))
    assert checked_sequence_lengths(placements) == naive_best_fit(
        packed["length"].to_pylist(), 1024
    )


def test_packing_round_trips_edge_case_long_and_duplicate_documents(strained, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 30_000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
        *["the same"] * 40,
    ]
    doc_ids = [*range(len(texts) - 40), None, *[99] * 39]
    pieces_df = packing.split_into_pieces(
        documents(strained, texts, doc_ids), queries.load_tokenizer(), 16
    )
    packed_df = packing.pack(with_conflicting_columns(pieces_df), 16)
    sequences = {
        sequence_id: np.frombuffer(content, "<u4")
        for sequence_id, content, *_ in as_tuples(packing.assemble_sequences(packed_df))
    }

    rows = packed_df.toArrow().to_pylist()
    recovered = defaultdict(dict)
    for row in rows:
        token_ids = sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
        assert recovered[row["doc_id"]].setdefault(row["start"], token_ids) == token_ids
        assert row["draw"] == "mine"
    assert (
        checked_sequence_lengths(
            (row["sequence_id"], row["offset"], row["length"]) for row in rows
        )[-1]
        == 16
    )
    assert sum(map(len, sequences.values())) == sum(len(ids_of(text)) for text in texts)
    for doc_id, text in zip(doc_ids, texts):
        assert [
            token
            for _, token_ids in sorted(recovered[doc_id].items())
            for token in token_ids
        ] == ids_of(text)


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        packing.pack(
            create_df(
                spark,
                "doc_id int, piece int, length int",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )
