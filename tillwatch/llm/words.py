"""Dictionary-encoded tokenization of text batches, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CACHE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of tokenized texts. Word i is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )._without_empty()

    def letters_only(self) -> TokenizedBatch:
        """Lowercase each word and strip non-letters, dropping words that become empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"\PL+", ""
        ).dictionary_encode()
        codes = normalized.indices.to_numpy()[self.codes]
        return TokenizedBatch(
            normalized.dictionary, codes, self.owners, self.n_texts
        )._without_empty()

    def distinct(self) -> TokenizedBatch:
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = np.sort(self.owners << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return TokenizedBatch(
            self.vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, self.n_texts
        )

    def in_passages(self, max_words: int) -> tuple[TokenizedBatch, np.ndarray]:
        """Return the batch regrouped into passages of up to `max_words` words, and the passage count per text.

        Texts are split evenly. A text with no words produces one empty passage.
        """
        passage_counts = np.maximum(1, -(-self.counts // max_words))
        relative_indices = (
            self.positions * passage_counts[self.owners] // self.counts[self.owners]
        )
        passage_indices = offsets(passage_counts)[self.owners] + relative_indices
        return (
            TokenizedBatch(
                self.vocabulary, self.codes, passage_indices, int(passage_counts.sum())
            ),
            passage_counts,
        )

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes for each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, entries)), "<u8"
        ).reshape(-1, 2)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word in its text."""
        return places(self.counts)

    def _without_empty(self) -> TokenizedBatch:
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return TokenizedBatch(
            self.vocabulary,
            self.codes[is_nonempty],
            self.owners[is_nonempty],
            self.n_texts,
        )


class WordCache:
    """Caches the per-word results of an expensive function, using up to roughly `limit` bytes."""

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ) -> None:
        self._compute, self._limit = compute_fn, limit
        self._words = pa.array([], pa.string())
        self._results = compute_fn(self._words)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses. Words must be distinct."""
        if self._words.nbytes + self._results.nbytes > self._limit:
            # Frequent words tend to be cached first, so evict the newer half.
            midpoint = len(self._words) // 2
            self._words, self._results = (
                self._words[:midpoint],
                self._results[:midpoint],
            )

        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._results.take(cache_indices)


def characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and their word indices."""
    padded_text = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    return (
        np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(np.uint64),
        word_indices,
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given consecutive group sizes."""
    starts = offsets(counts)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of rows. Empty groups sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, offsets(counts)[:-1][counts > 0])
    return sums


def pack_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive groups of rows into an Arrow binary array with one value per group."""
    byte_offsets = offsets(counts) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the `offsets` of its values."""
    binary_array = values.cast(pa.large_binary())
    _, byte_offsets, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )
