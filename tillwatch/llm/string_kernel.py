"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystroem approximation."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.cluster import iter_chunks
from tillwatch.llm.words import characters, offsets, places, splitmix64_mix

# Each occurrence is packed into one 64-bit integer: word index, subsequence hash and gap count.
_HASH_BITS = 40
_GAP_BITS = 4
_PREFILTER_SIZE = 1 << 20
_WORD_BATCH_BYTES = 8 * 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their shared subsequences of `length` characters, including word boundaries.

    An occurrence is weighted by `decay` raised to the number of skipped characters, and is ignored
    if it skips more than `max_gaps`. An inserted character therefore weakens a match without
    eliminating it. The cosine similarity of two words is raised to `degree` to suppress weak
    similarity between unrelated words. The kernel of two sentences is the sum over all pairs of
    their distinct words.
    """

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.8
    degree: int = 2

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 <= self.max_gaps < 1 << _GAP_BITS:
            raise ValueError(
                f"length must be at least 2, and max_gaps from 0 to {(1 << _GAP_BITS) - 1}"
            )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as sparse unit vectors in COO format: (word indices, subsequence hashes, weights)."""
        code_points, char_word_indices = characters(words)
        position_hashes = [
            splitmix64_mix(code_points * self.length + position)
            >> (64 - _HASH_BITS)
            << _GAP_BITS
            for position in range(self.length)
        ]
        start_keys = position_hashes[0] | char_word_indices.astype(np.uint64) << (
            _HASH_BITS + _GAP_BITS
        )
        occurrence_batches = []
        for n_gaps in range(self.max_gaps + 1):
            last_offset = self.length - 1 + n_gaps
            starts = np.flatnonzero(
                char_word_indices[:-last_offset] == char_word_indices[last_offset:]
            )
            endpoint_keys = (
                start_keys[starts] ^ position_hashes[-1][last_offset:][starts] | n_gaps
            )
            for inner_offsets in itertools.combinations(
                range(1, last_offset), self.length - 2
            ):
                occurrence_batches.append(endpoint_keys.copy())
                for position, offset in enumerate(inner_offsets, 1):
                    occurrence_batches[-1] ^= position_hashes[position][offset:][starts]

        occurrences = np.sort(np.concatenate(occurrence_batches)).view(np.int64)
        feature_keys = occurrences >> _GAP_BITS
        is_new = np.diff(feature_keys, prepend=-1) > 0
        gap_weights = self.decay ** np.arange(self.max_gaps + 1)
        weights = np.bincount(
            np.cumsum(is_new) - 1, gap_weights[occurrences & (1 << _GAP_BITS) - 1]
        )
        feature_keys = feature_keys[is_new]
        word_indices = feature_keys >> _HASH_BITS
        return (
            word_indices,
            feature_keys & (1 << _HASH_BITS) - 1,
            weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
        )


class Landmarks:
    """Landmark words that span the kernel's feature space, with an inverted index on their subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self.kernel, self.words = kernel, words
        landmark_indices, hashes, weights = kernel.features(words)
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_indices[order]
        self._weights = weights[order]
        self._hashes, self._counts = np.unique(hashes, return_counts=True)
        self._starts = offsets(self._counts)
        self._screen = np.zeros(_PREFILTER_SIZE, bool)
        self._screen[self._hashes % _PREFILTER_SIZE] = True

    def project(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by `projection`, which has one row per landmark."""
        projected_chunks = (
            self._kernel_rows(chunk) @ projection
            for chunk in iter_chunks(words, _WORD_BATCH_BYTES)
        )
        return np.concatenate([projection[:0], *projected_chunks])

    def whitening(self) -> np.ndarray:
        """Return the matrix to pass to `project` for Nystroem features, whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._kernel_rows(self.words))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _kernel_rows(self, words: pa.Array) -> np.ndarray:
        word_indices, hashes, weights = self.kernel.features(words)
        candidates = np.flatnonzero(self._screen[hashes & _PREFILTER_SIZE - 1])
        hash_indices = np.searchsorted(self._hashes[:-1], hashes[candidates])
        counts = self._counts[hash_indices] * (
            self._hashes[hash_indices] == hashes[candidates]
        )
        word_entries = np.repeat(candidates, counts)
        landmark_entries = np.repeat(self._starts[hash_indices], counts) + places(
            counts
        )
        n_landmarks = len(self.words)
        flat_indices = (
            word_indices[word_entries] * n_landmarks + self._landmark[landmark_entries]
        )
        products = weights[word_entries] * self._weights[landmark_entries]
        return (
            np.bincount(flat_indices, products, len(words) * n_landmarks).reshape(
                len(words), n_landmarks
            )
            ** self.kernel.degree
        )
