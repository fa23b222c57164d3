"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages with a single document-level label. Passages are encoded, gated
attention learns which ones determine the label, and the attention-pooled representation is scored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillwatch.llm.attention import GatedAttention
from tillwatch.llm.cluster import apply_chunked_udf
from tillwatch.llm.columns import (
    DOC_ID,
    LABEL,
    ROW_STRUCT,
    TEXT,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.sampling import TrainingSample
from tillwatch.llm.words import TokenizedBatch, get_bytes_and_offsets, offsets, places

# A word's shape combines the classes of its first, middle and last bytes. Unlisted bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    bytes(range(128, 256)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_LENGTH_BUCKETS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = _NUM_BYTE_CLASSES**3 + _LENGTH_BUCKETS + _WORD_BUCKETS + 3

# Decay rates (beta1, beta2) for Adam's first and second moment estimates.
_ADAM_DECAYS = (0.9, 0.999)


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with `NUM_FEATURES` features per passage, and the passage count of each text.

    The features are square roots of proportions: the frequencies of word shapes, word lengths and
    hashed words, the fractions of consecutive repeats and distinct words, and the passage fill ratio.
    """
    words, passage_counts = TokenizedBatch.of(texts).in_passages(passage_words)
    vocab_bytes, vocab_offsets = get_bytes_and_offsets(words.vocabulary)
    classes = _BYTE_TO_CLASS[np.append(vocab_bytes, 0)]
    starts = vocab_offsets[:-1]
    ends = vocab_offsets[1:]
    shapes = (
        classes[starts] * _NUM_BYTE_CLASSES + classes[(starts + ends) // 2]
    ) * _NUM_BYTE_CLASSES + classes[ends - 1]
    hash_buckets = (words.digests()[:, 0] % _WORD_BUCKETS).astype(np.int64)

    def histogram(word_buckets: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = words.owners * num_buckets + word_buckets[words.codes]
        return np.bincount(flat_indices, minlength=words.n_texts * num_buckets).reshape(
            -1, num_buckets
        )

    repeats_previous = (words.codes == np.roll(words.codes, 1)) & (words.positions > 0)
    counts = np.column_stack(
        [
            histogram(shapes, _NUM_BYTE_CLASSES**3),
            histogram(np.minimum(ends - starts, _LENGTH_BUCKETS - 1), _LENGTH_BUCKETS),
            histogram(hash_buckets, _WORD_BUCKETS),
            np.bincount(words.owners[repeats_previous], minlength=words.n_texts),
            words.distinct().counts,
            words.counts**2 / passage_words,
        ]
    )
    return (
        np.sqrt(counts / np.maximum(1, words.counts)[:, None], dtype=np.float32),
        passage_counts,
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted network over passages of up to `passage_words` words."""

    network: GatedAttention
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a quality `score` from 0 to 1 and per-passage `attention` weights to each document.

        Scores depend only on the full text, so duplicate rows get identical results. A null or empty
        text is treated as one empty passage. Existing columns with the same names are replaced.
        """
        prediction = apply_chunked_udf(
            docs.sparkSession,
            self._score,
            "score double, attention array<double>",
            sanitized_text(),
        )
        scored_df = docs.select(
            struct("*").alias(ROW_STRUCT), prediction.alias("verdict")
        )
        return unpack_row_struct(
            scored_df.select(ROW_STRUCT, "verdict.*"), "score", "attention"
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        features, passage_counts = passage_features(texts, self.passage_words)
        output = self.network.forward(features, passage_counts)
        attention = pa.ListArray.from_arrays(offsets(passage_counts), output.attention)
        return pa.StructArray.from_arrays(
            [output.scores, attention], ["score", "attention"]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fits a `QualityModel` on a bounded `sample` using Adam with class-balanced mini-batches."""

    passage_words: int = 64
    hidden: int = 16
    sample: TrainingSample = TrainingSample(
        max_documents=1500, max_characters=5_000_000
    )
    steps: int = 600
    batch_per_class: int = 16
    rate: float = 0.01
    penalty: float = 1e-4

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on `labels`, which has `doc_id` and a `label` of 1 for high quality or 0 for low quality.

        Other labels, including null, are ignored. Without any labelled text, every score is 0.5.
        """
        valid_labels = labels.select(DOC_ID, col(LABEL).cast("int")).filter(
            col(LABEL).isin(0, 1)
        )
        bag = apply_chunked_udf(
            docs.sparkSession, self._bags, "array<float>", col(TEXT)
        )
        bags = (
            self.sample.draw(docs, valid_labels)
            .select("example", LABEL, bag.alias("bag"))
            .toArrow()
            .sort_by("example")
        )
        features = pc.list_flatten(bags["bag"]).to_numpy().reshape(-1, NUM_FEATURES)
        bag_sizes = pc.list_value_length(bags["bag"]).to_numpy() // NUM_FEATURES
        return QualityModel(
            self._train(features, bag_sizes, bags[LABEL].to_numpy()), self.passage_words
        )

    def _bags(self, texts: pa.Array) -> pa.Array:
        features, passage_counts = passage_features(texts, self.passage_words)
        return pa.ListArray.from_arrays(
            offsets(passage_counts) * NUM_FEATURES, features.ravel()
        )

    def _train(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        rng = np.random.default_rng(self.sample.seed)
        network = GatedAttention.initial(NUM_FEATURES, self.hidden, rng)
        if not len(labels):
            return network

        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        bag_offsets = offsets(bag_sizes)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in _ADAM_DECAYS
        )
        beta1, beta2 = _ADAM_DECAYS
        for step in range(1, self.steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, self.batch_per_class) for indices in class_indices]
            )
            rows = np.repeat(bag_offsets[batch], bag_sizes[batch]) + places(
                bag_sizes[batch]
            )
            gradients = network.gradient(
                features[rows], bag_sizes[batch], labels[batch]
            )
            for param, grad, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                grad += self.penalty * param
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                param -= (
                    self.rate
                    * m
                    / (1 - beta1**step)
                    / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
                )
        return network
