"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 (Dietterich and Bakiri, 1995). One logistic
regression on hashed character n-grams predicts each bit. Decoding is loss-weighted (Escalera et
al., 2010): the distance to a language is the exponential loss of its codeword, with each bit
weighted by its prediction accuracy for that language.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct

from tillwatch.llm.attention import sigmoid
from tillwatch.llm.cluster import (
    apply_chunked_udf,
    iter_chunks,
    map_chunks,
    prepare_workers,
)
from tillwatch.llm.columns import (
    DOC_ID,
    LABEL,
    ROW_STRUCT,
    TEXT,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.sampling import TrainingSample
from tillwatch.llm.words import (
    WordCache,
    TokenizedBatch,
    characters,
    group_sums,
    places,
    splitmix64_mix,
)

UNDETERMINED = "und"

_MAX_EXHAUSTIVE_LANGUAGES = 5
_RANDOM_CODE_TRIALS = 50
_WORD_BATCH_BYTES = 64 * 1024
# The shard count is reduced if needed so each shard gets about this many texts of the rarest language.
_EXAMPLES_PER_SHARD = 10
# Initial Adagrad accumulator value, so that an n-gram seen once gets only a small weight.
_INITIAL_SQUARED_GRADIENTS = 0.01
_MAX_MARGIN = 30.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, runner_up string"
)


def codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 per language.

    Small language sets use an exhaustive code. Larger ones use 10 log2(n_languages) balanced splits,
    choosing from several random codes the one with the largest minimum Hamming distance.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = list(itertools.product((1.0, -1.0), repeat=n_languages - 1))[1:]
        return np.array([(1.0, *split) for split in splits]).T
    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        (-1.0) ** np.arange(n_languages)[:, None],
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class NGrams:
    """Counts of character n-grams of length 1 to `longest` in lower-cased words, hashed into `buckets`.

    Counts are scaled down to `passage_words` words, the length on which the classifiers are
    trained. Shorter texts provide less evidence and so produce smaller margins.
    """

    longest: int = 4
    buckets: int = 1 << 16
    passage_words: int = 12

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of all n-grams, flattened in word order, and the n-gram count per word."""
        code_points, word_indices = characters(words)
        hashes = np.zeros((len(code_points), self.longest), np.uint64)
        within_word = np.zeros(hashes.shape, bool)
        rolling_hash = np.zeros(len(code_points) + 1, np.uint64)
        for offset in range(min(self.longest, len(code_points))):
            rolling_hash = splitmix64_mix(rolling_hash[:-1] + code_points[offset:])
            hashes[: len(rolling_hash), offset] = rolling_hash
            within_word[: len(rolling_hash), offset] = (
                word_indices[: len(rolling_hash)] == word_indices[offset:]
            )
        counts = np.bincount(word_indices, within_word.sum(axis=1), len(words)).astype(
            np.int64
        )
        return (hashes[within_word] % self.buckets).astype(np.int64), counts


@dataclass(frozen=True)
class LanguageModel:
    """Fitted bit classifiers. `code` and `reliability` have a row per language and a column per bit."""

    languages: tuple[str, ...]
    ngrams: NGrams
    weights: np.ndarray
    code: np.ndarray
    reliability: np.ndarray
    min_lead: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, `ambiguous` and `runner_up` to each document.

        A prediction is ambiguous unless the runner-up's distance is at least `min_lead` times the
        best distance; ties are broken by language sort order. Texts that are null or have no letters
        are labelled `und` and ambiguous with score 0, as are all texts if the model has no languages.
        Predictions use the full text and nothing else, so duplicate rows get the same result. Existing
        columns with the same names are overwritten.
        """
        predictions_df = docs.select(
            struct("*").alias(ROW_STRUCT),
            self._verdict(docs.sparkSession).alias("verdict"),
        )
        return unpack_row_struct(
            predictions_df.select(ROW_STRUCT, "verdict.*"),
            *predictions_df.schema["verdict"].dataType.names,
        )

    def keep(
        self, docs: DataFrame, languages: Collection[str] | None = None
    ) -> DataFrame:
        """Filter to documents unambiguously in one of `languages` (default: all trained languages)."""
        predictions_df = docs.select(
            struct("*").alias(ROW_STRUCT),
            self._verdict(docs.sparkSession).alias("verdict"),
        )
        is_allowed = col("verdict.lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        return unpack_row_struct(
            predictions_df.filter(is_allowed & ~col("verdict.ambiguous"))
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each text's bit margins against each codeword."""
        odds = np.exp(np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN))
        return (1 / odds) @ (self.reliability * (self.code > 0)).T + odds @ (
            self.reliability * (self.code < 0)
        ).T

    def bit_hits(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Count the `passages` and correct predictions (`right`) for each labelled text and `bit`."""
        words, passage_counts = (
            TokenizedBatch.of(chunk[TEXT])
            .letters_only()
            .in_passages(self.ngrams.passage_words)
        )
        label_ids = np.array(
            [self.languages.index(label) for label in chunk[LABEL].to_pylist()]
        )
        is_correct = (
            self._margins(words, WordCache(self._word_margins))
            * self.code[np.repeat(label_ids, passage_counts)]
            > 0
        )
        n_bits = self.code.shape[1]
        return pa.record_batch(
            {
                "language": np.repeat(label_ids, n_bits),
                "bit": places(np.full(len(chunk), n_bits)),
                "passages": np.repeat(passage_counts, n_bits),
                "right": group_sums(
                    is_correct.astype(np.int64), passage_counts
                ).ravel(),
            }
        )

    def _verdict(self, spark: SparkSession) -> Column:
        return apply_chunked_udf(
            spark,
            functools.partial(self._decode, WordCache(self._word_margins)),
            _PREDICTION_SCHEMA,
            sanitized_text(),
        )

    def _word_margins(self, words: pa.Array) -> pa.Array:
        ngram_batches = map(self.ngrams.of, iter_chunks(words, _WORD_BATCH_BYTES))
        sums = np.concatenate(
            [
                self.weights[:0],
                *(group_sums(self.weights[buckets], n) for buckets, n in ngram_batches),
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )

    def _margins(self, words: TokenizedBatch, cache: WordCache) -> np.ndarray:
        word_margins = (
            cache(words.vocabulary)
            .flatten()
            .to_numpy()
            .reshape(len(words.vocabulary), self.code.shape[1])
        )
        sums = np.zeros((words.n_texts, self.code.shape[1]))
        for bit, margins in enumerate(word_margins.T.astype(np.float64, order="C")):
            sums[:, bit] = group_sums(margins[words.codes], words.counts)
        return sums / np.maximum(1, words.counts / self.ngrams.passage_words)[:, None]

    def _decode(self, cache: WordCache, texts: pa.Array) -> pa.StructArray:
        words = TokenizedBatch.of(texts).letters_only()
        # Pad with two zero-similarity columns so that every text has a top prediction and a runner-up.
        similarity = np.zeros((len(texts), len(self.languages) + 2))
        similarity[:, :-2] = 1 / np.maximum(
            self.distances(self._margins(words, cache)), math.exp(-_MAX_MARGIN)
        )
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :2]
        best, second_best = np.take_along_axis(similarity, top_indices, axis=1).T
        has_prediction = (words.counts > 0) & (best > 0)

        labels = pa.array([*self.languages, None, None], pa.string())
        prediction, runner_up = (
            labels.take(pa.array(indices, mask=~has_prediction))
            for indices in top_indices.T
        )
        score = np.divide(
            best, similarity.sum(axis=1), out=np.zeros(len(texts)), where=has_prediction
        )
        fields = [
            prediction.fill_null(UNDETERMINED),
            score,
            ~has_prediction | (best < self.min_lead * second_best),
            runner_up,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "ambiguous", "runner_up"]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fits a `LanguageModel` on a bounded `sample` using parameter mixing (Mann et al., 2009).

    The sample is split into up to `shards` shards. Each trains all bit classifiers at once, for
    `steps` Adagrad steps on batches of passages balanced by language. The weights are then averaged.
    """

    ngrams: NGrams = NGrams()
    sample: TrainingSample = TrainingSample(
        max_documents=1000, max_characters=3_000_000
    )
    shards: int = 8
    steps: int = 200
    batch_per_language: int = 16
    rate: float = 0.05
    min_lead: float = 3.0

    def fit(self, docs: DataFrame, language_col: str = "lang") -> LanguageModel:
        """Train on documents with a non-null `language_col` and id, and at least one letter in the text."""
        labels_df = docs.select(DOC_ID, col(language_col).cast("string").alias(LABEL))
        train_df = self.sample.draw(docs, labels_df).filter(col(TEXT).rlike(r"\p{L}"))
        label_counts = dict(train_df.groupBy(LABEL).count().collect())
        code = codewords(len(label_counts), self.sample.seed)
        weights = np.zeros((self.ngrams.buckets, code.shape[1]), np.float32)
        model = LanguageModel(
            tuple(sorted(label_counts)),
            self.ngrams,
            weights,
            code,
            np.ones(code.shape),
            self.min_lead,
        )
        if len(label_counts) < 2:
            return model
        model = replace(
            model,
            weights=self._mixed_weights(model, train_df, min(label_counts.values())),
        )
        return replace(model, reliability=_reliability(model, train_df))

    def _mixed_weights(
        self, initial_model: LanguageModel, train_df: DataFrame, min_label_count: int
    ) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            weights = self._train(initial_model, shard.sort_by("example")).ravel()
            return pa.table(
                {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
            )

        prepare_workers(train_df.sparkSession)
        n_shards = max(1, min(self.shards, min_label_count // _EXAMPLES_PER_SHARD))
        by_shard = train_df.withColumn("shard", pmod("example", n_shards)).groupBy(
            "shard"
        )
        shard_weights_df = by_shard.applyInArrow(train_shard, "slot long, weight float")
        flat_indices, sums = (
            shard_weights_df.groupBy("slot").agg(F.sum("weight")).toArrow().columns
        )
        weights = initial_model.weights.copy()
        weights.flat[flat_indices.to_numpy()] = sums.to_numpy() / n_shards
        return weights

    def _train(self, initial_model: LanguageModel, shard: pa.Table) -> np.ndarray:
        words, passage_counts = (
            TokenizedBatch.of(shard[TEXT].combine_chunks())
            .letters_only()
            .in_passages(self.ngrams.passage_words)
        )
        label_ids = np.repeat(
            [
                initial_model.languages.index(label)
                for label in shard[LABEL].to_pylist()
            ],
            passage_counts,
        )
        indices_by_language = [
            np.flatnonzero(label_ids == language) for language in np.unique(label_ids)
        ]
        rng = np.random.default_rng(self.sample.seed)
        starts = np.cumsum(words.counts) - words.counts

        weights = initial_model.weights.copy()
        squared_grads = np.full_like(initial_model.weights, _INITIAL_SQUARED_GRADIENTS)
        for _ in range(self.steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, self.batch_per_language)
                    for indices in indices_by_language
                ]
            )
            word_counts = words.counts[batch]
            word_ids = words.codes[
                np.repeat(starts[batch], word_counts) + places(word_counts)
            ]
            buckets, ngrams_per_word = self.ngrams.of(words.vocabulary.take(word_ids))
            ngrams_per_passage = group_sums(ngrams_per_word, word_counts)
            targets = initial_model.code[label_ids[batch]]
            residuals = (
                targets
                * sigmoid(-targets * group_sums(weights[buckets], ngrams_per_passage))
                / len(batch)
            )

            active_buckets, bucket_counts = np.unique(buckets, return_counts=True)
            neg_grads = group_sums(
                np.repeat(residuals, ngrams_per_passage, axis=0)[
                    np.argsort(buckets, kind="stable")
                ],
                bucket_counts,
            )
            squared_grads[active_buckets] += neg_grads**2
            weights[active_buckets] += (
                self.rate * neg_grads / np.sqrt(squared_grads[active_buckets])
            )
        return weights


def _reliability(model: LanguageModel, train_df: DataFrame) -> np.ndarray:
    """Compute each bit's accuracy on the passages of each language, normalized to sum to 1 per language."""
    counts_df = map_chunks(
        train_df, model.bit_hits, "language long, bit long, passages long, right long"
    )
    smoothed_accuracy = (F.sum("right") + 1) / (F.sum("passages") + 2)
    accuracy = np.full(model.code.shape, 0.5)
    for language, bit, bit_accuracy in (
        counts_df.groupBy("language", "bit").agg(smoothed_accuracy).collect()
    ):
        accuracy[language, bit] = bit_accuracy
    return accuracy / accuracy.sum(axis=1, keepdims=True)
