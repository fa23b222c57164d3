"""Sentence-level toxicity classification using an SVM with a subsequence string kernel.

The kernel is approximated with Nystroem landmarks, so the SVM is linear in a few hundred features
and a sentence's margin is a sum over its words. A document's score is its maximum sentence score.
Insults are still detected when they are s p a c e d, p.u.n.c.t.u.a.t.e.d or obfuscated with
inserted letters.
"""

from __future__ import annotations

import functools
import random
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    flatten,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    transform,
    when,
)

from tillwatch.llm.attention import sigmoid
from tillwatch.llm.cluster import apply_chunked_udf, iter_chunks
from tillwatch.llm.columns import (
    DOC_ID,
    LABEL,
    ROW_STRUCT,
    TEXT,
    seeded_uniform,
    unpack_row_struct,
    sanitized_text,
)
from tillwatch.llm.sampling import TrainingSample, sample_per_class
from tillwatch.llm.string_kernel import Landmarks, SubsequenceKernel
from tillwatch.llm.words import WordCache, TokenizedBatch, group_sums, offsets
from tillwatch.runtime import materialize

# Matches the space between two standalone letters.
_SPELLING_GAP = r" (?=\p{L}(?!\p{L}))(?<=(?<![\p{L}'])\p{L} )"
# A sentence ends at a line break or terminal punctuation, after 24 words, or inside a word of over 40 characters.
_SENTENCE = r"(?:\S{1,40}+(?<![.!?])[ \t]++){0,23}\S{1,40}+"

# The bias is fixed so that out-of-distribution text is classified as clean by the full margin.
BIAS = -1.0

_STEM_LETTERS = (5, 7)
_SENTENCE_BATCH_BYTES = 32 * 1024
_NEWTON_STEPS = 50
# A z-score, relative to a random split of a word's sentences between the classes.
_SIGNIFICANCE_THRESHOLD = 3.5
# With this slope, a sentence on the margin boundary scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


def split_sentences(text: Column) -> Column:
    """Split text into sentences without dropping any words, collapsing spaced-out letters first."""
    return regexp_extract_all(_remove_spelling_gaps(text), lit(_SENTENCE), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is `BIAS` plus the weighted sum of its landmark kernel values."""

    landmarks: Landmarks
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each document's `score` (0 to 1, toxic at 0.5 or above) and `worst_sentence`.

        The result depends only on the full text, so duplicate rows get the same score. Ties go to the
        earlier sentence. Null or empty text is scored as a sentence with no words. Existing columns
        with the same names are overwritten.
        """
        score_batch = functools.partial(self._score, WordCache(self._word_margins))
        prediction = apply_chunked_udf(
            docs.sparkSession,
            score_batch,
            "score double, worst_sentence string",
            split_sentences(sanitized_text()),
        )
        scored_df = docs.select(
            struct("*").alias(ROW_STRUCT), prediction.alias("verdict")
        )
        return unpack_row_struct(
            scored_df.select(ROW_STRUCT, "verdict.*"), "score", "worst_sentence"
        )

    def _word_margins(self, words: pa.Array) -> pa.Array:
        return pa.array(self.landmarks.project(words, self.coefficients))

    def _score(self, cache: WordCache, texts: pa.ListArray) -> pa.StructArray:
        sentences = texts.flatten()
        sentence_counts = pc.list_value_length(texts).to_numpy()
        words = _get_distinct_words(sentences)
        margins = group_sums(
            cache(words.vocabulary).to_numpy()[words.codes], words.counts
        )
        sorted_indices = np.append(
            np.lexsort([-margins, np.repeat(np.arange(len(texts)), sentence_counts)]), 0
        )
        top_indices = pa.array(
            sorted_indices[offsets(sentence_counts)[:-1]], mask=sentence_counts == 0
        )
        doc_margins = (
            pa.array(margins).take(top_indices).fill_null(0.0).to_numpy() + BIAS
        )
        fields = [sigmoid(_SCORE_SLOPE * doc_margins), sentences.take(top_indices)]
        return pa.StructArray.from_arrays(fields, ["score", "worst_sentence"])


@dataclass(frozen=True)
class ToxicityClassifier:
    """Fits a `ToxicityModel` with up to `landmarks` landmarks on about `max_sentences` per class.

    `cost` trades off squared hinge loss against margin width, and `disguised_share` is the fraction
    of sentences augmented with inserted letters. The remaining parameters apply to `fit_documents`,
    which reads a bounded `sample`, selects a stem as a toxicity cue if it is `min_lift` times as
    common in toxic documents and its log-likelihood ratio reaches `min_evidence`, and runs
    `mining_passes` rounds of hard negative mining.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    max_sentences: int = 6000
    cost: float = 1.0
    disguised_share: float = 0.5
    sample: TrainingSample = TrainingSample(
        max_documents=4000, max_characters=16_000_000
    )
    min_lift: float = 20.0
    min_evidence: float = 8.0
    cues_per_document: int = 3
    mining_passes: int = 2

    def fit(self, labelled_df: DataFrame) -> ToxicityModel:
        """Fit on sentences, given as rows with a `text` and a `label` (1 for toxic, 0 for clean).

        Other labels, including null, are ignored, and rows are deduplicated. If either class is
        missing, the model classifies everything as clean.
        """
        return self._train(self._drawn(labelled_df))

    def fit_documents(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on document-level `labels` (`doc_id`, `label`) by deriving sentence-level labels.

        All sentences in a clean document are labelled clean. In a toxic document, the sentences with
        the strongest cues are labelled toxic and the rest stay unlabelled. After each fit, the
        highest-scoring sentence of every clean document is added as a hard negative, so the model
        learns to distinguish insults from similar clean text.
        """
        valid_labels_df = labels.select(DOC_ID, col(LABEL).cast("int")).filter(
            col(LABEL).isin(0, 1)
        )
        examples_df = self.sample.draw(docs, valid_labels_df)
        clean_docs_df = examples_df.filter(col(LABEL) == 0)
        clean_sentences_df = clean_docs_df.select(
            explode(split_sentences(col(TEXT))).alias(TEXT), LABEL
        )
        train_table = self._drawn(
            materialize(
                self._cue_sentences(examples_df).unionByName(clean_sentences_df)
            )
        )
        model = self._train(train_table)
        for _ in range(self.mining_passes):
            hard_negatives = (
                model.score(clean_docs_df)
                .select(col("worst_sentence").alias(TEXT), LABEL)
                .dropna()
                .toArrow()
            )
            train_table = pa.concat_tables(
                [train_table, hard_negatives], promote_options="default"
            )
            model = self._train(train_table)
        return model

    def _drawn(self, labelled_df: DataFrame) -> pa.Table:
        normalized_df = labelled_df.select(
            _remove_spelling_gaps(sanitized_text()).alias(TEXT), col(LABEL).cast("int")
        )
        sample_key = seeded_uniform(self.sample.seed, TEXT)
        return sample_per_class(
            normalized_df.filter(col(LABEL).isin(0, 1)), sample_key, self.max_sentences
        ).toArrow()

    def _cue_sentences(self, examples_df: DataFrame) -> DataFrame:
        """Select one sentence for each of a toxic document's top-ranked cue words.

        Keeping only the top cues excludes benign words shared by near-duplicates of a toxic document.
        """
        sentences_df = examples_df.filter(col(LABEL) == 1).select(
            "example", explode(split_sentences(col(TEXT))).alias(TEXT)
        )
        words_df = sentences_df.withColumn(
            "word", explode(_extract_normalized_words(col(TEXT)))
        )
        stems_df = words_df.withColumn("stem", explode(_word_prefixes(col("word"))))
        matched_df = stems_df.join(broadcast(self._cues(examples_df)), "stem")
        word_evidence_df = matched_df.groupBy("example", "word").agg(
            F.max("evidence").alias("evidence"), F.min(TEXT).alias(TEXT)
        )
        rank = row_number().over(
            Window.partitionBy("example").orderBy(desc("evidence"), "word")
        )
        top_cues_df = word_evidence_df.withColumn("turn", rank).filter(
            col("turn") <= self.cues_per_document
        )
        return top_cues_df.select(TEXT, lit(1).alias(LABEL))

    def _cues(self, examples_df: DataFrame) -> DataFrame:
        """Return up to `max_sentences` stems associated with toxic documents, with their `evidence`."""
        class_counts = dict(examples_df.groupBy(LABEL).count().collect())
        n_toxic = class_counts.get(1, 0) + 1
        n_clean = class_counts.get(0, 0) + 1
        stems = array_distinct(
            flatten(
                transform(
                    _extract_normalized_words(_remove_spelling_gaps(col(TEXT))),
                    _word_prefixes,
                )
            )
        )
        stem_counts = examples_df.select(LABEL, explode(stems).alias("stem")).groupBy(
            "stem"
        )
        stem_counts = stem_counts.agg(
            F.sum(LABEL).alias("toxic"), F.sum(1 - col(LABEL)).alias("clean")
        )

        toxic_count = col("toxic")
        clean_count = col("clean")
        expected_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
        evidence = sum(
            when(
                observed > 0, observed * log(observed / (expected_rate * class_size))
            ).otherwise(0.0)
            for observed, class_size in ((toxic_count, n_toxic), (clean_count, n_clean))
        )
        meets_min_lift = toxic_count / n_toxic >= self.min_lift * clean_count / n_clean
        cues_df = stem_counts.filter(
            meets_min_lift & (evidence >= self.min_evidence)
        ).select("stem", evidence.alias("evidence"))
        return cues_df.orderBy(desc("evidence"), "stem").limit(self.max_sentences)

    def _train(self, train_table: pa.Table) -> ToxicityModel:
        train_table = (
            train_table.group_by([TEXT, LABEL])
            .aggregate([])
            .sort_by([(TEXT, "ascending"), (LABEL, "ascending")])
        )
        texts = train_table[TEXT].combine_chunks()
        signed_labels = 2.0 * train_table[LABEL].to_numpy() - 1
        if len(set(signed_labels)) < 2:
            return ToxicityModel(Landmarks(self.kernel, texts[:0]), np.zeros(0))

        landmarks = Landmarks(
            self.kernel, self._telling_words(_get_distinct_words(texts), signed_labels)
        )
        whitening = landmarks.whitening()
        texts, signed_labels = self._with_disguises(texts, signed_labels)
        features = np.empty((len(texts), whitening.shape[1]), np.float32)
        row_offset = 0
        for words in map(
            _get_distinct_words, iter_chunks(texts, _SENTENCE_BATCH_BYTES)
        ):
            word_features = landmarks.project(words.vocabulary, whitening).astype(
                np.float32
            )
            features[row_offset : row_offset + words.n_texts] = group_sums(
                word_features[words.codes], words.counts
            )
            row_offset += words.n_texts
        return ToxicityModel(
            landmarks, whitening @ fit_svm(features, signed_labels, self.cost, BIAS)
        )

    def _with_disguises(
        self, texts: pa.Array, signed_labels: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Append copies of sampled sentences with a random letter inserted in each word, keeping their labels."""
        rng = random.Random(self.sample.seed)

        def insert_random_letter(word: str) -> str:
            position = rng.randint(1, len(word))
            return (
                word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
            )

        sampled_indices = np.array(
            rng.sample(range(len(texts)), round(self.disguised_share * len(texts))), int
        )
        augmented_texts = [
            " ".join(map(insert_random_letter, sentence.split()))
            for sentence in texts.take(sampled_indices).to_pylist()
        ]
        return pa.concat_arrays(
            [texts, pa.array(augmented_texts, texts.type)]
        ), np.append(signed_labels, signed_labels[sampled_indices])

    def _telling_words(
        self, words: TokenizedBatch, signed_labels: np.ndarray
    ) -> pa.Array:
        """Select the words most associated with each class as landmarks, allotting half to each.

        Words whose association with the toxic class could be due to chance are excluded to avoid overfitting.
        """
        vocab_size = len(words.vocabulary)
        label_sums = np.bincount(
            words.codes,
            ((signed_labels - signed_labels.mean()) / signed_labels.std())[
                words.owners
            ],
            vocab_size,
        )
        z_scores = label_sums / np.sqrt(
            np.bincount(words.codes, minlength=vocab_size) + 1
        )
        sorted_indices = np.argsort(z_scores, kind="stable")
        n_per_class = max(1, self.landmarks // 2)
        significant_indices = sorted_indices[
            z_scores[sorted_indices]
            >= min(_SIGNIFICANCE_THRESHOLD, z_scores.max(initial=0) / 2)
        ]
        return words.vocabulary.take(
            np.union1d(sorted_indices[:n_per_class], significant_indices[-n_per_class:])
        )


def fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, cost: float, bias: float
) -> np.ndarray:
    """Return the weights w that minimize |w|^2 + cost * sum(max(0, 1 - y * (w.x + bias))^2).

    Labels y are -1 or 1. Uses Newton's method in the primal (Chapelle, 2007).
    """

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            0, 1 - signed_labels * (features @ weights.astype(features.dtype) + bias)
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(compute_slack(weights) ** 2)

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_active = compute_slack(weights) > 0
        support_vectors = features[is_active]
        hessian = np.eye(len(weights)) / cost + support_vectors.T @ support_vectors
        step = (
            np.linalg.solve(
                hessian,
                (signed_labels[is_active] - bias).astype(features.dtype)
                @ support_vectors,
            )
            - weights
        )
        candidate_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(candidate_weights) > objective(weights) * (1 - 1e-6):
            break
        weights = candidate_weights
    return weights


def _remove_spelling_gaps(text: Column) -> Column:
    return regexp_replace(text, _SPELLING_GAP, "")


def _extract_normalized_words(text: Column) -> Column:
    """Return the distinct words in a text, lowercased and stripped of non-letters."""
    return array_distinct(
        regexp_extract_all(
            regexp_replace(lower(text), r"[^\p{L}\s]+", ""), lit(r"\S+"), 0
        )
    )


def _word_prefixes(word: Column) -> Column:
    """Return the space-terminated word and its prefixes, which act as stems to group inflected forms."""
    terminated_word = concat(word, lit(" "))
    return array(
        terminated_word,
        *(left(terminated_word, lit(length)) for length in _STEM_LETTERS),
    )


def _get_distinct_words(found: pa.Array) -> TokenizedBatch:
    return TokenizedBatch.of(found).letters_only().distinct()
