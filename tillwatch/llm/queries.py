"""Corpus operators with production settings, exposed as functions of `(spark, data_dir)`.

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic) and `embeddings` (vec_id, embedding). Classifiers exclude a fixed holdout
set from training to allow unbiased evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwatch.llm import packing
from tillwatch.llm.columns import DOC_ID, EMBEDDING, LABEL, TEXT, VEC_ID, map_lookup
from tillwatch.llm.embedding_dedup import EmbeddingDeduplicator
from tillwatch.llm.language import LanguageIdentifier, LanguageModel
from tillwatch.llm.mixing import Level, Mixture
from tillwatch.llm.pii.candidates import KINDS
from tillwatch.llm.pii.detector import PiiDetector, PiiModel
from tillwatch.llm.pii.examples import generate_synthetic_examples
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.simhash import SimHash
from tillwatch.llm.substrings import RepeatRemover
from tillwatch.llm.tokens import Tokenizer
from tillwatch.llm.top_k import TopK, quantize
from tillwatch.llm.toxicity import ToxicityClassifier
from tillwatch.sources.tables import read_table, read_tables

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"

SIMHASH = SimHash(shingle_words=3, max_distance=2)
SEQUENCE_TOKENS = 1024

# Sources for each curated domain. All other sources default to the web domain.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE = Mixture(
    levels=(
        Level("domain", {"web": 0.55, "books": 0.25, "news": 0.2}),
        Level("lang", {"en": 0.52, "de": 0.16, "es": 0.16, "fr": 0.16}, default=0.02),
        Level("source"),
    ),
    corpus_share=1.0,
    max_epochs=2,
    seed=42,
)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the documents from training."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = _is_held_out(0, of=5)
    train_labels = labels.filter(~held_out).select(DOC_ID, col("toxic").alias(LABEL))
    model = ToxicityClassifier().fit_documents(docs, train_labels)
    return _select_predictions(model.score(docs), held_out)


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9) and near-duplicate group."""
    return EmbeddingDeduplicator(threshold=0.9).groups(
        read_table(spark, data_dir, EMBEDDINGS)
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups_df = SIMHASH.groups(read_table(spark, data_dir, DOCUMENTS))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the documents from training."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = _is_held_out(1, of=3)
    train_labels = labels.filter(~held_out).select(DOC_ID, col("quality").alias(LABEL))
    model = QualityClassifier().fit(docs, train_labels)
    return _select_predictions(model.score(docs), held_out)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each piece's position and token ID checksum."""
    return packing.pack(
        document_pieces(read_table(spark, data_dir, DOCUMENTS)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    predictions_df = fit_language_model(docs).identify(docs)
    return predictions_df.select(
        DOC_ID, _is_held_out(1, of=3), "lang_pred", "score", "ambiguous", "runner_up"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch that includes it."""
    docs = with_domain_and_token_count(read_table(spark, data_dir, DOCUMENTS))
    return MIXTURE.select(docs.select(DOC_ID, "domain", "lang", "source", "n_tokens"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, returning word counts and a hash of the remaining text."""
    cleaned_df = RepeatRemover(window=35).remove(read_table(spark, data_dir, DOCUMENTS))
    return cleaned_df.select(
        DOC_ID, "n_words", "n_removed", sha2(TEXT, 256).alias("kept_sha256")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a hash of the rule-based spans, plus all spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, DOCUMENTS).select(DOC_ID, TEXT)
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    digest = sha2(serialize_spans(rule_spans), 256).alias("base_sha256")
    detected_df = fit_pii_model(docs).detect(docs)
    return detected_df.select(
        DOC_ID,
        *map(count_rule_spans, KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by quantized inner product for each vector whose ID is a multiple of 50."""
    vectors_df = read_table(spark, data_dir, EMBEDDINGS).withColumn(
        EMBEDDING, quantize(col(EMBEDDING), 256)
    )
    return TopK(k=5).search(vectors_df.filter(col(VEC_ID) % 50 == 0), vectors_df)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the held-out third of the documents."""
    return LanguageIdentifier().fit(docs.filter(~_is_held_out(1, of=3)))


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit the PII model on synthetic values inserted into text from `docs`."""
    return PiiDetector().fit(generate_synthetic_examples(docs))


def with_domain_and_token_count(docs: DataFrame) -> DataFrame:
    """Add the `domain` (derived from `source`) and `n_tokens` columns required by the mixture."""
    source_to_domain = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    return load_tokenizer().with_token_counts(
        docs.withColumn("domain", map_lookup(col("source"), source_to_domain, "web"))
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a sequence, each with its token `ids` and their CRC-32."""
    return packing.split_into_pieces(
        docs, load_tokenizer(), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", crc32("ids"))


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=2,
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold. Null IDs count as held out, since they cannot have been trained on."""
    doc_fold = crc32(col(DOC_ID).cast("string")) % of
    return coalesce(doc_fold == fold, lit(True)).alias("held_out")


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    return scored_df.select(
        DOC_ID, held_out, "score", (col("score") >= 0.5).cast("int").alias("predicted")
    )
