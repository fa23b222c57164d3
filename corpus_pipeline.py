"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from tillwatch.llm import packing, queries
from tillwatch.llm.columns import DOC_ID, ROW_STRUCT, TEXT, unpack_row_struct
from tillwatch.sources.folders import create_scratch_folder
from tillwatch.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or whose language is ambiguous."""
    return queries.fit_language_model(docs).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return queries.SIMHASH.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`."""
    redacted_df = queries.fit_pii_model(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length(TEXT).cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample to meet the token budgets, without truncating a source's last document."""
    token_counts_df = queries.with_domain_and_token_count(
        docs.select(DOC_ID, TEXT, "lang", "source", struct("*").alias(ROW_STRUCT))
    )
    return unpack_row_struct(queries.MIXTURE.select(token_counts_df.drop(TEXT)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece a sequence and offset."""
    return packing.pack(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is written as a Parquet table in `output_dir` and read back by the next
    stage. `output_dir` defaults to a new scratch directory in shared storage.
    """
    output_dir = output_dir or create_scratch_folder(spark).path
    docs = read_table(spark, sf_dir, queries.DOCUMENTS)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
