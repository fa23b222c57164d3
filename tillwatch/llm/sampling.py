"""Bounded, reproducible sampling for model training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillwatch.llm.columns import (
    DOC_ID,
    LABEL,
    TEXT,
    map_lookup,
    seeded_uniform,
    sanitized_text,
)
from tillwatch.runtime import materialize

MAX_CLASSES = 1000


@dataclass(frozen=True)
class TrainingSample:
    """Samples distinct, untruncated texts, up to `max_documents` and `max_characters` per class."""

    max_documents: int
    max_characters: int
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return a materialized sample with columns `example` (a hash of the text and label), `text` and `label`.

        `labels` has `doc_id` and `label`; rows with a null in either are ignored. IDs are sampled
        before any text is read, and the result does not depend on how the tables are partitioned.
        """
        sampled_ids_df = sample_per_class(
            labels.select(DOC_ID, LABEL).dropna(),
            seeded_uniform(self.seed, DOC_ID),
            self.max_documents,
        )
        texts_df = (
            docs.select(DOC_ID, TEXT)
            .join(broadcast(sampled_ids_df), DOC_ID)
            .select(sanitized_text().alias(TEXT), LABEL)
        )
        examples_df = materialize(
            texts_df.distinct().withColumn(
                "example", xxhash64(lit(self.seed), TEXT, LABEL)
            )
        )
        examples_df = examples_df.filter(F.length(TEXT) <= self.max_characters)

        doc_counts = Counter()
        char_counts = Counter()
        max_hash_by_label = {}
        for example_hash, label, length in sorted(
            examples_df.select("example", LABEL, F.length(TEXT)).collect()
        ):
            doc_counts[label] += 1
            char_counts[label] += length
            if (
                doc_counts[label] <= self.max_documents
                and char_counts[label] <= self.max_characters
            ):
                max_hash_by_label[label] = example_hash
        return examples_df.filter(
            col("example") <= map_lookup(col(LABEL), max_hash_by_label)
        )


def sample_per_class(df: DataFrame, random_value: Column, limit: int) -> DataFrame:
    """Sample about `limit` distinct rows per `label`, taking those with the lowest `random_value`.

    The total is capped at `limit` times the number of classes.
    """
    class_counts = dict(
        df.groupBy(LABEL).count().orderBy(LABEL).limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
    approx_rank = random_value * map_lookup(col(LABEL), class_counts, 0)
    return (
        df.filter(approx_rank < limit)
        .distinct()
        .orderBy(approx_rank, LABEL)
        .limit(limit * len(class_counts))
    )
