"""Bounded, deterministic sampling, mainly of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import sanitize_text


def hash_sample(df: DataFrame, key_columns: Sequence[str], size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest hash of the first key column, tie-broken by key.

    The input is prefiltered to about twice that many rows. A plain top-k would collect ``size``
    rows from every partition, so its cost would grow with the input.
    """
    fraction = 2 * (size + 100) / max(df.count(), 1)
    key_hash = F.xxhash64(key_columns[0])
    return (
        df.filter(key_hash / 2.0**64 + 0.5 < fraction)
        .orderBy(key_hash, *key_columns)
        .limit(size)
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``text`` and ``label`` for the ``max_examples`` labels with the lowest id hashes.

    The labels are sampled first and then broadcast, so the corpus is scanned once and not shuffled.
    Null ids and labels other than 0 and 1 are ignored. Identical texts are deduplicated, and
    labelled 1 if any duplicate is labelled 1.
    """
    id_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    valid_labels = id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = hash_sample(valid_labels, ["id", "label"], max_examples)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id")
    return examples.groupBy(sanitize_text("text").alias("text")).agg(
        F.max("label").alias("label")
    )


def collect_examples(sample: DataFrame, column: str, max_examples: int) -> pa.Table:
    """Collect ``label`` and a bounded-width column, in an order independent of partitioning."""
    rows = sample.select(F.xxhash64("text").alias("key"), "label", column)
    return rows.limit(max_examples).toArrow().sort_by("key")
