"""Tables, folds and settings shared by the corpus jobs and the pipeline.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark`` (text), each as a file or
directory named ``NAME.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe

GOOD_FROM, TOXIC_FROM = 0.3, 0.5
MIX_BUDGET, MIX_MAX_COPIES = 1.5, 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def label_is_held_out() -> Column:
    return in_fold(0, 5)


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the documents and the 80% training split of the labels."""
    labels = read_table(spark, data_dir, "labels")
    return read_table(spark, data_dir, "documents"), labels.filter(~label_is_held_out())


def source_weights(sources: Sequence[str | None]) -> list[float]:
    """Assign weights to the sources in order, cycling through 3, 1, 2."""
    return list(islice(cycle((3.0, 1.0, 2.0)), len(sources)))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
