"""Five-stage pipeline that converts a data folder's ``documents`` table into training tokens.

Each stage takes the Spark session, the previous stage's output, and the data folder. All stages
except the last return the ``documents`` schema. Every stage drops extra columns regardless of name,
processes texts of any length without truncation, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe, minhash, mixing, passages, standard, toxicity
from tillworks.llm.texts import WORD_PATTERN
from tillworks.operators.sizing import repartition_small_input
from tillworks.sources.scratch import materialize, temporary_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the data folder's labelled documents.

    Only the text is scored, with null treated as empty, so duplicate rows get the same result.
    """
    model = toxicity.fit(*standard.read_training_tables(spark, sf_dir))
    return toxicity.drop_toxic(_documents(docs), model, threshold=standard.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Duplicate rows are reduced to one. Other rows with a null id, null text or no words are kept.
    """
    return minhash.drop_near_duplicates(_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages seen in an earlier document, and drop documents that lose every word.

    Rows with a null id or a null or empty text pass through unchanged. Duplicate rows are not
    matched against each other.
    """
    deduped_df = passages.remove_repeated_passages(_documents(docs))
    is_unchanged = F.col("removed_words") == 0
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the standard source mix. Copies keep the original id.

    Null is treated as a separate source, rows without words are kept exactly once, and duplicate
    rows are counted individually.
    """
    return mixing.resample_documents(
        _documents(docs),
        standard.source_weights,
        budget=standard.MIX_BUDGET,
        max_copies=standard.MIX_MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode back to the text.

    Returns one row per input row, including duplicates. A null or empty text has no tokens.
    """
    encoded_df = bpe.encode(
        _documents(docs), standard.load_default_tokenizer(), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = nvl(text, '') AS decodes_to_text",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output in the shared folder."""
    docs = standard.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_steps(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _documents(docs: DataFrame) -> DataFrame:
    return repartition_small_input(docs.select(*DOCUMENT_COLUMNS))
