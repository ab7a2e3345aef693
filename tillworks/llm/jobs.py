"""Corpus processing jobs. Each takes a Spark session and a data folder; see ``standard.py``.

Supervised jobs hold out a fixed fraction of the documents and flag them in the ``held_out`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    bpe,
    cross_entropy,
    embeddings,
    language,
    minhash,
    mixing,
    passages,
    quality,
    standard,
    toxicity,
)
from tillworks.llm.standard import read_table
from tillworks.operators.sizing import repartition_small_input


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and language spans, training on two thirds of them."""
    held_out = standard.in_fold(1, 3)
    model = language.fit(read_table(spark, folder, "documents").filter(~held_out))
    return language.identify_languages(_documents(spark, folder), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    model = quality.fit(*standard.read_training_tables(spark, folder))
    return _select_predictions(
        quality.score(_documents(spark, folder), model), standard.GOOD_FROM
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    model = toxicity.fit(*standard.read_training_tables(spark, folder))
    return _select_predictions(
        toxicity.score(_documents(spark, folder), model), standard.TOXIC_FROM
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how much more closely each document resembles the benchmark than the corpus."""
    return cross_entropy.score(
        _documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return minhash.near_duplicate_groups(_documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, and flag the one to keep per group."""
    groups = embeddings.find_near_duplicate_groups(
        read_table(spark, folder, "embeddings")
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages that occur in an earlier document, and report what was removed."""
    return passages.remove_repeated_passages(
        _documents(spark, folder).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the standard mix, including repeats."""
    plan = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        standard.source_weights,
        budget=standard.MIX_BUDGET,
        max_copies=standard.MIX_MAX_COPIES,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def token_digests(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = standard.load_default_tokenizer(tokenizer_folder)
    return bpe.encode(_documents(spark, folder), tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_table(spark, folder, "documents"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = standard.label_is_held_out().alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)
