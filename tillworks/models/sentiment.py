"""Train a naive Bayes sentiment classifier on high- and low-rated reviews and score review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.sizing import repartition_small_input

# Match words in any script, and individual symbols such as emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}']+|\p{So}"

_LABEL = (
    "CASE WHEN rating BETWEEN 4 AND 5 THEN 1L WHEN rating BETWEEN 1 AND 2 THEN 0L END"
)


def scores(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Score the ``sentiment`` of each review that has text, from 0 (negative) to 1 (positive).

    ``label`` is 1 for ratings of 4-5 and 0 for ratings of 1-2. Labelled reviews up to the cutoff
    form the training set, and later ones are marked ``held_out``. If the training set lacks either
    class, all scores are 0.5.
    """
    text_reviews = (
        repartition_small_input(reviews.filter("review_text <> ''"))
        .selectExpr("review_id", "review_date", "review_text", f"{_LABEL} AS label")
        .withColumn(
            "held_out",
            F.expr(f"(isnotnull(label) AND review_date > '{cutoff}') IS TRUE"),
        )
    )
    is_training_row = F.col("label").isNotNull() & (F.col("review_date") <= cutoff)
    (has_both_labels,) = (
        text_reviews.filter(is_training_row)
        .selectExpr("min(label) < max(label)")
        .first()
    )

    sentiment = F.lit(0.5)
    if has_both_labels:
        text_reviews = _with_ngram_features(text_reviews)
        text_reviews = (
            NaiveBayes(smoothing=0.1)
            .fit(text_reviews.filter(is_training_row))
            .transform(text_reviews)
        )
        sentiment = vector_to_array("probability")[1]
    return text_reviews.select(
        "review_id", "review_date", "label", "held_out", sentiment.alias("sentiment")
    )


def _with_ngram_features(df: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram features. Bigrams distinguish "not bad" from "bad"."""
    tokens = F.regexp_extract_all(F.lower("review_text"), F.lit(_TOKEN_PATTERN), 0)
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    with_bigrams = ngram.transform(df.withColumn("words", tokens))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
