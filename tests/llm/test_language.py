"""Test language identification accuracy on held-out documents and Viterbi span segmentation."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tillworks.llm import jobs, language, standard
from tillworks.llm.arrays import lengths_to_bounds
from tillworks.session import create_small_dataframe


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, corpora.generate_text(rng, 100, lang))
        for lang in [*corpora.SYLLABLES, "north"] * 20
    ]
    rows += [(None, "unlabelled"), ("south", None), ("far", "नमस्ते दुनिया")]
    return language.fit(create_small_dataframe(spark, rows, "lang string, text string"))


@pytest.mark.parametrize("penalty", [0, 1, 4])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    bounds = lengths_to_bounds(rng.integers(0, 7, 60))
    scores = rng.integers(-4, 4, (3, bounds[-1])).astype(np.float32)
    path = language.viterbi(scores, bounds, penalty)

    def score_path(states, start):
        emission_score = sum(scores[state, i] for i, state in enumerate(states, start))
        return emission_score - penalty * sum(a != b for a, b in pairwise(states))

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(states, start)
            for states in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == best_score


def test_segments_multilingual_text_into_spans(spark, model):
    rng = random.Random(1)
    span_specs = [("north", 20), ("south", 60), ("east", 1), ("north", 10)]
    segments = [
        (corpora.generate_text(rng, count, lang).title(), lang)
        for lang, count in span_specs
    ]
    segments.append(("दुनिया", "far"))
    text = "😀 " + ", 12 ".join(segment for segment, _ in segments)
    for row in language.identify_languages(
        corpora.create_documents_df(spark, [text] * 20), model
    ).collect():
        assert [
            (text[span.start : span.end], span.language) for span in row.spans
        ] == segments
        assert row.language == "south" and 0.5 < row.score < 0.7


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    rng = random.Random(2)
    df = corpora.create_documents_df(
        spark, [f"{corpora.generate_text(rng, 9)} mone {corpora.generate_text(rng, 9)}"]
    )
    spans = (
        language.identify_languages(df, model, switch_penalty=p).first().spans
        for p in (15, 0.1)
    )
    assert list(map(len, spans)) == [1, 3]


def test_unicode_script_determines_language_unless_unseen(spark, model):
    rows = sorted(
        language.identify_languages(
            corpora.create_documents_df(spark, ["щ", "語"]), model
        ).collect()
    )
    assert [(row.language, round(row.score, 2)) for row in rows] == [
        ("east", 1),
        ("north", 0.25),
    ]


def test_held_out_accuracy_on_sample_data(spark, samples):
    sf_dir = str(samples / "sf0.01")
    predictions = jobs.document_languages(spark, sf_dir)
    assert predictions.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = predictions.join(
        standard.read_table(spark, sf_dir, "documents"), "doc_id"
    ).toPandas()
    assert (
        rows.held_out.mean() == pytest.approx(1 / 3, abs=0.05)
        and rows.score.between(0, 1).all()
    )
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_handles_edge_cases_and_empty_input(spark, model):
    documents = corpora.create_edge_case_documents(spark)
    rows = language.identify_languages(documents, language.fit(documents)).collect()
    corpora.assert_extra_columns_preserved(rows, "language", "score", "spans")
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert ((row.language, row.score, row.spans) != ("und", 0, [])) == has_letter

    untrained_predictions = language.identify_languages(
        documents, language.fit(documents.limit(0))
    )
    assert {row.language for row in untrained_predictions.collect()} == {"und"}
    assert language.identify_languages(documents.limit(0), model).isEmpty()
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("D0BDFFD0B8")).cast("string").alias("text")
    )
    assert (
        language.identify_languages(invalid_utf8_df, model)
        .select("language")
        .first()[0]
        == "east"
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        language.fit(documents, max_languages=1)
