"""Test toxicity features, boosted trees and calibration. The insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm import corpora
from tillworks.llm import boosting, jobs, standard, toxicity
from tillworks.llm.texts import unicode_alphabet
from tillworks.session import create_small_dataframe


def test_lexicon_extracts_expected_features():
    empty_terms = pa.table(
        {name: np.empty(0, np.int64) for name in ("term", "toxic", "clean")}
    )
    texts = ["YOU are an 1d10t!", "moron moron and sooo on", "you 5", "tupid", ""]
    features = toxicity.Lexicon(empty_terms, 1, unicode_alphabet()).features(
        pa.array(texts)
    )
    expected = {
        "stock_density": [1 / 4, 2 / 5, 0, 0, 0],
        "second_person_proximity": [1 / 3, 0, 0, 0, 0],
        "hits_in_one_passage": [1, 2, 0, 0, 0],
        "capitals": [3 / 17, 0, 0, 0, 0],
        "punctuation": [1 / 17, 0, 0, 0, 0],
        "masked_letters": [3 / 4, 0, 0, 0, 0],
        "stretched_letters": [0, 1 / 5, 0, 0, 0],
    }
    assert {name: list(features[name]) for name in expected} == expected


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    margins = np.sort(rng.normal(size=40))
    labels = (margins + rng.normal(size=40) > 0).astype(float)
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(i, 40))
            for low in range(i + 1)
        )
        for i in range(40)
    ]
    assert np.interp(margins, *boosting.fit_isotonic(margins, labels)) == pytest.approx(
        expected
    )


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 3))
    true_probs = np.where((features[:, 0] > 0) & (features[:, 1] > 0.5), 0.8, 0.1)
    model = boosting.fit_calibrated(
        features[:8000], (rng.random(8000) < true_probs[:8000]).astype(int)
    )
    assert (
        np.abs(model.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.03
    )


def test_accuracy_on_held_out_labels_across_languages(spark, samples):
    folder = str(samples / "sf0.1")
    scores = jobs.toxicity_scores(spark, folder).where("held_out")
    for name in "labels", "documents":
        scores = scores.join(standard.read_table(spark, folder, name), "doc_id")
    rows = scores.select("lang", "toxic", "predicted").toPandas()
    assert rows[rows.toxic == 0].predicted.mean() < 0.01
    assert rows[rows.toxic == 1].predicted.mean() > 0.9
    assert rows[rows.toxic == 1].groupby("lang").predicted.mean().min() > 0.75


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, samples, tmp_path, job
):
    folder = str(samples / "sf0.001")
    flipped_labels = {
        name: F.expr(f"if(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    overrides = {
        "labels": flipped_labels,
        "documents": {"lang": F.lit("x"), "source": F.lit("x")},
    }
    for name, columns in overrides.items():
        modified_df = standard.read_table(spark, folder, name).withColumns(columns)
        modified_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), job(spark, folder))


def test_handles_edge_case_rows_and_empty_tables(spark):
    documents = corpora.create_edge_case_documents(spark)
    label_rows = [
        (0, 0),
        (1, 0),
        (4, 0),
        (5, 0),
        (10, 1),
        (10, 0),
        (11, None),
        (None, 1),
        (99, 7),
    ]
    labels = corpora.add_conflicting_columns(
        create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    )
    rows = toxicity.score(documents, toxicity.fit(documents, labels)).collect()
    corpora.assert_extra_columns_preserved(rows, "score")
    assert [0 <= row.score <= 1 for row in rows] == [True] * len(
        corpora.make_edge_case_rows()
    )

    all_toxic_model = toxicity.fit(documents, labels.where("toxic = 1"))
    assert toxicity.drop_toxic(documents, all_toxic_model).isEmpty()
    untrained_model = toxicity.fit(documents, labels.limit(0))
    assert_same_rows(toxicity.drop_toxic(documents, untrained_model), documents)
    assert toxicity.score(documents.limit(0), untrained_model).isEmpty()
