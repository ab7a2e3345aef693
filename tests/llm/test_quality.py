"""Test the quality network's gradient, full-text coverage and accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tillworks.llm import jobs, quality, standard
from tillworks.llm.arrays import get_bytes_and_bounds
from tillworks.session import create_small_dataframe


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    shapes = {
        name: weight.shape for name, weight in vars(quality._init_network(rng)).items()
    }
    return quality.QualityNetwork(
        **{name: rng.normal(0, 0.2, s) for name, s in shapes.items()}
    )


def test_gradient_matches_finite_differences(network):
    rng = random.Random(0)
    labels = np.array([0, 1, 1])
    texts = pa.array([corpora.generate_text(rng, 15) for _ in labels])
    gradient = network.gradient(
        quality._extract_evenly_spaced_chunks(
            *get_bytes_and_bounds(texts), np.ones(3, int)
        ),
        labels,
    )

    def compute_loss(name, delta):
        perturbed = quality.QualityNetwork(
            **vars(network) | {name: vars(network)[name] + delta}
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, grad in vars(gradient).items():
        delta = np.random.default_rng(1).normal(0, 1e-7, grad.shape)
        difference = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert difference == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_score_uses_full_text_and_is_independent_of_batch(network):
    base_text = "a" * 3000
    texts = [
        base_text,
        *(base_text[:i] + "#?!" + base_text[i + 3 :] for i in range(0, 2998, 37)),
    ]
    base_score, *perturbed_scores = network.probabilities(pa.array(texts))
    assert base_score not in perturbed_scores
    assert network.probabilities(pa.array(["short", base_text])) == pytest.approx(
        [*network.probabilities(pa.array(["short"])), base_score]
    )


def test_fit_learns_junk_at_any_position_in_long_text(spark):
    # The junk is synthetic. Eight evenly spaced chunks would miss all of it.
    rng, junk = random.Random(0), "#?!$" * 186
    good = [corpora.generate_text(rng, 1_500, "south")[:7_256] for _ in range(20)]
    bad = [
        junk.join(text[i : i + 256] for i in range(0, 7_001, 1_000)) for text in good
    ]
    labels = create_small_dataframe(
        spark, enumerate([1] * 20 + [0] * 20), "doc_id bigint, quality int"
    )
    documents = corpora.create_documents_df(spark, good + bad)
    scores, repartitioned_scores = (
        quality.fit(df, labels, steps=50).probabilities(pa.array(good + bad))
        for df in (documents, documents.repartition(3))
    )
    assert scores[:20].min() > 0.8 and scores[20:].max() < 0.2
    assert list(scores) == list(repartitioned_scores)


def test_accuracy_on_held_out_labels(spark, samples):
    folder = str(samples / "sf0.1")
    scores = jobs.quality_scores(spark, folder)
    assert scores.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    labels = standard.read_table(spark, folder, "labels")
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.95


def test_handles_edge_case_rows_and_empty_tables(spark):
    documents = corpora.create_edge_case_documents(spark)
    label_rows = [
        (0, 0),
        (1, 0),
        (4, 0),
        (5, 1),
        (10, 1),
        (10, 0),
        (11, None),
        (None, 1),
        (99, 7),
    ]
    labels = corpora.add_conflicting_columns(
        create_small_dataframe(spark, label_rows, "doc_id bigint, quality int")
    )
    rows = quality.score(documents, quality.fit(documents, labels, steps=50)).collect()
    corpora.assert_extra_columns_preserved(rows, "score")
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpora.make_edge_case_rows())
    assert 0 <= scores[0] == scores[1] < 0.5 < scores[5] <= 1

    untrained_model = quality.fit(documents, labels.limit(0))
    assert {
        row.score for row in quality.score(documents, untrained_model).collect()
    } == {0.5}
    assert quality.score(documents.limit(0), untrained_model).isEmpty()
