"""Test that sampling rates solve entropy balancing and integer copy counts approximate targets."""

import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm import corpora
from tillworks.llm import jobs, mixing
from tillworks.session import create_small_dataframe


def test_redistributes_excess_budget_from_capped_sources():
    sizes = np.array([10, 40, 150, 0])
    weights = np.array([3.0, 2, 1, 1])
    assert mixing.allocate_budget(sizes, weights, 1.5, 2) == pytest.approx(
        [20, 80, 200, 0]
    )
    assert mixing.allocate_budget(sizes, weights, 0.15, 2) == pytest.approx(
        [15, 10, 5, 0]
    )
    assert mixing.allocate_budget(sizes, weights, 9, 2) == pytest.approx(
        [20, 80, 300, 0]
    )


@pytest.fixture(scope="module")
def lopsided(at_scale):
    """Skewed corpus: a third of the documents share one text, in a source to be downsampled."""
    rng = random.Random(0)
    rows = [(doc_id, "w " * 30, "hot") for doc_id in range(1500)]
    for doc_id in range(1500, 4500):
        source = rng.choice(["hot", "a", "b", None, "unwanted"])
        rows.append((doc_id, "w\n" * int(rng.lognormvariate(3, 1)), source))
    return create_small_dataframe(
        at_scale, rows, "doc_id bigint, text string, source string"
    )


WEIGHTS = {"hot": 1, "a": 2.2, "b": 0.2, None: 9}


def test_rates_are_capped_exponential_tilts_that_meet_targets(lopsided):
    plan = mixing.plan_mix(lopsided, WEIGHTS, max_copies=3).toPandas()
    assert plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    for source, rows in plan.fillna({"source": "none"}).groupby("source"):
        size, target = rows["size"], rows.target.iloc[0]
        assert (rows.source_size == size.sum()).all()
        assert (rows.rate * size).sum() == pytest.approx(target, rel=1e-5)
        assert (rows.copies * size).sum() == pytest.approx(target, rel=0.01)
        if source in ("none", "unwanted"):
            assert set(rows.copies[size > 0]) == {3 if source == "none" else 0}
        else:
            shortest_idx = size[size > 0].idxmin()
            tilt = np.log(rows.rate[shortest_idx]) / size[shortest_idx]
            assert rows.rate.to_numpy() == pytest.approx(
                np.minimum(np.exp(tilt * size), 3)
            )


def test_resampling_matches_plan_regardless_of_partitioning(lopsided):
    plan = (
        mixing.plan_mix(lopsided, WEIGHTS)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    assert_same_rows(
        mixing.resample_documents(lopsided.repartition(5), WEIGHTS)
        .groupBy("doc_id")
        .count(),
        plan,
    )


def test_standard_mix_meets_targets_without_shuffling_text(at_scale, samples):
    mix_df = jobs.source_mix(at_scale, str(samples / "sf0.01"))
    assert "struct(doc_id" not in get_physical_plan(mix_df)
    plan = mix_df.toPandas()
    source_totals = plan.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert source_totals.taken.to_numpy() == pytest.approx(
        source_totals.target, rel=0.01
    )
    assert (plan.taken <= 2 * plan["size"]).all()


def test_handles_edge_cases_and_empty_input(spark):
    documents = corpora.create_edge_case_documents(spark)
    calls = []

    def get_weights(sources):
        calls.append(sources)
        return [1] * len(sources)

    rows = mixing.plan_mix(documents, get_weights).collect()
    corpora.assert_extra_columns_preserved(
        rows, "size", "source_size", "target", "rate", "copies"
    )
    assert calls == [["books", "web", None]] and len(rows) == len(
        corpora.make_edge_case_rows()
    )
    assert all(row["size"] == len(corpora.split_words(row.text)) for row in rows)
    assert {row.copies for row in rows if not row["size"]} == {1}
    assert {row.copies for row in rows if row.source == "books"} == {2}
    assert mixing.resample_documents(documents.limit(0), get_weights).isEmpty()
