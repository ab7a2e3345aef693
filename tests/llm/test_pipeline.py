"""Test that each pipeline stage applies to the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpora
from tillworks.llm.standard import read_table
from tillworks.session import create_small_dataframe
from tillworks.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_folder")

FIRST_ID = 1_000_000


def run_all_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


def test_pipeline_filters_injected_cases_and_keeps_clean_documents(spark, samples):
    folder = str(samples / "sf0.001")
    rng = random.Random(0)
    clean, passage, opening, ending = (
        corpora.generate_text(rng, count) for count in (200, 60, 90, 90)
    )
    # The insults are synthetic test data.
    texts = [
        clean,
        clean,
        f"{clean} postscript",
        f"{opening} {passage}",
        f"{passage} {ending}",
        f"{corpora.generate_text(rng, 60)} you stupid worthless idiot, pathetic loser scum",
    ]
    rows = [
        (FIRST_ID + i, text, "en", "src0", len(text)) for i, text in enumerate(texts)
    ]
    docs = read_table(spark, folder, "documents").union(
        create_small_dataframe(spark, rows, corpora.DOCUMENT_SCHEMA)
    )
    results = run_all_stages(spark, docs, folder)

    def get_injected_texts(stage):
        return {
            row.doc_id - FIRST_ID: row.text
            for row in results[stage]
            if row.doc_id >= FIRST_ID
        }

    assert get_injected_texts("toxicity") == dict(enumerate(texts[:5]))
    assert set(get_injected_texts("near_duplicates")) == {0, 3, 4}
    assert get_injected_texts("repeated_passages") == {0: clean, 3: texts[3], 4: ending}
    for stage in list(results)[:-1]:
        assert all(row.__fields__ == docs.columns for row in results[stage])
        assert all(row.n_chars == len(row.text) for row in results[stage])

    words_before, words_after = (
        sum(len(corpora.split_words(row.text)) for row in results[stage])
        for stage in ("repeated_passages", "source_mix")
    )
    copy_counts = Counter(row.doc_id for row in results["source_mix"])
    assert (
        words_after / words_before == pytest.approx(1.5, rel=0.02)
        and max(copy_counts.values()) == 2
    )
    assert Counter(row.doc_id for row in results["tokens"]) == copy_counts
    assert all(row.decodes_to_text for row in results["tokens"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, samples, name, stage):
    result = stage(
        spark, corpora.create_edge_case_documents(spark), str(samples / "sf0.001")
    )
    assert {0, 1, 2, None} <= {row.doc_id for row in result.collect()}
    assert name == "tokens" or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in ("documents", corpora.DOCUMENT_SCHEMA), (
        "labels",
        "doc_id bigint, toxic int",
    ):
        create_small_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
