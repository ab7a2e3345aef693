"""Test MinHash near-duplicate groups against exact pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm import corpora
from tillworks.llm import minhash
from tillworks.llm.signatures import SimilarityConfig


def brute_force_duplicate_groups(texts):
    shingles = []
    for text in texts:
        words = [word.encode().lower() for word in corpora.split_words(text)]
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingles.append({tuple(words[i : i + 5]) for i in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    labels = corpora.reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        edited[i] += str(rng.random())
    return edited


def test_duplicates_chains_and_borderline_pairs_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É a b c d",
        "é a b c d",
        "a b",
        "a b",
        "",
        None,
    ]
    for length in (6, 20, 60, 200, 1500):
        base, max_edits = corpora.words(rng, length), 1 + length // 25
        texts += [
            " ".join(apply_random_edits(rng, base, rng.randint(0, max_edits)))
            for _ in range(12)
        ]
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts += [thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))]
    chain = corpora.words(rng, 400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    for shared in (75, 74):
        words = corpora.words(rng, 104)
        texts += [" ".join(words), " ".join(words[: shared + 4])]
    rng.shuffle(texts)
    groups = minhash.near_duplicate_groups(corpora.create_documents_df(spark, texts))
    assert groups.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert_same_rows(groups, brute_force_duplicate_groups(texts))


def test_finds_all_matches_in_skewed_buckets(at_scale, monkeypatch):
    """Boilerplate fills LSH buckets with texts where only isolated pairs are near duplicates."""
    monkeypatch.setattr(minhash, "_FIRST_PIECE_DOCUMENTS", 4)
    monkeypatch.setattr(minhash, "_LATER_PIECE_DOCUMENTS", 25)
    rng = random.Random(1)
    boilerplate = corpora.words(rng, 84)
    hot_doc_words = corpora.words(rng, 100)
    texts = [" ".join(hot_doc_words)] * 150
    texts += [
        " ".join(apply_random_edits(rng, hot_doc_words, rng.randint(1, 4)))
        for _ in range(150)
    ]
    for _ in range(100):
        pair_words = corpora.words(rng, 6)
        texts += [
            " ".join(boilerplate + pair_words + corpora.words(rng, 12))
            for _ in range(2)
        ]
    rng.shuffle(texts)
    groups = minhash.near_duplicate_groups(corpora.create_documents_df(at_scale, texts))
    assert_same_rows(groups, brute_force_duplicate_groups(texts))


def test_templated_pages_avoid_pairwise_comparison(spark):
    """Any two pages have a Jaccard similarity of 2/3, which the sequential test can't prune."""
    template = corpora.generate_text(random.Random(3), 84)
    texts = [
        " ".join([template, *(f"{page}-{i}" for i in range(20))])
        for page in range(5000)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    member_counts = []
    original_fn = minhash._around_strays

    def record_member_count(members, unsettled):
        member_counts.append(members.select("id").distinct().count())
        return original_fn(members, unsettled)

    with mock.patch.object(minhash, "_around_strays", record_member_count):
        groups = minhash.near_duplicate_groups(
            corpora.create_documents_df(spark, texts)
        )
    assert member_counts == [20]
    dropped_df = groups.filter("NOT kept").select("doc_id", "component_id")
    assert_same_rows(dropped_df, [(5000 + page, page) for page in range(10)])


@pytest.mark.parametrize(("shared", "least", "most"), [(300, 300, 300), (160, 0, 0)])
def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, least, most
):
    rng = random.Random(2)
    config = SimilarityConfig()
    texts = []
    for _ in range(300):
        words = corpora.words(rng, 404)
        texts += [" ".join(words), " ".join(words[: shared + 4])]
    row_indices = np.tile(np.arange(600), config.bands)
    tiles = pa.record_batch(
        {
            "tile": np.arange(len(row_indices)) // 2,
            "band": np.arange(len(row_indices)) // 600,
            "side": row_indices,
            "component": row_indices,
            "signature": config.sketch(pa.array(texts))["signature"].take(row_indices),
        }
    )
    assert least <= sum(pairs.shape[1] for pairs in config.survivors(tiles)) <= most


def test_pruning_bounds_match_posterior():
    config = SimilarityConfig(miss_probability=0.01)
    match_probs = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = match_probs**n_matches * (1 - match_probs) ** (n_compared - n_matches)
        return density[match_probs >= 0.75 + 0.25 / 256].sum() / density.sum()

    for n_compared, min_matches in config.least_matches.items():
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < 0.01 / 5
            <= compute_posterior(min_matches, n_compared)
        )


def test_handles_edge_cases_and_empty_input(spark):
    documents = corpora.create_edge_case_documents(spark)
    singletons = [
        (i, n_shingles, i, True)
        for i, n_shingles in enumerate([0, 0, 0, 2, 1, 39_996, 1])
    ]
    assert_same_rows(
        minhash.near_duplicate_groups(documents),
        [
            *singletons,
            *[(10, 76, 10, True)] * 2,
            (11, 76, 10, False),
            (11, 56, 11, True),
            (None, 76, None, True),
            (None, 0, None, True),
            (-(2**63), 66, -(2**63), True),
        ],
    )
    deduped_rows = minhash.drop_near_duplicates(documents).collect()
    assert len(deduped_rows) == len(corpora.make_edge_case_rows()) - 1
    corpora.assert_extra_columns_preserved(deduped_rows)
    assert minhash.drop_near_duplicates(documents.limit(0)).isEmpty()


def test_deduplication_avoids_skew_from_null_ids_and_duplicate_rows(at_scale):
    documents = at_scale.range(0, 6000, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN id + 2 WHEN 1 THEN 1 END AS doc_id",
        "if(id % 3 = 0, 'text ' || id div 6, 'the same words') AS text",
    )
    deduped_df = minhash.drop_near_duplicates(documents)
    rows = deduped_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(1, "the same words"), *[(None, "the same words")] * 2000]
        + [(6 * i + 2, f"text {i}") for i in range(1000)],
    )
    assert len({row.task for row in rows if row.doc_id is None}) > 2
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)
