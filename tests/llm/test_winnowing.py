"""Test fingerprints against a naive rolling hash and window scan, and the winnowing guarantee."""

import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm import corpora
from tillworks.llm import winnowing
from tillworks.session import create_small_dataframe


def brute_force_fingerprint(tokens, k, window):
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    token_hashes += [0] * (k - len(token_hashes)) if token_hashes else []
    hashes, rolling_hash = [], 0
    for i, token_hash in enumerate(token_hashes):
        outgoing_hash = token_hashes[i - k] << k if i >= k else 0
        rolling_hash = (rolling_hash << 1 ^ token_hash ^ outgoing_hash) % 2**64
        hashes += [rolling_hash >> 32] if i >= k - 1 else []
    selected_positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda i: (hashes[i], -i),
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (3, 5), (2, 11)])
def test_fingerprints_match_brute_force_across_lengths_and_ties(spark, k, window):
    rng = random.Random(0)
    token_lists = [
        rng.choices(["a", "é", "7"][:vocab_size], k=n)
        for n in range(45)
        for vocab_size in (1, 2, 3)
    ]
    texts = [
        rng.choice([" ", ", ", "\n"]).join(tokens).upper() for tokens in token_lists
    ]
    result = winnowing.add_fingerprints(
        corpora.create_documents_df(spark, texts), k=k, window=window
    )
    for row, tokens in zip(sorted(result.collect()), token_lists, strict=True):
        assert row.fingerprint == brute_force_fingerprint(tokens, k, window)
        assert all(b - a <= window for (a, _), (b, _) in pairwise(row.fingerprint))


def compare_text_pairs(spark, pairs):
    left, right = (winnowing.fingerprint(F.col(name)) for name in "ab")
    results = winnowing.match_fingerprints(left, right), winnowing.jaccard_similarity(
        left, right
    )
    return (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(*results)
        .collect()
    )


@pytest.mark.parametrize(("shared", "is_found"), [(12, True), (4, False)])
def test_matches_respect_guarantee_and_noise_thresholds(spark, shared, is_found):
    def make_text(filler, prefix_length, pair_index):
        passage = [f"p{pair_index}x{i}" for i in range(shared)]
        return " ".join(
            [*(f"{filler}{i}" for i in range(prefix_length)), *passage, *filler * 20]
        )

    pairs = [(make_text("a", i, i), make_text("b", i + 7, i)) for i in range(100)]
    for i, (matches, similarity) in enumerate(compare_text_pairs(spark, pairs)):
        assert bool(matches) == (similarity > 0) == is_found
        for position, other_position in matches:
            assert i <= position <= i + shared - 5 and other_position == position + 7


def test_similarity_ignores_formatting_and_handles_unspaced_scripts(spark):
    sentence = "".join(map(chr, range(0x4E00, 0x4E60)))
    pairs = [
        ("One, two!", "one\ntwo"),
        (None, ""),
        ("a", None),
        (sentence, sentence[:64]),
    ]
    same, empty, different, partial = (
        similarity for _, similarity in compare_text_pairs(spark, pairs)
    )
    assert (same, empty, different) == (1, 1, 0) and 0.3 < partial < 0.8


def test_handles_edge_case_rows_and_empty_table(spark):
    result = winnowing.add_fingerprints(
        corpora.create_edge_case_documents(spark).repartition(2)
    )
    rows = result.collect()
    assert "Python" not in get_physical_plan(result) and len(rows) == len(
        corpora.make_edge_case_rows()
    )
    corpora.assert_extra_columns_preserved(rows, "fingerprint")
    assert {row.text for row in rows if not row.fingerprint} == {None, "", " \t\r\n"}
    assert (
        max(entry.position for row in rows for entry in row.fingerprint) > 40_000 - 13
    )
    assert winnowing.add_fingerprints(result.limit(0)).isEmpty()
