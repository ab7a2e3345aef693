"""Test that losses match a brute-force n-gram model and identify in-domain documents."""

import random
from collections import Counter
from math import log2

import pytest

from tests.llm import corpora
from tillworks.llm import cross_entropy, tallies


def brute_force_cross_entropy(texts, target, order, smoothing=100.0, min_word_count=2):
    def tokenize(text):
        return corpora.split_words((text or "").lower())

    word_counts = Counter(word for text in [*target, *texts] for word in tokenize(text))
    vocabulary = {
        word for word, count in word_counts.items() if count >= min_word_count
    }

    def extract_ngrams(text):
        tokens = [
            None,
            *(word if word in vocabulary else "" for word in tokenize(text)),
            None,
        ]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def count_ngrams(corpus):
        ngrams = [ngram for text in corpus for ngram in extract_ngrams(text)]
        return Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram) + 1)
        )

    def estimate_prob(ngram, counts, scale):
        backoff_prob = (
            estimate_prob(ngram[1:], counts, scale)
            if ngram[1:]
            else 1 / (len(vocabulary) + 2)
        )
        context_count = scale * counts[ngram[:-1]]
        return (scale * counts[ngram] + smoothing * backoff_prob) / (
            context_count + smoothing
        )

    target_counts = count_ngrams(target)
    background_counts = count_ngrams(texts)
    for text in texts:
        ngrams = extract_ngrams(text)
        models = (target_counts, 1), (
            background_counts,
            target_counts[()] / background_counts[()],
        )
        target_loss, background_loss = (
            -sum(log2(estimate_prob(g, *model)) for g in ngrams) / len(ngrams)
            for model in models
        )
        yield len(ngrams), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("order", [1, 2, 4, 20])
def test_sharded_scoring_matches_brute_force(at_scale, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "_TEXT_PER_BLOCK", 1_000)
    monkeypatch.setattr(tallies, "_KEYS_PER_SHARD", 50 * order**2)
    rng = random.Random(order)
    vocabulary = "a B c d É f gh ij".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(150)
    ]
    target = [
        " ".join(rng.choices(vocabulary[:5], k=30)).swapcase() for _ in range(9)
    ] + ["f"]
    scores = cross_entropy.score(
        corpora.create_documents_df(at_scale, [*texts, None]),
        corpora.create_documents_df(at_scale, target),
        order=order,
    )
    expected = brute_force_cross_entropy([*texts, None], target, order)
    for row, losses in zip(sorted(scores.collect()), expected, strict=True):
        assert row[1:] == pytest.approx(losses)


def test_in_domain_documents_score_lowest(spark):
    rng = random.Random(0)
    texts = [
        corpora.generate_text(rng, 100, "south" if i < 20 else "north")
        for i in range(100)
    ]
    target = [corpora.generate_text(rng, 100, "south") for _ in range(50)]
    scores = cross_entropy.score(
        corpora.create_documents_df(spark, texts),
        corpora.create_documents_df(spark, target),
    )
    assert {row.doc_id for row in scores.orderBy("score").take(20)} == set(range(20))


def test_background_model_distinguishes_words_missing_from_target(spark):
    texts = ["common common", "rare rare", *["common"] * 20]
    scores = cross_entropy.score(
        corpora.create_documents_df(spark, texts),
        corpora.create_documents_df(spark, ["a a"]),
    )
    common, rare, *_ = sorted(scores.collect())
    assert common.background_loss < rare.background_loss


@pytest.mark.parametrize("least", [1, 2, 3])
def test_min_word_count_applies_to_target_and_documents_combined(spark, least):
    texts = ["a a a a b b b", "c c d d a", "e f"]
    target = ["a c e g h h"]
    scores = cross_entropy.score(
        corpora.create_documents_df(spark, texts),
        corpora.create_documents_df(spark, target),
        min_word_count=least,
    )
    expected = brute_force_cross_entropy(texts, target, 2, min_word_count=least)
    for row, losses in zip(sorted(scores.collect()), expected, strict=True):
        assert row[1:] == pytest.approx(losses)


def test_vocabulary_over_a_million_words_is_not_truncated(spark):
    vocab_size = 1_000_001
    target = corpora.create_documents_df(
        spark, [" ".join(map(str, range(vocab_size)))] * 2
    )
    (row,) = cross_entropy.score(
        corpora.create_documents_df(spark, ["7"]), target, order=1
    ).collect()
    # The word and the end-of-document token each occur twice in the target.
    expected_prob = (2 + 100 / (vocab_size + 2)) / (2 * (vocab_size + 1) + 100)
    assert row.target_loss == pytest.approx(-log2(expected_prob), rel=1e-12)


def test_handles_null_and_blank_texts(spark):
    blank_df = corpora.create_documents_df(spark, [None, " "])
    assert [row.score for row in cross_entropy.score(blank_df, blank_df).collect()] == [
        0,
        0,
    ]
    assert cross_entropy.score(blank_df.limit(0), blank_df.limit(0)).isEmpty()


def test_handles_edge_cases_and_empty_input(spark):
    documents = corpora.create_edge_case_documents(spark)
    texts = [row[1] for row in corpora.make_edge_case_rows()]
    scores = cross_entropy.score(documents, documents.filter("doc_id = 10")).collect()
    expected = brute_force_cross_entropy(texts, texts[7:9], 2)
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in corpora.make_edge_case_rows()
    )
    assert sorted(row.score for row in scores) == pytest.approx(
        sorted(row[3] for row in expected)
    )
    empty_target_scores = cross_entropy.score(documents, documents.limit(0))
    assert {row.score for row in empty_target_scores.collect()} == {0}
    assert cross_entropy.score(documents.limit(0), documents).isEmpty()
