"""Test sparse suffix array passage deduplication against a brute-force sliding window."""

import random
import re

import pytest

from tests.llm import corpora
from tillworks.llm.passages import remove_repeated_passages
from tillworks.llm.texts import WORD_PATTERN


def brute_force_remove_passages(texts, min_words):
    seen, results = set(), []
    for text in texts:
        matches = list(re.finditer(rf"({WORD_PATTERN})[\x20\x09-\x0D]*", text))
        words = [match[1] for match in matches]
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        duplicate_starts = [i for i, window in enumerate(windows) if window in seen]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(min_words)
        }
        remaining_text = "".join(
            match[0] for i, match in enumerate(matches) if i not in removed_indices
        )
        results.append(
            (
                text[: matches[0].start()] + remaining_text if matches else text,
                len(removed_indices),
            )
        )
        seen.update(windows)
    return results


def assert_matches_brute_force(spark, texts, min_words=50, **options):
    documents = corpora.create_documents_df(spark, texts).repartition(3)
    rows = sorted(
        remove_repeated_passages(documents, min_words=min_words, **options).collect()
    )
    assert [
        (row.text, row.removed_words) for row in rows
    ] == brute_force_remove_passages(texts, min_words)
    for row, text in zip(rows, texts):
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text
    return rows


def test_min_words_boundary_holds_at_any_offset(spark):
    rng, texts = random.Random(0), []
    for length in (49, 50, 51, 120, 700):
        passage = corpora.words(rng, length, "east")
        for n_before, n_after in (0, 0), (0, 30), (17, 0), (60, 60), (1, 1):
            padding = [f"{len(texts)}-{i}" for i in range(n_before + n_after)]
            separator = rng.choice([" ", "\n", " \t "])
            texts.append(
                separator
                + separator.join(padding[:n_before] + passage + padding[n_before:])
            )
    rows = assert_matches_brute_force(spark, texts)
    assert [row.removed_words for row in rows[:10]] == [0] * 6 + [50] * 4


@pytest.mark.parametrize(("min_words", "seed_words"), [(12, 3), (9, 1), (10, 10)])
def test_handles_ties_and_partial_matches_with_two_word_vocabulary(
    spark, min_words, seed_words
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(60)]
    texts += ["a " * 200, "a é " * 90, "é " * 5 + "a " * 300]
    assert_matches_brute_force(spark, texts, min_words, seed_words=seed_words)


def test_hot_seed_split_across_chunks_matches_brute_force(at_scale):
    rng = random.Random(1)
    long_passage = corpora.generate_text(rng, 70)
    short_passage = corpora.generate_text(rng, 45)
    endings = [corpora.generate_text(rng, 8) for _ in range(100)]
    texts = [
        f"{corpora.generate_text(rng, 20)} {rng.choice([long_passage, short_passage])} {rng.choice(endings)}"
        for _ in range(400)
    ]
    assert_matches_brute_force(at_scale, texts, piece_bytes=5_000)


def test_handles_edge_cases_and_empty_input(spark):
    documents = corpora.create_edge_case_documents(spark)
    rows = remove_repeated_passages(documents).collect()
    corpora.assert_extra_columns_preserved(rows, "removed_words")
    assert [
        (row.doc_id, row.text, row.removed_words) for row in rows if row.removed_spans
    ] == [(11, "", 80)]
    unchanged_rows = [
        row for row in corpora.make_edge_case_rows() if (row[0], row[2]) != (11, None)
    ]
    assert sorted(
        str(tuple(row)[:5]) for row in rows if not row.removed_words
    ) == sorted(map(str, unchanged_rows))
    assert remove_repeated_passages(documents.limit(0)).isEmpty()
