"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random
from hashlib import sha256
from unittest import mock

import pyarrow as pa
import pytest
import tokenizers

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm import corpora
from tillworks.llm import bpe, jobs, standard
from tillworks.session import create_small_dataframe


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return standard.load_default_tokenizer(tokenizer_folder)


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return tokenizers.Tokenizer.from_file(
        str(tokenizer_folder / standard.TOKENIZER_FILE)
    )


def assert_matches_reference_tokenizer(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    mismatches = [
        t
        for t, actual, ref in zip(texts, ids.to_pylist(), expected)
        if actual != ref.ids
    ]
    assert not mismatches, f"{len(mismatches)} texts differ, such as {mismatches[:3]!a}"
    assert tokenizer.decode(ids).cast(pa.string()).to_pylist() == texts


def test_random_edge_case_texts_match_reference(tokenizer, library):
    fragments = [*" \t\n\r\v\f\x1c\x85\xa0 　​\0aseé1٣½'!.-=語😀́", "  ", "the", "ing"]
    fragments += [
        "'s",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|endoftext",
        "aaaaaaa",
        "00000",
        ".........",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10_000)
    ]
    texts += ["a" * 100_001, "".join(rng.choices("etaoin", k=20_000))]
    assert_matches_reference_tokenizer(tokenizer, library, texts)
    assert_matches_reference_tokenizer(tokenizer, library, [""])


@pytest.mark.parametrize(
    "letters", [range(ord("a"), ord("z") + 1), range(0x4E00, 0x6000)]
)
def test_long_word_needs_few_merge_rounds(tokenizer, library, letters):
    word = "".join(map(chr, random.Random(0).choices(letters, k=100_000)))
    with mock.patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round:
        assert_matches_reference_tokenizer(tokenizer, library, [word])
    assert merge_round.call_count < 200


def test_character_classes_match_reference(tokenizer, library):
    """Pre-tokenization splits differently after letters, numbers, whitespace and other symbols."""
    characters = (
        chr(codepoint)
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert_matches_reference_tokenizer(
        tokenizer, library, [f"\n\n{c}'s {c}1 {c}a" for c in characters]
    )


def test_decodes_invalid_token_sequences(spark, tokenizer, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(94, 190), 50256, 1000], k=6) for _ in range(3000)
    ] + [[60_000, 5]]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "",
        "&",
    ]
    sequences += [None, [], [None, -1, 5]]
    df = create_small_dataframe(
        spark, enumerate(sequences), "id int, token_ids array<int>"
    )
    assert_same_rows(bpe.decode(df, tokenizer).drop("token_ids"), enumerate(expected))


def test_token_digests_match_reference_on_sample_data(spark, samples, library):
    sf_dir = str(samples / "sf0.001")
    expected = []
    for row in standard.read_table(spark, sf_dir, "documents").collect():
        ids = library.encode(row.text).ids
        digests = (
            sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, sf_dir), expected)


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(tokenizer_folder / "word_bpe_49k.json")


def test_handles_edge_cases_and_empty_input(spark, tokenizer, library):
    encoded_df = bpe.encode(
        corpora.create_edge_case_documents(spark), tokenizer, round_trip=True
    )
    rows = encoded_df.collect()
    corpora.assert_extra_columns_preserved(rows, "token_ids", "decoded")
    assert len(rows) == len(
        corpora.make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(encoded_df)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    assert bpe.encode(encoded_df.limit(0), tokenizer).isEmpty()
