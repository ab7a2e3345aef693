"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Texts are pre-tokenized into words, and each block's distinct words are concatenated into one symbol
array. Each iteration looks up the ranks of new adjacent pairs by binary search over the sorted pair
keys, merges the lowest-ranked pair of every word at once, and drops finished words from the active
set. Words are first split between bytes that no merge rule joins, so long words also need few
iterations. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    get_bytes_and_bounds,
    lookup_sorted,
    concat_ranges,
    find_run_bounds,
)
from tillworks.llm.frames import Columns, sanitize_text, add_computed_columns
from tillworks.llm.pretokens import WordSplitter, character_classes


class Tokenizer:
    """A byte-level BPE tokenizer that stores its vocabulary and merge rules as arrays."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        added_tokens: Mapping[str, int],
        splitter: WordSplitter,
    ):
        characters = _bytes_to_unicode()
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        self._size = max([*vocabulary.values(), *added_tokens.values()]) + 1
        self._byte_ids = np.array(
            [vocabulary[character] for character in characters], np.int32
        )

        # Reserve one extra entry so that unknown IDs decode to empty bytes.
        id_to_bytes = [b""] * (self._size + 1)
        for token, token_id in vocabulary.items():
            if token not in added_tokens:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        for token, token_id in added_tokens.items():
            id_to_bytes[token_id] = token.encode()
        self._spellings = pa.array(id_to_bytes, pa.binary())

        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self._merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        keys = self._keys(left, right)
        sort_order = np.argsort(keys)
        self._no_merge = len(keys)
        self._pair_keys = keys[sort_order]
        self._pair_ranks = np.append(sort_order, self._no_merge).astype(np.int32)
        self._byte_pair_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)
        token_bytes, bounds = get_bytes_and_bounds(self._spellings)
        self._ever_joined = np.zeros((256, 256), bool)
        self._ever_joined[
            token_bytes[bounds[left + 1] - 1], token_bytes[bounds[right]]
        ] = True

        self._added = pa.array(list(added_tokens), pa.binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)
        self._splitter = splitter

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words, text_bounds = self._splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[text_bounds])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size
        )
        data, token_bounds = get_bytes_and_bounds(self._spellings.take(lookup_ids))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, token_bounds[lengths_to_bounds(lengths)])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        bpe_tokens = self._merge(*get_bytes_and_bounds(words))
        added_tokens = to_list_array(self._added_ids, np.arange(len(self._added) + 1))
        added_indices = pc.index_in(words, self._added).fill_null(-1).to_numpy()
        take_indices = np.where(
            added_indices < 0, np.arange(len(words)), len(words) + added_indices
        )
        return pa.concat_arrays([bpe_tokens, added_tokens]).take(take_indices)

    def _merge(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Apply BPE merges until no word has a mergeable pair.

        Each symbol is stored at the position of its first byte. ``positions`` indexes the symbols
        of unfinished words, and ``ranks`` holds the merge rank of each symbol paired with the next
        one in its word.
        """
        symbols = self._byte_ids[data]
        is_symbol = np.ones(len(data), bool)
        is_word_start = ~self._ever_joined[np.roll(data, 1), data]
        is_word_start[bounds[:-1]] = True
        positions = np.arange(len(data), dtype=np.int32)
        ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        ranks[np.roll(is_word_start, -1)] = self._no_merge

        while len(positions):
            starts = np.flatnonzero(is_word_start.take(positions))
            lengths = np.diff(starts, append=len(positions))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != self._no_merge
            pairs = _without_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            symbols[positions[pairs]] = self._merged[ranks[pairs]]
            is_symbol[positions[pairs + 1]] = is_active[pairs + 1] = False

            ranks[pairs] = ranks[pairs - 1] = -1
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
            left_positions = positions[stale_indices]
            right_positions = positions.take(stale_indices + 1, mode="wrap")
            ranks[stale_indices] = np.where(
                is_word_start[right_positions],
                self._no_merge,
                self._ranks(symbols[left_positions], symbols[right_positions]),
            )
        return to_list_array(symbols[is_symbol], lengths_to_bounds(is_symbol)[bounds])

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[lookup_sorted(self._pair_keys, self._keys(left, right))]


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` JSON file on the driver, ignoring its truncation and padding settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(x)
            for token in added_tokens
            for x in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    pre_tokenizer = WordSplitter(character_classes(), added_ids)
    return Tokenizer(model["vocab"], merges, added_ids, pre_tokenizer)


def _without_overlaps(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), leftmost first."""
    index_in_run = concat_ranges(
        0, np.diff(find_run_bounds(pairs - np.arange(len(pairs))))
    )
    return pairs[index_in_run & 1 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, the ``decoded`` text of those IDs.

    No special tokens are inserted, but any that appear in the text are mapped to their IDs. Null
    or empty text produces no tokens, and long text is never truncated. Rows are encoded
    independently, so duplicate rows get identical results and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids} | (
            {"decoded": tokenizer.decode(ids)} if round_trip else {}
        )

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    encoded_df = add_computed_columns(
        documents, sanitize_text(text_column), encode_batch, schema
    )
    return (
        encoded_df.withColumn("decoded", sanitize_text("decoded"))
        if round_trip
        else encoded_df
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` text column, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and an incomplete
    UTF-8 sequence becomes U+FFFD.
    """
    decoded_df = add_computed_columns(
        df,
        F.col(ids_column),
        lambda ids: {"decoded": tokenizer.decode(ids)},
        "decoded binary",
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded"))
