"""Score documents by cross-entropy difference between a target and a background n-gram model.

The target model is trained on in-domain text and the background model on the whole corpus. They
share the same vocabulary, order and smoothing, and background counts are scaled to the target's
size so that smoothing affects both equally. See Moore and Lewis, "Intelligent selection of
language model training data", ACL 2010.

The vocabulary and the n-gram counts grow with the corpus, so neither is collected or broadcast. The
texts are materialized once, as blocks with their own local word dictionaries. Each block shuffles
its distinct words to shards for counting and receives their global vocabulary IDs. It then shuffles
its distinct n-grams, receives their global counts, and scores its own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays, tallies
from tillworks.llm.frames import (
    BLOCK_BYTES,
    Columns,
    in_blocks,
    map_blocks,
    sanitize_text,
)
from tillworks.llm.texts import tokenize_and_hash
from tillworks.sources.scratch import materialize

# Larger blocks deduplicate more n-grams before the shuffle.
_TEXT_PER_BLOCK = 6 * BLOCK_BYTES
_BLOCK_SCHEMA = "words binary, tokens binary, n_words bigint, n_tokens bigint"
_REQUEST_SCHEMA = f"{tallies.REQUEST_SCHEMA}, in_target boolean"
_LOSS_SCHEMA = "n_tokens bigint, target_loss double, background_loss double"

_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# The multiplier is odd, so it distributes keys evenly without introducing collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def score(
    documents: DataFrame,
    target: DataFrame,
    *,
    order: int = 2,
    min_word_count: int = 2,
    smoothing: float = 100.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ID, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    Losses are in bits per token, and the score is ``target_loss - background_loss``. A lower score
    means a document is more similar to the target relative to the overall corpus. Tokens are
    lowercased words split on ASCII whitespace, plus an end-of-sequence (EOS) token. The vocabulary
    has no size limit and contains every word that occurs at least ``min_word_count`` times in the
    target and documents combined; both models map all other words to a single unknown token. Each
    n-gram order is smoothed with ``smoothing`` pseudocounts from the next lower order.

    Null or empty text is scored on its EOS token alone, and long text is never truncated. Duplicate
    rows are counted and scored once per occurrence, null IDs are preserved, and other columns are
    ignored. An empty target gives every row a score of 0, and an empty corpus gives an empty result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    id_type = documents.select(id_column).schema[0].dataType.simpleString()

    def encode_corpus(df: DataFrame, in_target: bool) -> DataFrame:
        id_expr = F.lit(None).cast(id_type) if in_target else F.col(id_column)
        texts_df = df.select(
            id_expr.alias("id"), sanitize_text(text_column).alias("text")
        )
        blocks_df = map_blocks(
            texts_df,
            _encode_block,
            f"ids array<{id_type}>, {_BLOCK_SCHEMA}",
            _TEXT_PER_BLOCK,
        )
        return blocks_df.withColumn("in_target", F.lit(in_target))

    # Materialize so that block IDs stay stable if a downstream task is retried.
    blocks_df = encode_corpus(documents, False).union(encode_corpus(target, True))
    blocks_df = materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    total_block_words, total_tokens, target_tokens = _collect_aggregates(
        blocks_df,
        "sum(n_words)",
        "sum(n_tokens)",
        "sum(n_tokens) FILTER (WHERE in_target)",
    )
    word_ids_df = materialize(
        _assign_word_ids(
            blocks_df, tallies.estimate_shard_count(total_block_words), min_word_count
        )
    )
    vocab_size, max_id = _collect_aggregates(
        word_ids_df, "sum(new_words)", "max(last_id)"
    )
    id_bits = max(max_id, _UNKNOWN).bit_length()
    model = _ModelParams(
        vocab_size,
        id_bits,
        target_tokens,
        total_tokens - target_tokens,
        order,
        smoothing,
    )

    blocks_df = blocks_df.select("block", "in_target", "ids", "tokens")
    word_ids_df = word_ids_df.drop("new_words", "last_id")
    num_shards = tallies.estimate_shard_count(
        total_block_words + (order - 1) * total_tokens
    )
    ngram_counts_df = (
        blocks_df.groupBy("block")
        .cogroup(word_ids_df.groupBy("asking_block"))
        .applyInArrow(
            lambda block, replies: model.count(block, replies, num_shards),
            _REQUEST_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda requests: _aggregate_ngram_counts(requests),
            f"{tallies.REPLY_KEY_SCHEMA}, target binary, background binary",
        )
    )
    replies_df = word_ids_df.filter("NOT in_target").unionByName(
        ngram_counts_df, allowMissingColumns=True
    )
    losses_df = (
        blocks_df.filter("NOT in_target")
        .groupBy("block")
        .cogroup(replies_df.groupBy("asking_block"))
        .applyInArrow(
            lambda block, replies: model.losses(block, replies),
            f"id {id_type}, {_LOSS_SCHEMA}",
        )
    )
    loss_difference = F.col("target_loss") - F.col("background_loss")
    return losses_df.withColumn("score", loss_difference).withColumnRenamed(
        "id", id_column
    )


def _collect_aggregates(df: DataFrame, *aggregates: str) -> list[int]:
    return [value or 0 for value in df.selectExpr(*aggregates).first()]


def _encode_block(documents: pa.RecordBatch) -> Columns:
    """Encode a batch as one row of document IDs, sorted distinct word hashes and concatenated tokens.

    Each token is a 1-based index into the word hashes, or 0 for EOS.
    """
    hashes, lengths = [], []
    for texts in in_blocks([documents["text"]], BLOCK_BYTES):
        chunk_hashes, runs = tokenize_and_hash(pc.utf8_lower(texts))
        hashes.append(chunk_hashes)
        lengths.append(runs.counts)
    word_hashes, word_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    tokens = np.insert(word_indices + 1, np.cumsum(np.concatenate(lengths)), 0)
    return {
        "ids": arrays.to_list_array(documents["id"], np.array([0, len(documents)])),
        "words": [tallies.pack_sorted(word_hashes)],
        "tokens": [tallies.pack(tokens)],
        "n_words": [len(word_hashes)],
        "n_tokens": [len(tokens)],
    }


def _build_count_requests(
    block: pa.RecordBatch | pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
) -> Columns:
    requests = tallies.build_requests(
        block["block"][0].as_py(), keys, counts, num_shards
    )
    return {
        **requests,
        "in_target": pa.repeat(block["in_target"][0], len(requests["shard"])),
    }


def _assign_word_ids(
    blocks_df: DataFrame, num_shards: int, min_count: int
) -> DataFrame:
    """Return replies that map each block's words to global vocabulary IDs.

    ``sum(new_words)`` is the vocabulary size, and ``max(last_id)`` is the highest ID assigned.
    """

    def build_word_requests(block: pa.RecordBatch) -> Columns:
        word_hashes = tallies.unpack_sorted(block["words"][0])
        counts = np.bincount(tallies.unpack(block["tokens"][0]).view(np.int64))[1:]
        return _build_count_requests(block, word_hashes, counts, num_shards)

    def build_word_replies(requests: pa.Table) -> pa.Table:
        shard = tallies.Shard(requests)
        row_indices = np.arange(len(requests))
        in_vocab = shard.totals(row_indices) >= min_count
        # Interleave IDs across shards so that no shard needs to know the size of another.
        candidate_ids = (
            _FIRST_WORD
            + requests["shard"][0].as_py()
            + num_shards * (np.cumsum(in_vocab) - 1)
        )
        ids = np.where(in_vocab, candidate_ids, _UNKNOWN)
        return (
            shard.replies(row_indices, word_ids=ids)
            .append_column("in_target", requests["in_target"])
            .append_column(
                "new_words", pa.array(np.where(row_indices, 0, in_vocab.sum()))
            )
            .append_column("last_id", pa.array(np.full(len(row_indices), ids.max())))
        )

    by_shard = map_blocks(
        blocks_df.drop("ids"), build_word_requests, _REQUEST_SCHEMA, 0
    ).groupBy("shard")
    value_schema = (
        "word_ids binary, in_target boolean, new_words bigint, last_id bigint"
    )
    return by_shard.applyInArrow(
        lambda group: build_word_replies(group),
        f"{tallies.REPLY_KEY_SCHEMA}, {value_schema}",
    )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return replies with the target and background counts of each corpus block's n-grams."""
    shard = tallies.Shard(requests)
    in_target = requests["in_target"].to_numpy()
    target_rows = np.flatnonzero(in_target)
    corpus_rows = np.flatnonzero(~in_target)
    return shard.replies(
        corpus_rows,
        target=shard.totals(target_rows),
        background=shard.totals(corpus_rows),
    )


@dataclass(frozen=True)
class _ModelParams:
    """Global parameters of both models, which each block needs alongside its own n-gram counts."""

    words: int
    id_bits: int
    target_tokens: int
    background_tokens: int
    order: int
    smoothing: float

    @staticmethod
    def _tokens(block: pa.Table, replies: pa.Table) -> np.ndarray:
        ids = np.insert(tallies.extract_reply_values(replies, "word_ids"), 0, _END)
        return ids[tallies.unpack(block["tokens"][0])]

    def _grams(self, tokens: np.ndarray) -> np.ndarray:
        """Return the key of the n-gram ending at each token (0 if none), for each order from 1 up.

        A key is the n-gram's bit-packed token IDs, or their hash if they exceed 64 bits. The EOS
        token of one text also serves as the start token of the next.
        """
        unused_bits = 64 - self.order * self.id_bits
        is_text_start = np.roll(tokens == _END, 1)
        keys = [tokens]
        for n in range(2, self.order + 1):
            contexts = np.roll(keys[-1], 1)
            if n > 2:
                contexts[is_text_start] = 0
            prefixes = (
                contexts << self.id_bits
                if unused_bits >= 0
                else arrays.splitmix64_finalize(contexts)
            )
            keys.append(np.where(contexts > 0, prefixes + tokens, 0))
        # Leave unused bits as 0 so that they take no space once packed.
        shift = max(unused_bits, 0)
        return np.stack(keys) * np.uint64((_HASH_MULTIPLIER >> shift | 1) << shift)

    def count(self, block: pa.Table, replies: pa.Table, num_shards: int) -> pa.Table:
        keys = self._grams(self._tokens(block, replies))
        ngrams, counts = np.unique(keys[keys > 0], return_counts=True)
        return pa.table(_build_count_requests(block, ngrams, counts, num_shards))

    def losses(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = self._tokens(block, replies)
        keys = self._grams(tokens)
        ngram_indices = np.full(keys.shape, -1)
        ngram_indices[keys > 0] = np.unique(keys[keys > 0], return_inverse=True)[1]
        bounds = np.append(0, np.flatnonzero(tokens == _END) + 1)
        result = {"id": block["ids"][0].values, "n_tokens": np.diff(bounds)}
        scales = {
            "target": 1.0,
            "background": self.target_tokens / self.background_tokens,
        }
        for name, scale in scales.items():
            token_losses = -np.log2(
                self._probabilities(
                    ngram_indices, scale * tallies.extract_reply_values(replies, name)
                )
            )
            result[f"{name}_loss"] = (
                np.add.reduceat(token_losses, bounds[:-1]) / result["n_tokens"]
            )
        return pa.table(result)

    def _probabilities(
        self, ngram_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's conditional probability, interpolating up to its longest n-gram."""
        probs = 1 / (self.words + 2)
        context_counts = self.target_tokens
        for indices in ngram_indices:
            ngram_counts = counts[indices]
            smoothed_probs = (ngram_counts + self.smoothing * probs) / (
                context_counts + self.smoothing
            )
            probs = np.where(indices < 0, probs, smoothed_probs)
            context_counts = np.roll(ngram_counts, 1)
        return probs
