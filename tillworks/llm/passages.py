"""Deduplicate long passages across documents with a sparse suffix array.

1. Only the suffixes at minimiser positions are retained, about one word in twenty.
2. Suffixes are grouped by their first words, the seed. A suffix with a unique seed has no match and
   is dropped before any text is shuffled with it.
3. Each group is sorted, adjacent suffixes are compared, and matches are extended left and right by
   comparing the actual words. See ``suffixes.py`` for details.
4. Hot seeds are salted into buckets (the ``piece`` column). The first occurrences in each bucket
   are then deduplicated across buckets by digest, so even a passage found in a third of all
   documents shuffles only one row per bucket and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import frames
from tillworks.llm.suffixes import Windows
from tillworks.operators.skew import skew_join
from tillworks.sources.scratch import materialize, temporary_steps

_ANCHOR_SCHEMA = "id bigint, version int, seed bigint, offset int, length int, lead int"
_REPEAT_SCHEMA = "id bigint, version int, offset int, windows int, digest binary"
_REMOVAL_SCHEMA = "rest string, removed_words bigint, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    seed_words: int = 10,
    piece_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages of ``min_words`` or more that occur in a document with a lower integer id.

    The text is replaced by what remains, and ``removed_words`` and ``removed_spans`` are added. A
    span has a ``start`` and an exclusive ``end``, as zero-based code point offsets into the original
    text. Words are delimited by ASCII whitespace and must match exactly; the whitespace may differ.
    Neither ``seed_words`` nor ``piece_bytes`` (bytes of text sorted per task) affects the result.

    The first document keeps its passage, and repeats within one document are kept. Null, empty and
    short texts are unchanged. Rows with a null id are unchanged and excluded from matching. Rows
    that share an id are not deduplicated against each other, so duplicate rows get identical
    results. Long texts are not truncated, and empty input gives empty output.
    """
    windows = Windows(min_words, seed_words)
    corpus = _Corpus(documents, id_column, text_column)
    with temporary_steps(documents.sparkSession) as checkpoint:
        anchors = checkpoint(
            frames.map_blocks(corpus.texts(), windows.anchors, _ANCHOR_SCHEMA)
        )
        shared_anchors = materialize(_find_shared_anchors(anchors, piece_bytes))

    joined, entries = corpus.join(shared_anchors)
    contexts = joined.select(
        *corpus.key, F.inline(_add_anchor_contexts(entries, corpus.text))
    )
    repeats = (
        _resolve_repeats(
            frames.map_groups(contexts, "piece", windows.repeats, _REPEAT_SCHEMA)
        )
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("offset", "windows")))
    )

    joined, entries = corpus.join(repeats)
    rows = frames.pack_row(joined, repeats=entries, columns=documents.columns)
    text = F.col("row")[text_column]
    has_repeats = F.col("repeats").isNotNull()
    removal_input = F.struct(
        frames.sanitize_text(F.when(has_repeats, text)).alias("text"), "repeats"
    )
    deduplicated = frames.add_computed_columns(
        rows, removal_input, windows.cut, _REMOVAL_SCHEMA
    )
    remaining_text = F.when(has_repeats, F.col("rest")).otherwise(text)
    return frames.unpack_row(
        deduplicated,
        **{text_column: remaining_text},
        removed_words=F.col("removed_words"),
        removed_spans=F.col("removed_spans"),
    )


class _Corpus:
    """Documents keyed by id and text hash, since one id may have several different texts."""

    def __init__(self, documents: DataFrame, id_column: str, text_column: str):
        self._documents = documents
        self._id = F.col(id_column).cast("bigint")
        self._version = F.hash(text_column)
        self.key = self._id.alias("id"), self._version.alias("version")
        self.text = frames.sanitize_text(text_column)

    def texts(self) -> DataFrame:
        return self._documents.select(*self.key, self.text.alias("text")).dropna(
            subset="id"
        )

    def join(self, other: DataFrame) -> tuple[DataFrame, Column]:
        """Left join the documents to ``(id, version, list)``; return the result and list column.

        Every such join partitions the documents in the same way, so Spark can reuse the shuffle.
        """
        names = [
            frames.get_unique_column_name(self._documents, name)
            for name in ("id", "version", "list")
        ]
        other_id, other_version, entries = map(F.col, names)
        join_condition = (self._id == other_id) & (self._version == other_version)
        return self._documents.join(other.toDF(*names), join_condition, "left"), entries


def _find_shared_anchors(anchors: DataFrame, piece_bytes: int) -> DataFrame:
    """Group anchors with a non-unique seed by document, each with its salted key, ``piece``."""
    seeds = (
        anchors.groupBy("seed")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("length") / piece_bytes).alias("pieces"),
        )
        .filter("size > 1")
    )
    salted_key = F.expr("xxhash64(seed, pmod(xxhash64(id, offset), pieces)) AS piece")
    anchor = F.struct(
        salted_key, F.expr("pieces > 1 AS is_split"), "offset", "length", "lead"
    )
    shared = skew_join(anchors, seeds.drop("size"), "seed")
    return (
        shared.repartition("id", "version")
        .groupBy("id", "version")
        .agg(F.collect_set(anchor))
    )


def _add_anchor_contexts(anchors: Column, text: Column) -> Column:
    def slice_contexts(data: Column) -> Column:
        def add_context(anchor: Column) -> Column:
            return anchor.withField(
                "context", data.substr(anchor["offset"] + 1, anchor["length"])
            )

        return F.transform(anchors, add_context)

    return F.when(anchors.isNotNull(), frames.bind(text.cast("binary"), slice_contexts))


def _resolve_repeats(candidates: DataFrame) -> DataFrame:
    """Keep confirmed repeats, and salted-seed windows found under a lower id in another bucket."""
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy("digest", F.when(is_confirmed, F.col("id")))
    with_min_id = candidates.withColumn("earliest", F.min("id").over(digest_window))
    return with_min_id.filter(is_confirmed | (F.col("id") > F.col("earliest")))
