"""Group near-duplicate documents using MinHash LSH, a Bayesian filter and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures match in a band share a bucket and become candidates.
3. Buckets are compared in tiles of bounded size. Signatures are shuffled first, without the texts,
   and filtered by the sequential test in ``signatures.py``. Texts are then joined back for the
   remaining pairs, which are verified on their full shingle sets. Each tile returns a spanning
   forest rather than all its edges.
4. An oversized bucket is first split into small chunks, with its shortest member (the pivot)
   replicated to each. This connects a large group of near duplicates in linear time. Only members
   left outside the bucket's largest component are then compared with all the others. Buckets are
   never truncated.
5. Boilerplate produces buckets with many such members. These are first pruned, in linear time and
   without false negatives, by dropping documents with too many shingles unique to them.

The corpus is read twice, and its text is shuffled once.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import get_segment_ids
from tillworks.llm.frames import (
    Columns,
    map_blocks,
    map_groups,
    pack_row,
    sanitize_text,
    unpack_row,
    add_computed_columns,
)
from tillworks.llm.signatures import SimilarityConfig
from tillworks.llm.tiles import replicate_to_tiles
from tillworks.operators.components import connected_components
from tillworks.operators.skew import skew_join, exclude_keys
from tillworks.sources.scratch import Materializer, materialize, temporary_steps

# Target size of a bucket chunk, in shingles or in documents, whichever limit is reached first.
_SHINGLES_PER_PIECE = 150_000
_FIRST_PIECE_DOCUMENTS = 32
_LATER_PIECE_DOCUMENTS = 1_000

_PIVOT_RANK = "shiftleft(n_shingles, 32) + hash(id)"
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than the shingle size has one shingle. ``component_id`` is the smallest id in the connected
    component of near duplicates, and ``kept`` flags the document with that id.

    A text that is null or has no words has no shingles and is never linked. Neither is a row with a
    null id, which is kept with a null component. Duplicate rows get identical results, and an id
    with multiple texts can merge their groups. Texts are never truncated, other columns are
    ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    with_sketches = add_computed_columns(
        texts, F.col("text"), similarity.sketch, _SKETCH_SCHEMA
    )
    valid_digest = F.expr("if(id IS NOT NULL AND n_shingles > 0, digest, NULL)")
    with temporary_steps(documents.sparkSession) as checkpoint:
        sketches = checkpoint(
            with_sketches.drop("text").withColumn("digest", valid_digest)
        )
        distinct = checkpoint(
            sketches.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                *(F.min(name).alias(name) for name in ("id", "n_shingles", "signature"))
            )
        )
        candidates = checkpoint(_candidates(distinct, similarity).join(texts, "id"))
        components = _find_components(candidates, similarity, checkpoint)
        digest_components = distinct.join(components, "id", "left").selectExpr(
            "digest", "nvl(component, id) AS component"
        )
        groups = skew_join(
            sketches.drop("signature"), digest_components, "digest", "left"
        )
        return materialize(
            groups.select(
                F.col("id").alias(id_column),
                "n_shingles",
                F.nvl("component", "id").alias("component_id"),
                F.expr("nvl(component = id, true) AS kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` flags as kept, with all columns unchanged.

    Rows that share an id are retained if any of them is kept, then deduplicated by id and text.
    """
    groups = near_duplicate_groups(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    id_stats = groups.groupBy(F.col(id_column).alias("id")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize(
        id_stats.filter("id IS NOT NULL AND (rows > 1 OR NOT kept)").drop("rows")
    )
    packed = pack_row(
        documents, id=F.col(id_column).cast("bigint"), version=F.xxhash64(text_column)
    )
    retained = exclude_keys(packed, affected_ids, "id")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        # Spark also applies this filter before the shuffle, so duplicates cannot cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("id", "version").orderBy("id")
        )
        ranked = skew_join(packed, repeated_ids, "id", "left_semi").withColumn(
            "place", row_number
        )
        retained = retained.unionByName(ranked.filter("place = 1").drop("place"))
    return unpack_row(retained)


def _candidates(distinct: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the documents that share an LSH bucket, each with its list of shared ``buckets``."""
    band_width = similarity.band_hashes
    bucket_keys = [
        f"xxhash64({band}, substring(signature, {band * band_width + 1}, {band_width}))"
        for band in range(similarity.bands)
    ]
    members = distinct.selectExpr(
        "id",
        "n_shingles",
        f"posexplode(array({', '.join(bucket_keys)})) AS (band, bucket)",
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"min({_PIVOT_RANK}) AS pivot"),
            F.expr(f"sum({_load(_FIRST_PIECE_DOCUMENTS)}) AS load"),
        )
        .filter("size > 1")
        .selectExpr("bucket", "pivot", f"{_piece_count_expr('load')} AS pieces")
    )
    buckets_by_id = (
        skew_join(members.drop("n_shingles"), shared_buckets, "bucket")
        .groupBy("id")
        .agg(
            F.collect_set(F.struct("band", "bucket", "pivot", "pieces")).alias(
                "buckets"
            )
        )
    )
    return distinct.drop("digest").join(buckets_by_id, "id")


def _load(documents_per_chunk: int) -> str:
    return f"greatest(n_shingles, {_SHINGLES_PER_PIECE // documents_per_chunk})"


def _piece_count_expr(load_expr: str) -> str:
    return f"ceil(({load_expr}) / {_SHINGLES_PER_PIECE})"


def _find_components(
    candidates: DataFrame, similarity: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Return the ``id`` and ``component`` of every candidate with a verified match."""
    members = candidates.select("id", "n_shingles", "signature", F.inline("buckets"))
    initial_components = connected_components(
        _find_verified_edges(_build_pivot_tiles(members), candidates, similarity)
    )

    oversized_bucket_docs = candidates.filter(
        "exists(buckets, bucket -> bucket.pieces > 1)"
    )
    with_components = checkpoint(
        oversized_bucket_docs.join(
            initial_components.toDF("id", "component"), "id", "left"
        ).selectExpr(
            "id",
            "n_shingles",
            "signature",
            "nvl(component, id) AS component",
            "buckets",
        )
    )
    members = _explode_oversized_buckets(with_components)
    unresolved_buckets = checkpoint(_find_multi_component_buckets(members))
    if not unresolved_buckets.filter("inner_pieces > 1").isEmpty():
        with_counts = checkpoint(
            with_components.join(
                _count_exclusive_shingles(oversized_bucket_docs, similarity), "id"
            )
        )
        members = _prune_by_similarity_bound(
            _explode_oversized_buckets(with_counts), similarity
        )
        unresolved_buckets = checkpoint(_find_multi_component_buckets(members))
    if unresolved_buckets.isEmpty():
        return initial_components.toDF("id", "component")
    edges = _find_verified_edges(
        _around_strays(members, unresolved_buckets), oversized_bucket_docs, similarity
    )
    return connected_components(edges.union(initial_components)).toDF("id", "component")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per chunk, each with the pivot. Single-chunk buckets are compared in full."""
    assigned_chunk = "array(pmod(xxhash64(id, band), pieces))"
    chunk = F.expr(
        f"explode(if({_PIVOT_RANK} = pivot, sequence(0, pieces - 1), {assigned_chunk}))"
    )
    return members.withColumn("piece", chunk).withColumns(
        {
            "tile": F.xxhash64("bucket", "piece"),
            "side": F.col("id"),
            "component": F.col("id"),
        }
    )


def _explode_oversized_buckets(documents: DataFrame) -> DataFrame:
    return (
        documents.select("*", F.inline("buckets")).filter("pieces > 1").drop("buckets")
    )


def _count_exclusive_shingles(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each text's shingles found in no other input text, taking the minimum per ``id``."""

    def count_document_frequencies(block: pa.RecordBatch) -> Columns:
        shingles, bounds = similarity.distinct_shingles(block["text"])
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        text_hashes = block["holder"].take(get_segment_ids(bounds)[first_indices])
        return {
            "shingle": distinct.view(np.int64),
            "holder": text_hashes,
            "holders": counts,
        }

    texts = documents.selectExpr("id", "xxhash64(text) AS holder", "text")
    exclusive_counts = (
        map_blocks(
            texts,
            count_document_frequencies,
            "shingle bigint, holder bigint, holders bigint",
        )
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("holder")
        .count()
    )
    counts_by_text = texts.drop("text").join(exclusive_counts, "holder", "left")
    return counts_by_text.groupBy("id").agg(
        F.min(F.zeroifnull("count")).alias("private")
    )


def _prune_by_similarity_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes a best-case match that contains all of the member's non-exclusive shingles,
    and as few others as the size of the bucket's shortest member allows.
    """
    max_intersection = F.col("n_shingles") - F.col("private")
    min_similarity = similarity.threshold * (1 - 1e-12)
    members = members.filter(max_intersection >= min_similarity * F.col("n_shingles"))
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("shortest"))
    min_union = F.col("private") + F.greatest(max_intersection, "shortest")
    return skew_join(members, min_sizes, "bucket").filter(
        max_intersection >= min_similarity * min_union
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with multiple components, with their ``largest`` one and chunk counts."""
    return (
        members.groupBy("bucket", "component")
        .agg(F.expr(f"sum({_load(_LATER_PIECE_DOCUMENTS)}) AS load"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(load, component)).component AS largest"),
            F.expr(f"{_piece_count_expr('sum(load) - max(load)')} AS inner_pieces"),
            F.expr(f"{_piece_count_expr('max(load)')} AS outer_pieces"),
        )
        .filter("inner_pieces > 0")
    )


def _around_strays(members: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside a bucket's largest component with all others."""
    joined = skew_join(members, unsettled, "bucket")
    joined = joined.withColumn("is_inner", F.expr("component <> largest"))
    return replicate_to_tiles(joined, F.col("id")).withColumns(
        {
            "tile": F.xxhash64("bucket", "low", "high"),
            "side": F.expr("if(low = high, id, piece)"),
        }
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges ``(a, b)`` between components to connect the tiles' verified matches."""
    tiles = tiles.select("tile", "band", "side", "component", "id", "signature")
    schema = tiles.schema.simpleString()
    candidates = map_groups(
        tiles, "tile", partial(_filter_candidate_rows, similarity), schema
    )
    with_texts = candidates.join(texts.select("id", "text"), "id")
    return map_groups(
        with_texts,
        "tile",
        partial(_verify_candidate_pairs, similarity),
        "a bigint, b bigint",
    )


def _filter_candidate_rows(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Columns:
    has_candidate = np.zeros(len(tiles), bool)
    for pairs in similarity.survivors(tiles):
        has_candidate[pairs] = True
    return dict(zip(tiles.column_names, tiles.filter(has_candidate).columns))


def _verify_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Columns:
    """Verify candidate pairs exactly, using union-find to skip those already connected."""
    components = tiles["component"].to_pylist()
    parents = dict(zip(components, components))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    @cache
    def get_shingles(row: int) -> set:
        return similarity.shingle_set(tiles["text"][row].as_py())

    edges = {"a": [], "b": []}
    for pairs in similarity.survivors(tiles):
        for left, right in pairs.T.tolist():
            a = find_root(components[left])
            b = find_root(components[right])
            if a != b and similarity.holds_for(get_shingles(left), get_shingles(right)):
                parents[b] = a
                edges["a"].append(a)
                edges["b"].append(b)
    return edges
