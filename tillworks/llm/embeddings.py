"""Group near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

1. Identical vectors are deduplicated, keeping a count of the copies.
2. The rotated vectors are split into blocks of a few dimensions; ``subspaces.py`` explains why
   every matching pair is close in at least one block. Each block has a grid that scales with the
   table, and a vector is assigned to its home cell and to all cells within the search radius.
3. Oversized cells are split into tiles, and each tile runs the block's range join. This stage
   shuffles quantized codes, at one byte per dimension, instead of full vectors.
4. Full vectors are joined back for the rows in a candidate pair. Each tile verifies those pairs and
   returns link counts and a spanning forest rather than the pairs themselves.

There are no false negatives. The closer the threshold is to 1, the more pairs the grid prunes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.frames import (
    BLOCK_BYTES,
    Columns,
    pack_row,
    unpack_row,
    add_computed_columns,
)
from tillworks.llm.samples import hash_sample
from tillworks.llm.subspaces import (
    Pairs,
    Subspaces,
    compute_grid_edges,
    rescale_vectors,
    verify_candidates,
)
from tillworks.llm.tiles import replicate_to_tiles
from tillworks.operators.components import connected_components
from tillworks.operators.skew import skew_join
from tillworks.sources.scratch import Materializer, materialize, temporary_steps

# Grid edges are quantiles of a sample of this size. They affect performance only, not results.
_GRID_SAMPLE_SIZE = 2_048
# A cell key packs the vector length, the block index and the cell's index in that block's grid.
_BLOCK_BITS, _CELL_BITS = 18, 26

_TILE_KEY = "cell", "low", "high"
_CANDIDATE_SCHEMA = "cell bigint, low bigint, high bigint, piece bigint, digest binary"
_EDGE_SCHEMA = "digest binary, a bigint, b bigint, links bigint"


def find_near_duplicate_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    block_size: int = 8,
    cell_bytes: int = 2 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all rows whose cosine similarity, in double precision, is at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest
    integer id in the connected component; and ``kept``, which flags the row with that id.
    ``block_size`` (a power of two) and ``cell_bytes`` do not affect results. A task holds the rows
    for about 4 * ``cell_bytes`` of codes, so its memory use does not grow with the vector length.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Neither is a row with a null id, which is kept with a null component. Vectors of different
    lengths are never linked. Duplicate rows are linked to each other, and an id with multiple
    vectors can merge their groups. Empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or block_size.bit_count() != 1:
        raise ValueError("the threshold is a cosine, and the block size a power of two")
    row_id = F.col(id_column).cast("bigint")
    vector = F.col(vector_column)
    digest = F.when(row_id.isNotNull() & _is_valid_vector(vector), _hash_vector(vector))
    valid_vectors = vectors.select(row_id, vector, digest).toDF(
        "id", "vector", "digest"
    )
    valid_vectors = valid_vectors.dropna(subset="digest")
    join = _SimilarityJoin(threshold, block_size)
    with temporary_steps(vectors.sparkSession) as checkpoint:
        distinct = checkpoint(
            add_computed_columns(
                valid_vectors, F.col("vector"), join.encode, "length int, code binary"
            )
            .groupBy("digest", "length", "code")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        candidates = checkpoint(
            _build_tiles(distinct, join, cell_bytes, checkpoint)
            .groupBy(*_TILE_KEY)
            .applyInArrow(lambda tile: join.suspects(tile), _CANDIDATE_SCHEMA)
        )
        edges = checkpoint(
            _join_vectors(candidates, valid_vectors)
            .groupBy(*_TILE_KEY)
            .applyInArrow(lambda tile: join.compare(tile), _EDGE_SCHEMA)
        )
        link_counts = edges.groupBy("digest").agg(F.sum("links").alias("links"))
        components = connected_components(edges).toDF("id", "component")
        results = materialize(
            distinct.join(link_counts, "digest", "left")
            .filter("copies > 1 OR links > 0")
            .join(components, "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + nvl(links, 0) AS links",
                "nvl(component, id) AS component",
            )
        )
    return unpack_row(
        skew_join(
            pack_row(vectors, id=row_id, digest=digest), results, "digest", "left"
        ),
        n_links=F.zeroifnull("links"),
        component_id=F.nvl("component", "id"),
        kept=F.expr("nvl(component = id, true)"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _hash_vector(vector: Column) -> Column:
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def _join_vectors(candidates: DataFrame, valid_vectors: DataFrame) -> DataFrame:
    """Add each candidate's ``vector``, its minimum ``id`` and its number of ``copies``."""
    matched = skew_join(
        valid_vectors, candidates.select("digest"), "digest", "left_semi"
    )
    deduplicated = matched.groupBy("digest").agg(
        *map(F.expr, ("min(id) AS id", "count(*) AS copies", "first(vector) AS vector"))
    )
    return candidates.join(deduplicated, "digest")


def _to_rescaled_matrix(vectors: pa.Array) -> np.ndarray:
    return rescale_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


@dataclass(frozen=True)
class _SimilarityJoin:
    threshold: float
    block_size: int

    def _subspaces(self, length: int) -> Subspaces:
        return Subspaces(length, self.block_size, self.threshold)

    def encode(self, vectors: pa.Array) -> Columns:
        lengths = vectors.value_lengths().to_numpy()
        codes = []
        for length in np.unique(lengths).tolist():
            matrix = _to_rescaled_matrix(vectors.filter(lengths == length))
            codes.append(
                arrays.rows_to_binary_array(self._subspaces(length).encode(matrix))
            )
        inverse_order = np.argsort(np.argsort(lengths, kind="stable"))
        return {"length": lengths, "code": pa.concat_arrays(codes).take(inverse_order)}

    def _blocks(
        self, encoded: pa.StructArray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (vector length, block index, row indices, points) for each length and block."""
        lengths = encoded.field("length").to_numpy()
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            codes, _ = arrays.get_bytes_and_bounds(encoded.field("code").take(rows))
            for block, points in enumerate(
                self._subspaces(length).in_blocks(codes).swapaxes(0, 1)
            ):
                yield length, block, rows, points

    def grids(
        self, sample: pa.StructArray, num_cells: float
    ) -> dict[tuple[int, int], list]:
        """Compute grid edges by vector length and block. An unsampled length gets a single cell."""
        sizes = np.diff(arrays.get_bytes_and_bounds(sample.field("code"))[1])
        return {
            (length, block): compute_grid_edges(
                points, ceil(num_cells * sizes[rows].sum() / sizes.sum())
            )
            for length, block, rows, points in self._blocks(sample)
        }

    def route(self, encoded: pa.StructArray, grids: dict) -> Columns:
        assignments = []
        for length, block, rows, points in self._blocks(encoded):
            grid_edges = grids.get((length, block), ())
            row, cell, is_home = self._subspaces(length).cells_in_reach(
                points, grid_edges
            )
            key = (length << _BLOCK_BITS | block) << _CELL_BITS | cell
            assignments.append((rows[row], key, is_home))
        row, key, is_home = map(np.concatenate, zip(*assignments))
        order = np.argsort(row)
        cells = arrays.to_struct_array(cell=key[order], is_inner=is_home[order])
        return {
            "cells": arrays.to_list_array(
                cells, arrays.lengths_to_bounds(np.bincount(row))
            )
        }

    def _candidates(self, tile: pa.Table, codes: pa.Array) -> Iterator[Pairs]:
        cell, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        length, block = divmod(cell >> _CELL_BITS, 1 << _BLOCK_BITS)
        subspaces = self._subspaces(length)
        chunk_ids = tile["piece"].to_numpy()
        rotated = subspaces.in_blocks(arrays.get_bytes_and_bounds(codes)[0])
        join_sides = np.flatnonzero(chunk_ids == low), np.flatnonzero(chunk_ids == high)
        return subspaces.candidates(rotated, block, *join_sides)

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the rows that are in a candidate pair in this tile, without their codes."""
        has_candidate = np.zeros(len(tile), bool)
        for a, b, _ in self._candidates(tile, tile["code"].combine_chunks()):
            has_candidate[a] = has_candidate[b] = True
        return tile.select([*_TILE_KEY, "piece", "digest"]).filter(has_candidate)

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's link count in the tile and an edge ``(a, b)`` to its root."""
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = tile["vector"].combine_chunks()
        candidates = self._candidates(tile, self.encode(vectors)["code"])
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b, is_match in verify_candidates(
            candidates, _to_rescaled_matrix(vectors), self.threshold
        ):
            link_counts[a] += is_match @ copies[b]
            link_counts[b] += copies[a] @ is_match
            left, right = np.nonzero(is_match & (roots[a, None] != roots[b]))
            roots = _union_components(roots, a[left], b[right])
        edges = {
            "digest": tile["digest"],
            "a": ids,
            "b": ids[roots],
            "links": link_counts,
        }
        return pa.table(edges).filter(link_counts > 0)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_tiles(
    distinct: DataFrame,
    join: _SimilarityJoin,
    cell_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    num_cells = (
        distinct.selectExpr("zeroifnull(sum(length(code)))").first()[0] / cell_bytes
    )
    encoded = F.struct("length", "code").alias("coded")
    sample = (
        hash_sample(distinct, ["digest"], _GRID_SAMPLE_SIZE).select(encoded).toArrow()
    )
    grids = join.grids(sample["coded"].combine_chunks(), num_cells)
    routed = add_computed_columns(
        distinct.select("digest", "length", "code"),
        encoded,
        lambda rows: join.route(rows, grids),
        "cells array<struct<cell: bigint, is_inner: boolean>>",
        # A finer grid replicates each vector to more cells, so route fewer vectors at a time.
        block_bytes=int(16 * BLOCK_BYTES / max(num_cells, 16)),
    )
    assignments = checkpoint(routed).select("digest", "code", F.inline("cells"))
    chunk_counts = assignments.groupBy("cell").agg(
        F.expr(
            f"ceil(sum(if(is_inner, length(code), 0)) / {2 * cell_bytes}) AS inner_pieces"
        ),
        F.expr(
            f"ceil(sum(if(is_inner, 0, length(code))) / {2 * cell_bytes}) AS outer_pieces"
        ),
    )
    with_chunk_counts = skew_join(
        assignments, checkpoint(chunk_counts.filter("inner_pieces > 0")), "cell"
    )
    return replicate_to_tiles(with_chunk_counts, F.col("digest"))
