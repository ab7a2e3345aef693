"""Partition pairwise comparisons within arbitrarily large groups into tiles of bounded size.

Inner rows are compared with every other row in their group; outer rows only with inner rows. Each
kind is hash-partitioned into pieces, and a tile holds one inner piece, alone or with one other
piece. Every required comparison happens in exactly one tile, without materializing pairs as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(df: DataFrame, row_key: Column) -> DataFrame:
    """Replicate each row to its tiles ``(low, high)`` and add its ``piece``, one of those two.

    Requires ``is_inner`` and the group's ``inner_pieces`` (at least 1) and ``outer_pieces`` columns.
    The piece is chosen by hashing ``row_key``, so assignment is deterministic across task retries.
    """
    key_hash = F.xxhash64(row_key)
    outer_piece = F.col("inner_pieces") + F.pmod(key_hash, "outer_pieces")
    piece = F.when(F.col("is_inner"), F.pmod(key_hash, "inner_pieces")).otherwise(
        outer_piece
    )
    partner_pieces = F.expr(
        "sequence(0, inner_pieces + if(is_inner, outer_pieces, 0) - 1)"
    )
    return (
        df.withColumn("piece", piece)
        .withColumn("partner", F.explode(partner_pieces))
        .withColumns(
            {"low": F.least("piece", "partner"), "high": F.greatest("piece", "partner")}
        )
        .drop("partner", "is_inner", "inner_pieces", "outer_pieces")
    )
