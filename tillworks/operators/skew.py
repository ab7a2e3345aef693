"""Joins that handle data skew by salting hot keys.

A guest checkout, a best seller or a placeholder id can account for a third of a table. Adaptive
query execution splits such a key only if both sides come directly from a shuffle and nothing
downstream relies on the join's partitioning, which rules out most joins with an aggregate. This
module therefore detects hot keys by sampling and salts them. Sampling affects only partitioning,
never results, so estimates are cached per session for each table and key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.grouping import count_occurrences
from tillworks.operators.sizing import (
    estimate_size_bytes,
    can_broadcast,
    estimate_partition_count,
)
from tillworks.session import get_shuffle_partitions, run_concurrently

SALT_COLUMN = "_salt"
_RIGHT_SALT_COLUMN = "_salt_right"
_MATCHED_COLUMN = "_matched"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SALT_BUCKETS_PER_TASK = 4

# Maps each hot key value to its number of salt buckets.
HotKeys = Mapping[Hashable, int]


class _SkewEstimate(NamedTuple):
    """A DataFrame's hot keys and approximate row count, estimated from a sample."""

    hot: HotKeys
    rows: int


_MAX_CACHED_ESTIMATES = 1000
_estimate_cache: WeakKeyDictionary[SparkSession, dict[tuple, _SkewEstimate]] = (
    WeakKeyDictionary()
)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_keys: DataFrame | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Return ``left.join(right, key, how)``, salting the hot keys of ``left``.

    ``how`` is inner, left, left_semi or left_anti. If ``left`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``left_keys`` to sample instead. For inner joins,
    ``both_sides`` also salts the hot keys of ``right``. Sampling is skipped if ``right`` is small
    enough to broadcast, since ``left`` is not shuffled in that case.
    """
    if both_sides and how != "inner":
        raise ValueError("only an inner join can split keys of its right side")
    if can_broadcast(right):
        return _salted_join(left, right, key, how, {}, {})
    sides = left if left_keys is None else left_keys, right if both_sides else None
    left_skew, right_skew = _estimate_skew_per_side(sides, key)
    return _salted_join(left, right, key, how, left_skew.hot, right_skew.hot)


def counted_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_keys: DataFrame | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner or left join to deduplicated parent rows, counting duplicates to avoid join fan-out.

    ``matches`` is the number of rows in a regular join that each output row represents. A key with
    a million rows and a million identical parents thus yields a million rows, not a trillion. Pass
    only the required parent columns. If those can still have high cardinality within a key,
    ``condense`` should aggregate ``rows`` by the key and as few other columns as possible; it runs
    before the join.
    """
    parents = parents.dropna(subset=key)
    left_hot_keys = high_cardinality_keys = {}
    if not can_broadcast(count_occurrences(parents, "matches")):
        sides = rows if left_keys is None else left_keys, parents
        (left_hot_keys, row_count), (parent_hot_keys, parent_count) = (
            _estimate_skew_per_side(sides, key)
        )
        if not left_hot_keys and not parent_hot_keys:
            # Without hot keys, the aggregation can reuse the join's shuffle. Each task then
            # aggregates and sorts both sides, so limit the number of rows per partition.
            num_partitions = estimate_partition_count(
                rows.sparkSession, row_count + parent_count
            )
            parents = parents.repartition(num_partitions, key)
            rows = rows.repartition(num_partitions, key) if condense else rows
        elif parent_hot_keys:
            high_cardinality_keys = _hot_in_sample(_sample(parents).distinct(), key).hot
    if condense:
        # For keys with many distinct parents, the pre-aggregated rows are the smaller side to replicate.
        rows = condense(rows)
        left_hot_keys = _exclude_shared_keys(left_hot_keys, high_cardinality_keys)
    counted_parents = count_occurrences(parents, "matches")
    return _salted_join(
        rows, counted_parents, key, how, left_hot_keys, high_cardinality_keys
    ).fillna({"matches": 1})


def exclude_keys(
    rows: DataFrame,
    excluded_keys: DataFrame,
    key: str,
    *,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Anti-join ``rows`` against the distinct keys in ``excluded_keys``. Rows with null keys are kept."""
    unmatched = skew_join(
        rows, excluded_keys.select(key), key, "left_anti", left_keys=left_keys
    )
    return unmatched.select(*rows.columns)


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the values of ``key``, including null, with more rows than half an average partition.

    There are fewer than two such values per shuffle partition, regardless of the DataFrame's size.
    """
    return _estimate_skew(df, key).hot


def _estimate_skew(df: DataFrame, key: str) -> _SkewEstimate:
    spark, keys_df = df.sparkSession, df.select(key)
    session_cache = _estimate_cache.setdefault(spark, {})
    cache_key = (
        keys_df.semanticHash(),
        *keys_df.dtypes,
        estimate_size_bytes(keys_df),
        get_shuffle_partitions(spark),
    )
    if (estimate := session_cache.get(cache_key)) is None:
        if len(session_cache) >= _MAX_CACHED_ESTIMATES:
            session_cache.clear()
        estimate = session_cache[cache_key] = _hot_in_sample(_sample(keys_df), key)
    return estimate


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)


def _hot_in_sample(sample: DataFrame, key: str) -> _SkewEstimate:
    num_partitions = get_shuffle_partitions(sample.sparkSession)
    rollup_counts = (
        sample.rollup(key)
        .agg(F.expr("count(*) AS size"), F.expr("grouping_id() AS is_total"))
        .filter(f"size >= {_MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("is_total"), F.desc("size"))
        .take(2 * num_partitions + 1)
    )
    hot = {}
    for row in rollup_counts[1:]:
        skew_ratio = row.size / rollup_counts[0].size * num_partitions
        if skew_ratio > 1 / 2:
            hot[row[key]] = min(ceil(skew_ratio * _SALT_BUCKETS_PER_TASK), row.size)
    sample_size = rollup_counts[0].size if rollup_counts else 0
    return _SkewEstimate(hot, round(sample_size / _SAMPLE_FRACTION))


def _estimate_skew_per_side(
    sides: Sequence[DataFrame | None], key: str
) -> list[_SkewEstimate]:
    """Estimate skew for each join side, skipping broadcastable sides, which can't overload a task."""

    def estimate_side(side: DataFrame | None) -> _SkewEstimate:
        return (
            _SkewEstimate({}, 0)
            if side is None or can_broadcast(side)
            else _estimate_skew(side, key)
        )

    return run_concurrently(
        sides[0].sparkSession, (partial(estimate_side, side) for side in sides)
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be salted")
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, key, how)
    # A key that is hot on both sides is salted on both, so every left bucket joins every right bucket.
    left_buckets = _reduce_shared_key_buckets(left_hot_keys, right_hot_keys)
    right_buckets = _reduce_shared_key_buckets(right_hot_keys, left_hot_keys)
    salt_columns = []
    if left_hot_keys:
        left = with_salt(left, key, split=left_buckets, copy={})
        right = with_salt(right, key, split={}, copy=left_buckets)
        salt_columns.append(SALT_COLUMN)
    if right_hot_keys:
        left = with_salt(
            left, key, split={}, copy=right_buckets, name=_RIGHT_SALT_COLUMN
        )
        right = with_salt(
            right, key, split=right_buckets, copy={}, name=_RIGHT_SALT_COLUMN
        )
        salt_columns.append(_RIGHT_SALT_COLUMN)
    joined = left.join(
        right.withColumn(_MATCHED_COLUMN, F.lit(True)), [key, *salt_columns], how
    )
    if right_hot_keys and how == "left":
        # A replicated row has matches, but possibly not in every bucket. Drop its unmatched replicas.
        joined = joined.filter(
            F.col(_MATCHED_COLUMN)
            | F.isnull(key)
            | (_salt_bucket_count(key, right_buckets) == 1)
        )
    return joined.drop(*salt_columns, _MATCHED_COLUMN)


def _reduce_shared_key_buckets(hot: HotKeys, other_hot_keys: HotKeys) -> HotKeys:
    return {
        value: isqrt(n) + 1 if value in other_hot_keys else n
        for value, n in hot.items()
    }


def _exclude_shared_keys(hot: HotKeys, other_hot_keys: HotKeys) -> HotKeys:
    return {
        value: num_buckets
        for value, num_buckets in hot.items()
        if value not in other_hot_keys
    }


def with_salt(
    df: DataFrame, key: str, *, split: HotKeys, copy: HotKeys, name: str = SALT_COLUMN
) -> DataFrame:
    """Add a salt column: assign ``split`` key rows to one bucket and replicate ``copy`` key rows to all.

    Buckets are assigned by row position, so exact duplicates are also distributed. A retried task
    may receive its rows in a different order but must assign the same buckets. The rows to be split
    are therefore sorted by content first, as Spark does before a round-robin shuffle.
    """
    salt = F.lit(0)
    if split:
        bucket_count = _salt_bucket_count(key, split)
        # xxhash64 ignores nulls, so include a null flag for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        df = df.sortWithinPartitions(F.when(bucket_count > 1, row_hash))
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), bucket_count)
    salted = df.withColumn(name, salt)
    replicated_keys = {
        value: num_buckets for value, num_buckets in copy.items() if value is not None
    }
    if not replicated_keys:
        return salted
    last_bucket = F.col(name) + _salt_bucket_count(key, replicated_keys) - 1
    return salted.withColumn(name, F.explode(F.sequence(name, last_bucket)))


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    """Return each row's salt bucket count.

    Counts for non-null keys are rounded up to a power of two, so only a few set lookups are needed.
    """
    values_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot.items():
        if value is not None:
            values_by_bucket_count[1 << (num_buckets - 1).bit_length()].append(value)
    lookup = F.when(F.col(key).isNull(), hot.get(None, 1))
    for num_buckets, values in values_by_bucket_count.items():
        lookup = lookup.when(F.col(key).isin(values), num_buckets)
    return lookup.otherwise(1)
