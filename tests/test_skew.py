"""Test that skew joins match plain joins and distribute hot keys across partitions."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, normalize_rows
from tillworks.operators import sizing, skew
from tillworks.operators.grouping import min_row_per_key
from tillworks.operators.sizing import repartition_small_input
from tillworks.operators.skew import (
    SALT_COLUMN,
    skew_join,
    counted_join,
    find_hot_keys,
    with_salt,
)
from tillworks.plans.products import rank_products_by_revenue
from tillworks.plans.sales import get_purchases
from tillworks.sources.data_folder import DataFolder
from tillworks.sources.scratch import materialize

ROW_COUNT = 30_000


@pytest.fixture
def lopsided(at_scale):
    """Return skewed rows: 1/3 have key 0, 1/6 a null key and 1/6 an unmatched key."""
    key_expr = "CASE id % 6 WHEN 0 THEN 0 WHEN 3 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    return at_scale.range(ROW_COUNT).selectExpr(f"{key_expr} AS key", "id AS line")


@pytest.fixture
def parents(at_scale):
    return at_scale.range(ROW_COUNT).selectExpr(
        "id div 2 AS key", "id % 4 = 3 AS detail"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_assigns_salt_buckets_by_frequency(lopsided):
    bucket_counts = find_hot_keys(lopsided, "key")
    assert set(bucket_counts) == {0, -1, None}
    assert bucket_counts[0] > bucket_counts[-1] > 1


def test_hot_keys_are_cached_per_table_and_key(at_scale, lopsided):
    table_dir = materialize(lopsided).inputFiles()[0].rpartition("/")[0]
    with mock.patch.object(
        skew, "_hot_in_sample", wraps=skew._hot_in_sample
    ) as sample_spy:
        for key in ("key", "line", "key"):
            find_hot_keys(at_scale.read.parquet(table_dir), key)
    assert sample_spy.call_count == 2


def test_product_ranking_samples_each_table_once(at_scale, small_shop):
    shop = DataFolder(at_scale, small_shop)
    tables = [
        materialize(table) for table in (shop.order_items, shop.orders, shop.products)
    ]
    with mock.patch.object(
        skew, "_hot_in_sample", wraps=skew._hot_in_sample
    ) as sample_spy:
        rank_products_by_revenue(*tables)
    assert sample_spy.call_count == len(tables)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(lopsided, parents, how):
    joined_df = skew_join(lopsided, parents, "key", how)
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert_same_rows(joined_df, lopsided.join(parents, "key", how))


def test_salting_reduces_partition_skew(lopsided, parents):
    assert get_max_partition_fraction(lopsided.join(parents, "key", "left")) > 0.4
    assert (
        get_max_partition_fraction(skew_join(lopsided, parents, "key", "left")) < 0.25
    )


def test_salting_distributes_duplicate_rows_from_single_partition(lopsided, parents):
    duplicates_df = materialize(lopsided.select("key").coalesce(1))
    assert (
        get_max_partition_fraction(skew_join(duplicates_df, parents, "key", "left"))
        < 0.25
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(lopsided):
    def sort_and_salt(sort_order):
        sorted_df = materialize(lopsided.coalesce(1).sortWithinPartitions(sort_order))
        return with_salt(sorted_df, "key", split={0: 8, None: 4}, copy={})

    assert_same_rows(sort_and_salt(F.asc("line")), sort_and_salt(F.desc("line")))


def test_inner_join_handles_right_side_skew(lopsided, parents):
    joined_df = skew_join(parents, lopsided, "key", both_sides=True)
    assert get_max_partition_fraction(joined_df) < 0.3
    assert_same_rows(joined_df, parents.join(lopsided, "key"))


def test_shared_hot_key_is_salted_on_both_sides(at_scale):
    left_df, right_df = (
        at_scale.range(2000).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = skew_join(
        materialize(left_df), materialize(right_df), "key", both_sides=True
    )
    assert (
        joined_df.count() == 2000**2 and get_max_partition_fraction(joined_df) < 1 / 3
    )
    assert get_physical_plan(joined_df).count("Generate explode") == 2


def test_skew_join_rejects_join_types_unsafe_for_salting(lopsided, parents):
    with pytest.raises(ValueError):
        skew_join(lopsided, parents, "key", "full")
    with pytest.raises(ValueError):
        skew_join(lopsided, parents, "key", "left", both_sides=True)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("part", ["true", "key > 0"], ids=["hot keys", "no hot keys"])
def test_counted_join_matches_plain_join_counts(lopsided, parents, how, part):
    filtered_df = lopsided.filter(part)
    expected_df = (
        filtered_df.join(parents, "key", how).groupBy("key", "line", "detail").count()
    )
    assert_same_rows(counted_join(filtered_df, parents, "key", how), expected_df)


@pytest.mark.parametrize("line_count", [ROW_COUNT, 4 * ROW_COUNT])
def test_join_parallelism_scales_with_order_item_count(
    at_scale, monkeypatch, line_count
):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 3000, raising=False)
    order_items_df = at_scale.range(line_count).selectExpr(
        "id div 3 AS order_id", "id % 50 AS product_id"
    )
    orders_df = at_scale.range(line_count // 3).selectExpr(
        "id AS order_id",
        "id % 700 AS customer_id",
        "DATE'2024-01-01' + int(id % 90) AS order_date",
    )
    purchases_df = get_purchases(order_items_df, orders_df)
    partition_sizes = Counter(
        normalize_rows(purchases_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) <= 3000
    assert_same_rows(
        purchases_df,
        order_items_df.join(orders_df, "order_id").select(*purchases_df.columns),
    )


def test_counted_join_avoids_row_explosion_on_shared_hot_key(at_scale):
    left_df = at_scale.range(300_000).selectExpr("0 AS key", "id AS line")
    duplicates_df = at_scale.range(300_000).selectExpr("0 AS key", "'same' AS detail")
    joined_df = counted_join(left_df, duplicates_df, "key")
    assert normalize_rows(joined_df.selectExpr("count(*)", "sum(matches)")) == [
        (300_000, 300_000**2)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_preaggregated_join_distributes_hot_parent_key_across_partitions(lopsided, how):
    def count_by_key(df):
        return df.groupBy("key").count()

    skewed_parents_df = lopsided.toDF("key", "detail")
    joined_df = counted_join(
        lopsided, skewed_parents_df, "key", how, condense=count_by_key
    )
    assert_same_rows(
        joined_df,
        count_by_key(lopsided).join(skewed_parents_df, "key", how).selectExpr("*", "1"),
    )
    assert get_max_partition_fraction(materialize(joined_df)) < 0.3


def test_min_row_per_key_applies_group_limit_before_shuffle(lopsided):
    min_rows_df = min_row_per_key(lopsided, "key", ["line"])
    _, pre_shuffle_plan = get_physical_plan(min_rows_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_repartitions_only_inputs_with_too_few_files(spark):
    df = spark.range(400_000).selectExpr("xxhash64(id) AS noise")
    single_file_df = materialize(df.coalesce(1))
    multi_file_df = materialize(df.repartition(8))
    assert repartition_small_input(multi_file_df) is multi_file_df
    assert repartition_small_input(single_file_df).count() == 400_000
    assert (repartition_small_input(single_file_df) is single_file_df) == (
        spark.sparkContext.defaultParallelism == 1
    )
