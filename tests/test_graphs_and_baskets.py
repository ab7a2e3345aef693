"""Check connected components, pair counts and frequent itemsets against brute-force results."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import combinations, pairwise
from unittest import mock

import pytest

from tests.helpers import assert_same_rows
from tillworks.operators import cooccurrence, itemsets
from tillworks.operators.components import connected_components
from tillworks.operators.cooccurrence import count_pairs
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.session import create_small_dataframe


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_handles_chains_and_stars_across_partitions(
    at_scale, edges_per_task
):
    rng = random.Random(0)
    nodes = rng.sample([str(i) for i in range(900)], 900)
    chain = nodes[:500]
    star = nodes[500:800]
    paired_nodes = nodes[800:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), ("alone", "alone")]
    edges += [
        *zip(paired_nodes[::2], paired_nodes[1::2]),
        *zip(paired_nodes[1::2], paired_nodes[::2]),
    ]
    edges_df = create_small_dataframe(
        at_scale, rng.sample(edges, len(edges)), "a string, b string"
    )

    members = defaultdict(list)
    components_df = connected_components(
        edges_df.repartition(8), edges_per_task=edges_per_task
    )
    for node, component in components_df.collect():
        members[component].append(node)
    expected = [chain, star, *zip(paired_nodes[::2], paired_nodes[1::2])]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component_id == min(nodes) for component_id, nodes in members.items())


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(0)
    items = [f"p{i}" for i in range(12)]
    return [rng.choices(items, k=rng.choice([1, 2, 3, 4, 9, 30])) for _ in range(60)]


def create_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_small_dataframe(
        spark, [*rows, (None, "p1"), (-1, None)], "basket int, item string"
    )


def count_itemsets(baskets, size):
    basket_items = (sorted(set(basket)) for basket in baskets)
    return Counter(
        itemset for items in basket_items for itemset in combinations(items, size)
    )


@pytest.mark.parametrize("block_size, min_count", [(512, 14), (8, 1), (8, 3), (3, 14)])
def test_pair_counts_are_independent_of_block_size(
    at_scale, baskets, block_size, min_count
):
    result = count_pairs(create_baskets_df(at_scale, baskets), min_count, block_size)
    expected = [
        (*pair, n) for pair, n in count_itemsets(baskets, 2).items() if n >= min_count
    ]
    assert expected
    assert_same_rows(result.pairs, expected)
    assert_same_rows(
        result.items, [(*item, n) for item, n in count_itemsets(baskets, 1).items()]
    )
    assert result.basket_count == len(baskets)


def test_full_catalog_basket_is_counted_without_pair_explosion(spark):
    catalog = [f"p{i}" for i in range(100_000)]
    baskets_df = create_baskets_df(spark, [catalog, ["p1", "p2"], ["p1", "p2", "p3"]])
    assert_same_rows(count_pairs(baskets_df, 3).pairs, [("p1", "p2", 3)])
    assert_same_rows(find_frequent_itemsets(baskets_df, 3), [(["p1", "p2"], 3)])


def test_finds_frequent_itemsets_of_every_size(at_scale, baskets):
    expected = [
        (list(itemset), n)
        for size in range(2, 13)
        for itemset, n in count_itemsets(baskets, size).items()
        if n >= 12
    ]
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert_same_rows(
        find_frequent_itemsets(create_baskets_df(at_scale, baskets), 12), expected
    )


@contextmanager
def rows_passed_to(module, name):
    calls, original = [], getattr(module, name)

    def spy(df):
        calls.append(df.collect())
        return original(df)

    with mock.patch.object(module, name, spy):
        yield calls


def test_pair_generation_prunes_infrequent_items_and_deduplicates_baskets(spark):
    rare_item_baskets = [
        [f"{basket}-{item}" for item in range(500)] for basket in range(20)
    ]
    with rows_passed_to(cooccurrence, "_summed") as emitted:
        result = count_pairs(
            create_baskets_df(spark, rare_item_baskets + [["a", "b", "c"]] * 100), 3
        )
    assert_same_rows(result.pairs, [("a", "b", 100), ("a", "c", 100), ("b", "c", 100)])
    assert list(map(len, emitted)) == [3]


def test_prunes_candidate_itemsets_with_infrequent_sibling(spark):
    """Filler items co-occur with ``a`` and ``b`` once; single-item baskets make them frequent."""
    filler_items = [[f"x{basket}-{item}" for item in range(30)] for basket in range(3)]
    baskets = [["a", "b", "c", *items] for items in filler_items]
    baskets += [[item] for items in filler_items for item in items] * 2
    with rows_passed_to(itemsets, "_extensions") as levels:
        itemsets_df = find_frequent_itemsets(create_baskets_df(spark, baskets), 3)
    assert itemsets_df.count() == 4
    assert levels[1:] == [[(["a", "b"], ["c"], 3)]]
