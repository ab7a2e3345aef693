"""Check distributed ranks, ntiles and percentiles against single-partition windows and NumPy."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tillworks.operators.ordering import (
    Measure,
    exact_percentiles,
    rank_all,
    with_ntiles,
)
from tillworks.session import create_small_dataframe

RNG = random.Random(0)
VALUES = {
    "empty": [],
    "fewer rows than tiles": [3, None, 3],
    "all tied": [7] * 100,
    "ties across ranges": RNG.choices([None, -1, 0, 0, 0, 2, 5], k=503),
    "equal as doubles": [
        10**13 + Decimal(RNG.randrange(9)) / 10_000 for _ in range(40)
    ],
    "mostly distinct": [RNG.randrange(-1000, 1000) for _ in range(301)],
}


@pytest.fixture(params=VALUES)
def values(request):
    return VALUES[request.param]


@pytest.fixture
def frame(at_scale, values):
    return create_small_dataframe(
        at_scale, enumerate(values), "id int, amount decimal(18,4)"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_and_running_totals_match_window_functions(frame, values, descending):
    ranking = rank_all(
        frame, "amount", summing="amount", descending=descending, spread=["id"]
    )
    window = (
        f"OVER (ORDER BY amount {'DESC NULLS FIRST' if descending else 'NULLS LAST'})"
    )
    expected_df = frame.selectExpr(
        "*", f"rank() {window}", f"sum(zeroifnull(amount)) {window}"
    )
    assert_same_rows(ranking.rows, expected_df)
    assert (ranking.row_count, ranking.grand_total) == (
        len(values),
        sum(filter(None, values)),
    )
    assert "SinglePartition" not in get_physical_plan(ranking.rows)


def test_ntiles_match_window_functions(frame):
    measures = {
        "a": Measure("-amount", nulls="first"),
        "b": Measure("amount", nulls="last"),
        "c": Measure("amount", nulls="skipped"),
    }
    expected_df = frame.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY amount DESC NULLS FIRST, id)",
        "ntile(5) OVER (ORDER BY amount NULLS LAST, id)",
        "if(isnull(amount), NULL, ntile(5) OVER (PARTITION BY isnull(amount) ORDER BY amount, id))",
    )
    assert_same_rows(with_ntiles(frame, measures, ["id"], 5), expected_df)


def test_duplicate_rows_are_ordered_consistently_across_measures(at_scale):
    duplicates_df = at_scale.range(103).selectExpr("1 AS id", "2 AS amount")
    ntiles_df = with_ntiles(
        duplicates_df, {"up": Measure("amount"), "down": Measure("-amount")}, ["id"], 5
    )
    assert_same_rows(
        ntiles_df.groupBy("up", "down").count(),
        [(1, 1, 21), (2, 2, 21), (3, 3, 21), (4, 4, 20), (5, 5, 20)],
    )


def test_percentiles_match_numpy(frame, values):
    non_null = [float(value) for value in values if value is not None]
    percentiles = [0, 1, 33, 50, 99, 100]
    expected = [
        (p, float(np.percentile(non_null, p)), len(non_null))
        for p in percentiles
        if non_null
    ]
    assert_same_rows(exact_percentiles(frame, "amount", percentiles), expected)
