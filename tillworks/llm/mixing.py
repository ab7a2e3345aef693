"""Mix sources to target weights by entropy balancing.

Each document gets a sampling rate, its expected number of copies. The rates stay as close to 1 as
possible in relative entropy, subject to each source's word count matching its target and no rate
exceeding ``max_copies``. The solution is the exponential tilt
``min(max_copies, exp(multiplier * size))``, with one multiplier per source, and the multipliers
minimise the problem's convex dual. See Hainmueller, "Entropy balancing for causal effects",
Political Analysis, 2012.

Documents with the same source and size share a rate, so the corpus is first aggregated into
(source, size) cells. Each Newton iteration is then one aggregation over the cells, which gives the
dual's gradient and Hessian. The driver holds only a few values per source. Finally, the rates are
rounded to integer copy counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import pack_row, unpack_row
from tillworks.llm.texts import WORD_PATTERN
from tillworks.session import create_small_dataframe
from tillworks.sources.scratch import materialize, temporary_steps

# Weights by source, or a function from the sorted sources (by code point, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# A cell is salted if its row count exceeds both _PIECE_ROWS and total rows / _MAX_SPLIT_CELLS.
_PIECE_ROWS, _MAX_SPLIT_CELLS = 500, 50_000


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    ``budget`` times the corpus word count is allocated to the sources by weight; see
    ``allocate_budget``. A document's copy count is its rate rounded up or down. A source's word
    count then deviates from its target by at most half of its longest document, plus half a
    document per 500 of the same size. Ties are broken by a hash of the id, so results are
    deterministic. The rates of long documents are adjusted more than those of short ones.

    Null is treated as a regular source, and sources without a weight are excluded. A null or empty
    text has size 0 and is kept once, unless its source is excluded. Duplicate rows and rows with a
    null id count as separate documents. Empty input gives empty output. Raises ``ValueError`` if
    there are more than ``MAX_SOURCES`` sources.
    """
    plan = _build_mix_plan(
        documents, weights, budget, max_copies, id_column, source_column, text_column
    )
    output_columns = ("size", "source_size", "target", "rate", "copies")
    return unpack_row(plan, **{name: F.col(name) for name in output_columns})


def resample_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row unchanged, repeated by its copy count from ``plan_mix``."""
    plan = _build_mix_plan(
        documents, weights, budget, max_copies, id_column, source_column, text_column
    )
    return unpack_row(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def allocate_budget(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_copies: int
) -> np.ndarray:
    """Split ``budget`` times the total size into per-source targets proportional to the weights.

    Each target is capped at ``max_copies`` times its source's size. The excess is redistributed to
    the other sources by weight, until no target exceeds its cap or no source can take more.
    """
    caps = max_copies * sizes
    total = budget * sizes.sum()
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        remaining = total - caps[is_capped].sum()
        targets = np.where(
            is_capped, caps, remaining * weights / (uncapped_weight or 1)
        )
        if (targets <= caps).all():
            return targets
        is_capped |= targets > caps


def _build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    id_column: str,
    source_column: str,
    text_column: str,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError("the budget can't be negative, and max_copies is at least 1")
    spark = documents.sparkSession
    source = F.col(source_column).cast("string")
    rows = pack_row(
        documents,
        # Wrap the source in a one-element array to make the join key null-safe.
        source=F.array(source),
        size=F.zeroifnull(F.regexp_count(text_column, F.lit(WORD_PATTERN))).cast(
            "bigint"
        ),
        draw=F.xxhash64(id_column, text_column),
    )
    with temporary_steps(spark) as checkpoint:
        cells = checkpoint(
            rows.groupBy("source", "size").agg(F.count("*").alias("documents"))
        )
        names, sizes, row_count = _collect_source_stats(cells)
        source_weights = _resolve_weights(names, weights)
        targets = allocate_budget(sizes, source_weights, budget, max_copies)
        sources = create_small_dataframe(
            spark,
            zip(
                ([name] for name in names),
                range(len(names)),
                sizes,
                targets,
                source_weights,
            ),
            "source array<string>, number int, source_size bigint, target double, weight double",
        )
        cells = checkpoint(cells.join(F.broadcast(sources), "source"))
        multipliers = _solve_dual(cells, sizes, targets, max_copies)
        cell_rates = _add_sampling_rates(cells, multipliers, max_copies)
        schema = cell_rates.withColumn(
            "cell_copies", F.col("documents")
        ).schema.toNullable()
        rounded_cells = materialize(
            cell_rates.groupBy("number").applyInArrow(_round_cells, schema)
        )
    return _distribute_copies(
        rows, rounded_cells, max(_PIECE_ROWS, row_count // _MAX_SPLIT_CELLS)
    )


def _collect_source_stats(cells: DataFrame) -> tuple[list[str | None], np.ndarray, int]:
    """Return the sorted source names, their word counts, and the total document count."""
    totals = cells.groupBy(F.col("source")[0].alias("name")).agg(
        F.expr("sum(size * documents) AS words"), F.expr("sum(documents) AS documents")
    )
    stats = totals.orderBy(F.asc_nulls_last("name")).take(MAX_SOURCES + 1)
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    word_counts = np.array([source.words for source in stats], np.int64)
    return (
        [source.name for source in stats],
        word_counts,
        sum(source.documents for source in stats),
    )


def _resolve_weights(names: list[str | None], weights: Weights) -> np.ndarray:
    raw_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    resolved = np.array(raw_weights, np.float64)
    if (
        len(resolved) != len(names)
        or not (np.isfinite(resolved) & (resolved >= 0)).all()
    ):
        raise ValueError("every source needs a finite weight of 0 or more")
    return resolved


def _solve_dual(
    cells: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for the per-source multipliers with a safeguarded Newton's method.

    The Hessian is diagonal because each document has one source. The rate cap makes the gradient
    non-smooth, so a step that leaves the bracketing interval falls back to bisection. A source
    whose target is at its cap or zero starts at an end of its interval and converges immediately.
    """
    high = np.full(len(sizes), np.log(max_copies))
    low = np.log(np.clip(targets / np.maximum(sizes, 1), 1e-300, 1))
    multipliers = np.select(
        [targets >= max_copies * sizes, targets == 0], [high, low], 0.0
    )
    for _ in range(_MAX_ITERATIONS):
        expected_words, curvature = _compute_moments(
            _add_sampling_rates(cells, multipliers, max_copies), max_copies
        )
        gradient = expected_words - targets
        unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(targets, 1)
        if not unconverged.any():
            return multipliers
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        proposed = multipliers - gradient / np.maximum(curvature, 1e-100)
        bracketed = np.where(
            (low < proposed) & (proposed < high), proposed, (low + high) / 2
        )
        multipliers = np.where(unconverged, bracketed, multipliers)
    raise RuntimeError(f"the rates didn't converge in {_MAX_ITERATIONS} iterations")


def _add_sampling_rates(
    cells: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    tilts = create_small_dataframe(
        cells.sparkSession, enumerate(multipliers), "number int, tilt double"
    )
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    rate = F.when(F.col("weight") > 0, capped_rate).otherwise(0.0)
    return (
        cells.join(F.broadcast(tilts), "number").withColumn("rate", rate).drop("tilt")
    )


def _compute_moments(
    cell_rates: DataFrame, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's expected word count and its derivative w.r.t. the multiplier."""
    words = F.col("rate") * F.col("size") * F.col("documents")
    derivative = F.when(F.col("rate") < max_copies, words * F.col("size")).otherwise(
        0.0
    )
    sums = cell_rates.groupBy("number").agg(F.sum(words), F.sum(derivative)).collect()
    _, expected_words, curvature = np.array(sorted(sums), np.float64).reshape(-1, 3).T
    return expected_words, curvature


def _round_cells(cells: pa.Table) -> pa.Table:
    """Add integer ``cell_copies`` to the cells of one source (one cell per distinct size).

    Cells are processed in descending size order, carrying the rounding error in words forward so
    that shorter documents compensate for it.
    """
    cells = cells.sort_by([("size", "descending")])
    residual_words, copies = 0.0, []
    for size, count, rate in zip(
        *cells.select(["size", "documents", "rate"]).to_pydict().values()
    ):
        target_copies = round(count * rate + (residual_words / size if size else 0))
        copies.append(min(max(target_copies, count * floor(rate)), count * ceil(rate)))
        residual_words += (count * rate - copies[-1]) * size
    return cells.append_column("cell_copies", pa.array(copies, pa.int64()))


def _distribute_copies(
    rows: DataFrame, cells: DataFrame, rows_per_bucket: int
) -> DataFrame:
    """Spread each cell's copies evenly over its rows, shuffling them once on a salted key."""
    cell_key = ["source", "size"]
    salted_key = ["source", "size", "piece"]
    cells = cells.withColumn("pieces", F.ceil(F.col("documents") / rows_per_bucket))
    skewed_cells = cells.filter("pieces > 1").select(*cell_key, "pieces")
    salted_rows = rows.join(F.broadcast(skewed_cells), cell_key, "left").select(
        *rows.columns, F.expr("pmod(draw, nvl(pieces, 1)) AS piece")
    )
    salted_cells = cells.withColumn("piece", F.expr("explode(sequence(0, pieces - 1))"))

    def cumulative_copies(count: Column) -> Column:
        return F.floor(count * (F.col("cell_copies") / F.col("documents")) + 0.5)

    rank = F.col("place")
    return (
        salted_rows.join(salted_cells, salted_key)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*salted_key).orderBy("draw")),
        )
        .withColumn(
            "copies",
            (cumulative_copies(rank) - cumulative_copies(rank - 1)).cast("int"),
        )
    )
