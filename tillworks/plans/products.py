"""Product metrics: sales, returns, margins, ratings and repurchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.cells import finite_or_null
from tillworks.functions.dates import days_since
from tillworks.functions.money import (
    CENTS_TYPE,
    RATE_TYPE,
    TOTAL_TYPE,
    line_revenue,
    matched_revenue,
    percentage,
    rounded_ratio,
    safe_divide,
    round_to_cents,
    total,
    sum_or_zero,
)
from tillworks.operators.cleaning import CANCELLED, RETURNED
from tillworks.operators.grouping import count_occurrences
from tillworks.operators.inequalities import count_ascending_pairs
from tillworks.operators.ordering import rank_all
from tillworks.operators.skew import skew_join
from tillworks.operators.timelines import compute_first_date_gap
from tillworks.periods import INACTIVE_MONTHS, get_activity_cutoff
from tillworks.plans.sales import (
    LINE_COLUMNS,
    join_lines_to_orders,
    order_month,
    get_purchases,
)
from tillworks.schema import MONEY
from tillworks.sources.scratch import materialize

_PRODUCT_COLUMNS = ("product_id", "product_name", "category")


def rank_products_by_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    limit: int = 10,
    *,
    worst: bool = False,
) -> DataFrame:
    """Return the top or bottom ``limit`` sold products by revenue, with units and distinct buyers.

    Null revenue sorts highest. An id listed under two names or categories is treated as two
    products. Buyers are counted after the limit is applied, for the selected products only.
    """
    sales = (
        join_lines_to_orders(order_items, orders)
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity * matches) AS units"),
            total(matched_revenue()).alias("revenue"),
            F.expr(
                "sum(if(isnull(quantity) OR isnull(unit_price), 0, matches)) AS priced_lines"
            ),
        )
    )
    product_counts = count_occurrences(products.select(*_PRODUCT_COLUMNS), "copies")
    sort_direction = F.asc_nulls_last if worst else F.desc_nulls_first
    sort_keys = [
        sort_direction("total_revenue"),
        *map(F.asc_nulls_last, _PRODUCT_COLUMNS),
    ]
    ranked_products = (
        skew_join(product_counts, sales, "product_id", left_keys=products)
        .select(
            *_PRODUCT_COLUMNS,
            F.expr("units * copies AS total_quantity"),
            round_to_cents(F.expr("revenue * copies")).alias("total_revenue"),
            rounded_ratio("revenue", "priced_lines").alias("avg_revenue"),
        )
        .orderBy(*sort_keys)
        .limit(limit)
    )

    ranked_arrow = ranked_products.toArrow()
    selected_lines = order_items.filter(
        F.col("product_id").isin(ranked_arrow["product_id"].to_pylist())
    )
    order_products = materialize(
        selected_lines.select("order_id", "product_id").distinct()
    )
    # The order lines join already sampled these same ids, so the session has their hot keys cached.
    order_ids = orders.select("order_id").dropna(subset="order_id")
    order_customers = orders.select("order_id", "customer_id")
    buyer_counts = (
        skew_join(order_customers, order_products, "order_id", left_keys=order_ids)
        .groupBy("product_id")
        .agg(F.expr("count(DISTINCT customer_id) AS unique_customers"))
    )
    return (
        orders.sparkSession.createDataFrame(ranked_arrow, ranked_products.schema)
        .join(buyer_counts, "product_id")
        .select(
            *_PRODUCT_COLUMNS,
            "unique_customers",
            "total_quantity",
            "total_revenue",
            "avg_revenue",
        )
        .orderBy(*sort_keys)
        .limit(limit)
    )


def assign_abc_classes(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share.

    Class A covers the top products that reach ``a_percent`` of total positive revenue, class B
    those that bring it to ``b_percent``, and class C the rest, including products with no revenue.
    Ties get the higher class. ``listed`` is false for sold ids missing from the catalogue.
    """
    sales = join_lines_to_orders(order_items, orders).select(
        "product_id", matched_revenue().alias("revenue"), F.expr("false AS listed")
    )
    revenue = (
        sales.unionByName(
            products.selectExpr("product_id", "0 AS revenue", "true AS listed")
        )
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(sum_or_zero("revenue").alias("revenue"), F.expr("any(listed) AS listed"))
        .withColumn("earned", F.expr("greatest(revenue, 0)"))
    )
    ranked_asc = rank_all(revenue, "earned", summing="earned", spread=["product_id"])
    total_revenue = F.lit(ranked_asc.grand_total)
    scaled_revenue_above = 100 * (total_revenue - F.col("running_total"))
    abc_class = F.when(scaled_revenue_above < a_percent * total_revenue, "A").when(
        scaled_revenue_above < b_percent * total_revenue, "B"
    )
    return ranked_asc.rows.select(
        "product_id",
        "revenue",
        safe_divide("earned", total_revenue).alias("revenue_share"),
        abc_class.otherwise("C").alias("abc_class"),
        "listed",
    )


def summarize_returns(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute gross, cancelled and returned units and revenue, and net revenue, per product.

    Each priced line of a known order counts once. An order id is cancelled or returned if any of
    its rows has that status, with cancellation taking precedence. In other orders, a negative
    quantity is a return.
    """
    status_flags = orders.groupBy("order_id").agg(
        F.expr(f"any(order_status <=> '{CANCELLED}') AS cancelled"),
        F.expr(f"any(order_status <=> '{RETURNED}') AS returned"),
    )
    sold_units = "greatest(bigint(quantity), 0)"
    returned_units = "greatest(-bigint(quantity), 0)"
    unit_exprs = {
        "gross": sold_units,
        "cancelled": f"if(cancelled, {sold_units}, 0)",
        "returned": f"if(cancelled, 0, if(returned, {sold_units}, {returned_units}))",
    }
    revenue_exprs = {
        kind: total(F.expr(f"unit_price * {units}"))
        for kind, units in unit_exprs.items()
    }
    return (
        skew_join(order_items.select(*LINE_COLUMNS).dropna(), status_flags, "order_id")
        .groupBy("product_id")
        .agg(
            *(
                F.expr(f"sum({units}) AS {kind}_units")
                for kind, units in unit_exprs.items()
            ),
            *(
                revenue.alias(f"{kind}_revenue")
                for kind, revenue in revenue_exprs.items()
            ),
        )
        .selectExpr(
            "*",
            "gross_revenue - cancelled_revenue - returned_revenue AS net_revenue",
            "try_divide(returned_units, gross_units - cancelled_units) AS return_rate",
        )
    )


def find_dormant_products(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    as_of: date,
    months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return catalogue products with no dated sale in the last ``months``, even if never sold."""
    order_dates = (
        orders.dropna(subset="order_date")
        .groupBy("order_id")
        .agg(F.expr("max(order_date) AS order_date"))
    )
    sales = (
        skew_join(order_items.select("order_id", "product_id"), order_dates, "order_id")
        .groupBy("product_id")
        .agg(
            F.expr("max(order_date) AS last_sold_date"),
            F.expr("count(DISTINCT order_id) AS order_count"),
        )
    )
    last_sold = F.col("last_sold_date")
    return (
        products.select("product_id")
        .dropna()
        .distinct()
        .join(sales, "product_id", "left")
        .filter(last_sold.isNull() | (last_sold < get_activity_cutoff(as_of, months)))
        .select(
            "product_id",
            last_sold,
            days_since(last_sold, as_of).alias("days_unsold"),
            F.expr("zeroifnull(order_count) AS order_count"),
        )
    )


def margins(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin per product from lines with non-null quantity, price and cost.

    A line counts once for each catalogue row of its product. Both sides are aggregated before the
    join to avoid a many-to-many fan-out for products with many prices and costs.
    """
    price_points = (
        order_items.dropna(subset=["product_id", "quantity", "unit_price"])
        .groupBy("product_id", "unit_price")
        .agg(F.expr("sum(quantity) AS quantity"), F.expr("count(*) AS weight"))
    )
    price_points = materialize(price_points)
    costs = products.select("product_id", "cost").dropna()
    sales_totals = price_points.groupBy("product_id").agg(
        F.expr("sum(quantity) AS quantity"), total(line_revenue()).alias("takings")
    )
    cost_totals = costs.groupBy("product_id").agg(
        F.expr("count(*) AS matches"), total("cost").alias("cost")
    )
    scale_factor = 10**MONEY.scale
    below_cost_counts = count_ascending_pairs(
        price_points.withColumn(
            "value", F.expr(f"bigint(unit_price * {scale_factor})")
        ),
        costs.selectExpr(
            "product_id", f"bigint(cost * {scale_factor}) AS value", "1L AS weight"
        ),
        "product_id",
    )
    margin = F.expr("revenue - total_cost")
    return (
        sales_totals.join(cost_totals, "product_id")
        .join(below_cost_counts, "product_id")
        .withColumn("revenue", F.expr("takings * matches").cast(TOTAL_TYPE))
        .withColumn("total_cost", F.expr("cost * quantity").cast(TOTAL_TYPE))
        .select(
            "product_id",
            F.expr("quantity * matches AS units"),
            "revenue",
            "total_cost",
            margin.alias("margin"),
            percentage(margin, "revenue", CENTS_TYPE).alias("margin_pct"),
            F.col("pairs").alias("below_cost_lines"),
        )
    )


def get_monthly_top_products(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top products by revenue per category and month, with their revenue share.

    Spark keeps only the first ``limit`` rows of each partition before the window's shuffle. Totals
    are aggregated separately, so a large category never has to fit into one task.
    """
    priced_lines = order_items.dropna(subset=["quantity", "unit_price"])
    monthly_revenue = (
        join_lines_to_orders(
            priced_lines, orders.dropna(subset="order_date"), order_month()
        )
        .groupBy("product_id", "month")
        .agg(total(matched_revenue()).alias("revenue"))
    )
    categories = count_occurrences(products.select("product_id", "category"), "copies")
    revenue = skew_join(
        categories, monthly_revenue, "product_id", left_keys=products
    ).selectExpr(
        "month",
        "category",
        "product_id",
        "revenue * copies AS revenue",
        # Use a struct as a null-safe join key, since the category may be null.
        "struct(month, category) AS market",
    )
    totals = revenue.groupBy("market").agg(F.expr("sum(revenue) AS market_revenue"))
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        revenue.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .join(totals, "market")
        .select(
            "month",
            "category",
            F.expr("bigint(place) AS place"),
            "product_id",
            "revenue",
            safe_divide("revenue", "market_revenue").alias("category_share"),
        )
    )


def summarize_ratings(reviews: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return review counts and mean rating per product.

    A review counts once for each distinct product in its order.
    """
    review_stats = reviews.groupBy("order_id").agg(
        F.expr("count(*) AS reviews"),
        F.expr(f"count({finite_or_null('rating')}) AS rated"),
        F.expr(f"sum({finite_or_null('rating')}) AS points"),
        F.expr("count_if(review_text <> '') AS texts"),
    )
    return (
        skew_join(
            order_items.select("order_id", "product_id").dropna(),
            review_stats,
            "order_id",
        )
        .dropDuplicates(["order_id", "product_id"])
        .groupBy("product_id")
        .agg(
            F.expr("sum(reviews) AS review_count"),
            F.expr("sum(rated) AS rated_count"),
            F.expr("try_divide(sum(points), sum(rated)) AS avg_rating"),
            F.expr("sum(texts) AS text_count"),
        )
    )


def summarize_repurchases(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the repurchase rate and average days to repurchase per product.

    Only a purchase on a later day counts as a repurchase.
    """
    buyer_count = F.count("*")
    repeat_buyer_count = F.count("wait")
    return (
        compute_first_date_gap(
            get_purchases(order_items, orders),
            ["product_id", "customer_id"],
            "order_date",
        )
        .groupBy("product_id")
        .agg(
            buyer_count.alias("buyer_count"),
            repeat_buyer_count.alias("repeat_buyer_count"),
            percentage(repeat_buyer_count, buyer_count).alias("repurchase_pct"),
            rounded_ratio(F.sum("wait"), repeat_buyer_count, RATE_TYPE).alias(
                "avg_days_to_repurchase"
            ),
        )
    )
