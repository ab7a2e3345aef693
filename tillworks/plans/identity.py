"""Identity resolution: group customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.components import connected_components
from tillworks.operators.skew import skew_join


def group_linked_accounts(customers: DataFrame) -> DataFrame:
    """Return each customer id with its group's id (the smallest member id) and size.

    Accounts are linked by a case-insensitive match on email, or on name and birth date. Groups are
    connected components, so links are transitive.
    """
    accounts = customers.dropna(subset="customer_id")
    components = connected_components(_build_account_edges(accounts)).toDF(
        "customer_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.expr("min(customer_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(skew_join(components, groups, "component"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _build_account_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts that share a match key to their smallest id, avoiding pairwise edges."""
    match_keys = accounts.selectExpr(
        "customer_id",
        """explode(array(
            'email ' || lower(nullif(email, '')),
            'born ' || string(dob) || ' ' || lower(nullif(name, '')))) AS trait""",
    ).dropna()
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.expr("min(customer_id) AS anchor"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    return skew_join(match_keys, shared_keys, "trait").selectExpr(
        "customer_id AS a", "anchor AS b"
    )
