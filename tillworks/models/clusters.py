"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.plans import rfm
from tillworks.sources.scratch import materialize

# Log-transform the long-tailed RFM measures so the largest buyers don't dominate the clusters.
_FEATURE_VECTOR = "array(log1p(recency), ln(frequency), log1p(greatest(monetary, 0)))"

# With few distinct points, a short initialisation can leave a cluster empty; retry with more steps.
_INIT_STEPS = (2, 8, 16, 32)


def cluster_customers(
    orders: DataFrame, as_of: date, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM measures and ``cluster``, numbered from 1 by ascending mean spend.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct feature vectors.
    """
    eligible_orders = orders.filter(F.col("order_date") <= as_of).dropna(
        subset="customer_id"
    )
    customers = materialize(
        rfm.compute_measures(eligible_orders, as_of).withColumn(
            "monetary", F.zeroifnull("monetary")
        )
    )
    if customers.isEmpty():
        return customers.selectExpr("*", "1L AS cluster")

    features = customers.withColumn("point", array_to_vector(F.expr(_FEATURE_VECTOR)))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled_features = scaler.fit(features).transform(features)
    for steps in _INIT_STEPS:
        k_means = KMeans(k=k, initSteps=steps, seed=seed + steps, tol=5e-3, maxIter=100)
        predictions = k_means.fit(scaled_features).transform(scaled_features)
        mean_spend = predictions.groupBy("prediction").agg(F.avg("monetary")).collect()
        cluster_count = len(mean_spend)
        if (
            cluster_count == k
            or cluster_count == features.select("point").distinct().count()
        ):
            break
    else:
        raise RuntimeError(
            f"k-means found only {cluster_count} of {k} segments; try another seed"
        )

    clusters_by_spend = [
        cluster for cluster, _ in sorted(mean_spend, key=lambda row: row[::-1])
    ]
    cluster = F.array_position(F.lit(clusters_by_spend), F.col("prediction"))
    return predictions.select(*customers.columns, cluster.alias("cluster"))
