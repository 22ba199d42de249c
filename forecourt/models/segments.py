"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from forecourt.functions.dates import utc_date, utc_midnight
from forecourt.plans.marts import total
from forecourt.session import run_concurrently
from forecourt.storage import OwnedFolder

RFM_COLUMNS = ("recency_days", "frequency", "spend")

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 4


def compute_rfm(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and spend from their paid sales before ``as_of``."""
    paid_sales = sales.filter("id_clientes IS NOT NULL AND valor_pago > 0").filter(
        col("data_venda") < utc_midnight(as_of)
    )
    return paid_sales.groupBy("id_clientes").agg(
        datediff(lit(as_of), utc_date(F.max("data_venda"))).alias("recency_days"),
        count("*").alias("frequency"),
        total("valor_pago").alias("spend"),
    )


def assign_segments(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` to the output of :func:`compute_rfm`, which is scanned several times.

    Each feature is log1p-transformed and standardized, so that neither a fleet buyer nor the currency
    unit dominates the distances. Centroids are fitted on all distinct points, weighted by customer
    count; each customer is then assigned to the nearest centroid.
    """
    log_features = [log1p(name) for name in RFM_COLUMNS]
    moments = customers.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", lit(0))
    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, moments, strict=True)
    ]

    kmeans = KMeans(
        k=num_segments, weightCol="count", tol=0.0, maxIter=40, predictionCol="segment"
    )
    with OwnedFolder.fresh(customers.sparkSession, "segments") as scratch:
        points = scratch.materialize(_build_weighted_points(customers, scaled))
        fit_tasks = [
            partial(kmeans.copy().setSeed(seed).fit, points)
            for seed in range(_KMEANS_RESTARTS)
        ]
        best_model = min(
            run_concurrently(customers.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(
        customers.withColumn("features", array_to_vector(array(*scaled)))
    ).drop("features")


def _build_weighted_points(customers: DataFrame, features: list[Column]) -> DataFrame:
    point_counts = customers.groupBy(array(*features).alias("point")).count()
    return point_counts.select(array_to_vector(col("point")).alias("features"), "count")


def compute_segment_centres(assignments: DataFrame) -> DataFrame:
    """Compute each segment's customer count and its centroid in the original RFM units."""
    centroid = (expm1(avg(log1p(name))).alias(name) for name in RFM_COLUMNS)
    return assignments.groupBy("segment").agg(count("*").alias("customers"), *centroid)
