"""Predict each customer's probability of a repeat purchase within six months.

Training features are computed as of one horizon before the cutoff, and labels come from purchases
during that horizon. Sales on or after the cutoff are excluded from training to prevent data leakage.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    when,
)

from forecourt.functions.dates import shift_month, utc_date, utc_midnight
from forecourt.storage import OwnedFolder

HORIZON_MONTHS = 6

_FEATURES = ["log_sales", "log_recent_sales", "log_recency", "log_tenure"]


def build_customer_features(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build features and a label for each customer with a purchase before ``cutoff``, the first day of a month.

    The label ``bought_again`` covers the horizon starting at ``cutoff``; all other columns use only earlier sales.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    sold_at = col("data_venda")
    recent_start, start, end = (
        utc_midnight(shift_month(cutoff, step * HORIZON_MONTHS)) for step in (-1, 0, 1)
    )
    past_sold_at = when(sold_at < start, sold_at)
    features = (
        sales.filter(isnotnull("id_clientes") & (sold_at < end))
        .groupBy("id_clientes")
        .agg(
            count(past_sold_at).alias("past_sales"),
            F.max(past_sold_at).alias("last_purchase"),
            bool_or(sold_at >= start).alias("bought_again"),
            log1p(count(past_sold_at)).alias("log_sales"),
            log1p(count_if(past_sold_at >= recent_start)).alias("log_recent_sales"),
            log1p(datediff(lit(cutoff), utc_date(F.max(past_sold_at)))).alias(
                "log_recency"
            ),
            log1p(datediff(lit(cutoff), utc_date(F.min(past_sold_at)))).alias(
                "log_tenure"
            ),
        )
    )
    return features.filter("past_sales > 0")


def train(sales: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on sales before ``cutoff``, or a constant model if either class is missing."""
    features = build_customer_features(sales, shift_month(cutoff, -HORIZON_MONTHS))
    with OwnedFolder.fresh(sales.sparkSession, "training") as scratch:
        training_df = scratch.materialize(
            features.select(
                *_FEATURES, col("bought_again").cast("double").alias("label")
            )
        )
        customer_count, positive_count = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, customer_count):
            smoothed_rate = (positive_count + 1) / (customer_count + 2)
            return PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {smoothed_rate:e}D AS score FROM __THIS__"
                    )
                ]
            )
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        # IRLS (Newton's method) converges in a few iterations, whereas a gradient method would take dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="score"
        )
        return PipelineModel(
            [assembler, regression.fit(assembler.transform(training_df))]
        )


def score(model: PipelineModel, sales: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's ``score`` from 0 to 1 as of ``cutoff``, along with the actual outcome."""
    scored = model.transform(build_customer_features(sales, cutoff))
    return scored.select(
        "id_clientes", "past_sales", "last_purchase", "bought_again", "score"
    )
