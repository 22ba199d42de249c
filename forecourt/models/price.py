"""Sale price prediction: list price multiplied by fitted vehicle, dealership, customer and month effects.

The effects are ridge regression coefficients for the log ratio of paid price to list price, estimated by
backfitting: each feature is fitted in turn to the residuals of the others. Each category has its own
effect, stored in lookup tables that are joined to the sales, so feature cardinality is not limited.
"""

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, month, rint, zeroifnull

from forecourt.functions.dates import utc_date
from forecourt.operators.joins import enrich
from forecourt.session import run_concurrently
from forecourt.storage import OwnedFolder, join_path, materialize

_FEATURES = ["tipo", "id_concessionarias", "month", "id_veiculos", "id_clientes"]
_BACKFIT_ITERATIONS = 2
# Ridge penalty: shrinks each effect towards zero as if it had this many extra sales at the baseline price.
_PRIOR_SALES = 5.0
# A sale this many median absolute deviations from the median log ratio gets half weight; larger outliers get less.
_OUTLIER_THRESHOLD_SPREADS = 8.0
_MIN_SPREAD = 0.01
# Ten-digit amounts need under 50,000 bins of this width. Unlike a quantile sketch, bin counts ignore row order.
_BIN_WIDTH = 0.001


@dataclass(frozen=True)
class PriceModel:
    """A fitted model: the intercept ``usual`` (median log ratio of paid to list price) and per-feature effects."""

    usual: float
    effects: Mapping[str, DataFrame]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet tables in a new directory."""
        tables = {
            "usual": spark.range(0, 1, 1, 1).select(lit(self.usual).alias("usual")),
            **self.effects,
        }
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, join_path(path, name))
                for name, df in tables.items()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        intercept_df, *effects = (
            spark.read.parquet(join_path(path, name)) for name in ["usual", *_FEATURES]
        )
        return cls(intercept_df.first()[0], dict(zip(_FEATURES, effects, strict=True)))


def train(sales: DataFrame) -> PriceModel:
    """Fit on all :func:`~forecourt.plans.marts.priced_sales`. With empty input, the model predicts the list price."""
    log_ratio = log(col("valor_pago").cast("double") / col("valor").cast("double"))
    histogram = sorted(
        sales.groupBy(rint(log_ratio / _BIN_WIDTH) * _BIN_WIDTH).count().collect()
    ) or [(0.0, 1)]
    median = _histogram_median(histogram)
    spread = max(
        _histogram_median(
            sorted((abs(value - median), count) for value, count in histogram)
        ),
        _MIN_SPREAD,
    )
    weight = 1 / (
        1 + F.pow((log_ratio - median) / (spread * _OUTLIER_THRESHOLD_SPREADS), 6)
    )

    grouped = _with_month(sales).groupBy(*_FEATURES)
    effects = {}
    with OwnedFolder.fresh(sales.sparkSession, "training") as scratch:
        sums = F.sum(weight).alias("weight"), F.sum(
            weight * (log_ratio - median)
        ).alias("excess")
        training_df = scratch.materialize(grouped.agg(*sums))
        for materialize_fn in [scratch.materialize] * (_BACKFIT_ITERATIONS - 1) + [
            materialize
        ]:
            for feature in _FEATURES:
                effects.pop(feature, None)
                residual_sum = F.sum(col("excess") - col("weight") * col("effect"))
                effect = (residual_sum / (F.sum("weight") + _PRIOR_SALES)).alias(
                    f"{feature}_effect"
                )
                effects[feature] = materialize_fn(
                    _with_effect(training_df.dropna(subset=feature), effects)
                    .groupBy(feature)
                    .agg(effect)
                )
    return PriceModel(median, effects)


def predict(model: PriceModel, sales: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to priced sales. The amount paid is not used."""
    price = col("valor") * exp(col("effect") + model.usual)
    return _with_effect(_with_month(sales), model.effects).select(
        *sales.columns, price.alias("predicted_price")
    )


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", month(utc_date("data_venda")))


def _with_effect(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``effect``, the sum of the given feature effects. Null or unseen categories contribute zero."""
    total_effect = sum(
        (zeroifnull(f"{feature}_effect") for feature in effects), lit(0.0)
    )
    return enrich(df, list(effects.values())).withColumn("effect", total_effect)


def _histogram_median(histogram: list[tuple[float, int]]) -> float:
    cum_counts = list(accumulate(count for _, count in histogram))
    return histogram[bisect_left(cum_counts, cum_counts[-1] / 2)][0]
