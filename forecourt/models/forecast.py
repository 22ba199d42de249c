"""Top-down forecasting of monthly sales per dealership.

A single dealership's series is too noisy to estimate trend or seasonality. Both are fitted on the whole
network, and the network forecast is allocated by each dealership's recent share of sales.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from forecourt.functions.dates import shift_month, utc_month

_MONTHS_PER_YEAR = 12
# Weights decay exponentially with a one-year half-life, floored so that they never reach zero.
_MONTHLY_DECAY = 0.5 ** (1 / _MONTHS_PER_YEAR)
_LEAST_WEIGHT = 1e-100
# A month that deviates by this factor from its calendar month's median gets half weight; larger outliers get less.
_OUTLIER_FACTOR = 1.5


class Projection(NamedTuple):
    """The network's monthly sales forecast and the weight of each historical month."""

    sales: list[float]
    weights: dict[int, float]


def count_monthly_sales(sales: DataFrame) -> DataFrame:
    """Count ``sales`` per dealership and ``sale_month``, excluding rows with a null dealership or sale date."""
    valid_sales = sales.dropna(subset=["id_concessionarias", "data_venda"])
    grouped = valid_sales.groupBy(
        "id_concessionarias", utc_month("data_venda").alias("sale_month")
    )
    return grouped.agg(count("*").alias("sales"))


def project_sales(history: Mapping[int, float], start: int, horizon: int) -> Projection:
    """Forecast ``horizon`` months from month index ``start``, using a linear trend and multiplicative seasonality.

    Each month is weighted by recency and by agreement with the same calendar month in other years, so
    annual peaks are captured while duplicate loads and misdated rows have little effect. The slope is
    estimated from year-on-year differences, which cancel seasonality. The trend does not advance between
    the end of the history and ``start``. Less than a year of history gives a flat forecast at its median.
    """
    if not history:
        return Projection([0.0] * horizon, {})
    last_month = max(history)
    recency_weights = {
        month: max(_MONTHLY_DECAY ** (last_month - month), _LEAST_WEIGHT)
        for month in history
    }
    yoy_months = [month for month in history if month - _MONTHS_PER_YEAR in history]
    slope = (
        _weighted_median(
            (history[month] - history[month - _MONTHS_PER_YEAR], recency_weights[month])
            for month in yoy_months
        )
        / _MONTHS_PER_YEAR
    )
    level = _weighted_median(
        (sales + slope * (last_month - month), recency_weights[month])
        for month, sales in history.items()
    )

    def compute_trend(month: int) -> float:
        return max(level + slope * (month - last_month), 1.0)

    by_calendar_month = defaultdict(dict)
    weights = {}
    seasonal_indices = {}
    for month, sales in history.items():
        by_calendar_month[month % _MONTHS_PER_YEAR][month] = sales / compute_trend(
            month
        )
    for calendar_month, ratios in by_calendar_month.items():
        # Add the trend itself (ratio 1.0) as a tiebreaker for when two years disagree.
        weighted_ratios = [
            (ratio, recency_weights[month]) for month, ratio in ratios.items()
        ]
        median_ratio = _weighted_median(
            [*weighted_ratios, (1.0, max(weight for _, weight in weighted_ratios))]
        )
        for month, ratio in ratios.items():
            weights[month] = recency_weights[month] / (
                1 + math.log(ratio / median_ratio, _OUTLIER_FACTOR) ** 4
            )
        if len(history) >= _MONTHS_PER_YEAR or yoy_months:
            seasonal_indices[calendar_month] = fmean(
                ratios.values(), [weights[month] for month in ratios]
            )

    # Once year-on-year data exists, a calendar month with no sales history is treated as a seasonal closure.
    factors = [
        seasonal_indices.get(
            (start + step) % _MONTHS_PER_YEAR, 0.0 if yoy_months else 1.0
        )
        for step in range(horizon)
    ]
    return Projection(
        [
            compute_trend(last_month + 1 + step) * factor
            for step, factor in enumerate(factors)
        ],
        weights,
    )


def _weighted_median(pairs: Iterable[tuple[float, float]]) -> float:
    """Return the weighted median of ``(value, weight)`` pairs, or 0 for empty input."""
    sorted_pairs = sorted(pairs)
    cum_weights = list(accumulate(weight for _, weight in sorted_pairs))
    return next(
        (
            value
            for (value, _), cum_weight in zip(sorted_pairs, cum_weights, strict=True)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        0.0,
    )


def forecast(monthly_sales: DataFrame, start: date, horizon: int = 6) -> DataFrame:
    """Compute ``forecast_sales`` for each dealership with sales before the month ``start``, using only those sales.

    ``monthly_sales`` is the output of :func:`count_monthly_sales` and is scanned twice. For comparison,
    each row also includes the month's ``actual_sales`` and ``last_year_sales``.
    """
    start = shift_month(start, 0)
    month = col("sale_month")
    month_index = (
        (year(month) - start.year) * _MONTHS_PER_YEAR + F.month(month) - start.month
    )
    monthly_sales = monthly_sales.withColumn("number", month_index)

    # Safe to collect: one row per month, regardless of sales volume.
    history = dict(
        sorted(
            monthly_sales.filter("number < 0")
            .groupBy("number")
            .agg(F.sum("sales"))
            .collect()
        )
    )
    network_forecast, weights = project_sales(history, 0, horizon)

    columns = {
        "number": pa.array(weights, pa.int32()),
        "weight": pa.array(weights.values(), pa.float64()),
    }
    monthly_sales = monthly_sales.join(
        broadcast(monthly_sales.sparkSession.createDataFrame(pa.table(columns))),
        "number",
        "left",
    )
    weighted_total = sum(
        history[past_month] * weight for past_month, weight in weights.items()
    )
    share = coalesce(
        try_divide(F.sum(col("sales") * col("weight")), lit(weighted_total)), lit(0.0)
    )

    def sum_month_sales(offset: int) -> Column:
        return F.sum(
            when(month == shift_month(start, offset), col("sales")).otherwise(0)
        )

    forecast_structs = [
        struct(
            lit(shift_month(start, step)).alias("sale_month"),
            sum_month_sales(step).alias("actual_sales"),
            sum_month_sales(step - _MONTHS_PER_YEAR).alias("last_year_sales"),
            (share * network_sales).alias("forecast_sales"),
        )
        for step, network_sales in enumerate(network_forecast)
    ]
    dealerships = monthly_sales.groupBy("id_concessionarias").agg(
        F.min(month).alias("opened"), array(*forecast_structs).alias("months")
    )
    return dealerships.filter(col("opened") < start).select(
        "id_concessionarias", inline("months")
    )
