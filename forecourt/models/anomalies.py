"""Anomaly detection for sales and deliveries that pass fixed rules but deviate from historical baselines.

Baselines use medians and quantiles, so they are robust to the outliers being detected. A score is the
absolute deviation from the expected value, in units of the baseline spread (in days for entry delays).
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from forecourt.lake import Lake
from forecourt.network import CREATED_AT, DELIVERY_DATE
from forecourt.operators.conform import FAILED_COLUMNS
from forecourt.operators.joins import enrich
from forecourt.plans.keyed import replace_rows
from forecourt.plans.marts import get_list_prices, priced_sales
from forecourt.session import run_concurrently

ALERT_THRESHOLD = 6.0
PRICE_BASELINES_TABLE = "gold.padroes_vendas"
DELAY_BASELINES_TABLE = "gold.padroes_atrasos"
DELIVERIES_TABLE = "control.delivery_measures"

# Shrinkage strength: at this many sales, a vehicle's own statistics and the network prior have equal weight.
_PRIOR_SALES = 30
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_PRICE_SPREAD = 0.005
_SECONDS_PER_DAY = 86_400
_PERCENTILE_ACCURACY = 10_000
_MIN_PRIOR_DELIVERIES = 3


def _log_ratio() -> Column:
    return log(col("valor_pago").cast("double") / col("valor").cast("double"))


def _entry_delay_days() -> Column:
    return (unix_seconds(CREATED_AT) - unix_seconds("data_venda")) / _SECONDS_PER_DAY


def _centre_and_spread(value: Column) -> tuple[Column, Column]:
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
    return quartiles[1], (quartiles[2] - quartiles[0]) / _NORMAL_IQR


def fit_baselines(lake: Lake, sales: DataFrame, vehicles: DataFrame) -> None:
    """Write each listed vehicle's baseline price and spread, and the expected range of days from sale to entry."""
    delay_bounds = percentile_approx(
        _entry_delay_days(), [0.01, 0.999], _PERCENTILE_ACCURACY
    )
    baselines = {
        PRICE_BASELINES_TABLE: _compute_price_baselines(sales, vehicles),
        DELAY_BASELINES_TABLE: sales.agg(
            delay_bounds[0].alias("shortest_delay"),
            delay_bounds[1].alias("longest_delay"),
        ),
    }
    run_concurrently(
        lake.spark, [partial(lake.write, df, table) for table, df in baselines.items()]
    )


def _compute_price_baselines(sales: DataFrame, vehicles: DataFrame) -> DataFrame:
    priced = priced_sales(sales, vehicles)
    median, spread = _centre_and_spread(_log_ratio())
    network_median, network_spread = priced.agg(median, spread).first()
    vehicle_stats = priced.groupBy("id_veiculos").agg(
        count("*").alias("sales"), median.alias("centre"), spread.alias("spread")
    )

    def shrink_to_prior(column: str, network_value: float | None) -> Column:
        prior = lit(network_value).cast("double") * _PRIOR_SALES
        return (col(column) * col("sales") + prior) / (col("sales") + _PRIOR_SALES)

    prices_with_stats = (
        get_list_prices(vehicles)
        .join(vehicle_stats, "id_veiculos", "left")
        .fillna(0, ["sales", "centre", "spread"])
    )
    return prices_with_stats.select(
        "id_veiculos",
        (col("valor") * exp(shrink_to_prior("centre", network_median))).alias(
            "usual_price"
        ),
        greatest(
            shrink_to_prior("spread", network_spread), lit(_MIN_PRICE_SPREAD)
        ).alias("price_spread"),
    )


def detect_anomalies(
    lake: Lake, deliveries: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per alert for complete deliveries of type-conformed sales. Run :func:`fit_baselines` first.

    Sale-level alerts are ``unusual_price`` and ``unusual_entry_delay``. Delivery-level alerts have a null
    ``id_vendas`` and are ``unusual_volume``, ``format_drift`` (rate of unparseable rows) and ``price_drift``
    (rate of price outliers). Delivery metrics are stored and compared with those of earlier dates;
    the input dates are included in the baseline only if fewer than three earlier dates exist.
    """
    price_score = F.abs(log(col("valor_pago") / col("usual_price"))) / col(
        "price_spread"
    )
    delay_bounds = {
        name: lit(days).cast("double")
        for name, days in lake.read(DELAY_BASELINES_TABLE).first().asDict().items()
    }
    scored = enrich(deliveries, [lake.read(PRICE_BASELINES_TABLE)]).withColumns(
        {"price_score": price_score, **delay_bounds}
    )
    sale_alerts = _detect_sale_anomalies(scored, threshold)
    delivery_alerts = _detect_delivery_anomalies(lake, scored, threshold)
    alerts = sale_alerts.unionByName(delivery_alerts, allowMissingColumns=True)
    return alerts.select(
        DELIVERY_DATE,
        "alert_level",
        "alert_type",
        "id_vendas",
        "observed",
        "expected",
        "score",
    )


def _build_alert_struct(
    alert_type: str, observed: Column, **extra_fields: Column
) -> Column:
    fields = (
        value.cast("double").alias(name)
        for name, value in {"observed": observed, **extra_fields}.items()
    )
    return struct(lit(alert_type).alias("alert_type"), *fields)


def _detect_sale_anomalies(scored: DataFrame, threshold: float) -> DataFrame:
    delay = _entry_delay_days()
    lower_bound = col("shortest_delay")
    upper_bound = col("longest_delay")
    # Delays are far from normally distributed, so score them by days outside the baseline range.
    nearest_bound = when(delay < lower_bound, lower_bound).when(
        delay > upper_bound, upper_bound
    )
    alert_structs = array(
        _build_alert_struct(
            "unusual_price",
            col("valor_pago"),
            expected=col("usual_price"),
            score=col("price_score"),
        ),
        _build_alert_struct(
            "unusual_entry_delay",
            delay,
            expected=nearest_bound,
            score=F.abs(delay - nearest_bound),
        ),
    )
    candidates = scored.select(
        DELIVERY_DATE,
        lit("sale").alias("alert_level"),
        "id_vendas",
        inline(alert_structs),
    )
    return candidates.filter(col("score") >= threshold).distinct()


def _detect_delivery_anomalies(
    lake: Lake, scored: DataFrame, threshold: float
) -> DataFrame:
    row_count = count("*")

    def build_rate_metric(alert_type: str, condition: Column) -> Column:
        return _build_alert_struct(
            alert_type, count_if(condition) / row_count, unit=1 / row_count
        )

    metric_structs = array(
        _build_alert_struct("unusual_volume", row_count, unit=lit(1)),
        build_rate_metric("format_drift", col(FAILED_COLUMNS) != ""),
        build_rate_metric("price_drift", col("price_score") >= threshold),
    )
    metrics = (
        scored.groupBy(DELIVERY_DATE)
        .agg(metric_structs.alias("findings"))
        .select(DELIVERY_DATE, inline("findings"))
    )
    delivery_dates = sorted(
        row[0] for row in scored.select(DELIVERY_DATE).dropna().distinct().collect()
    ) or [None]
    stored_metrics = replace_rows(
        lake, metrics, DELIVERIES_TABLE, [DELIVERY_DATE, "alert_type"]
    )
    metrics = stored_metrics.filter(col(DELIVERY_DATE).isin(delivery_dates))
    baseline = stored_metrics.filter(col(DELIVERY_DATE) < lit(delivery_dates[0]))
    if baseline.select(DELIVERY_DATE).distinct().count() < _MIN_PRIOR_DELIVERIES:
        baseline = baseline.union(metrics)

    median, spread = _centre_and_spread(col("observed"))
    baseline_stats = baseline.groupBy("alert_type").agg(
        median.alias("expected"), spread.alias("spread")
    )
    # Floor the spread at Poisson noise (square root of the count); ``unit`` is one row's contribution to the metric.
    poisson_stddev = sqrt(greatest("expected", "unit") * col("unit"))
    score = F.abs(col("observed") - col("expected")) / greatest(
        "spread", poisson_stddev
    )
    candidates = metrics.join(baseline_stats, "alert_type").withColumns(
        {"score": score, "alert_level": lit("delivery")}
    )
    return candidates.filter(col("score") >= threshold)
