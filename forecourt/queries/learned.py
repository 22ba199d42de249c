"""Queries that train models on historical sales and apply them to later sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.dates import utc_midnight
from forecourt.lake import Lake
from forecourt.models import anomalies, forecast, price, repeat_purchase, segments
from forecourt.network import DELIVERY_DATE, SALES_SCHEMA
from forecourt.operators.conform import conform_types
from forecourt.plans.layers import publish
from forecourt.plans.marts import priced_sales
from forecourt.queries.sandbox import RUN_DATE
from forecourt.sources.dataset import load
from forecourt.storage import job_scratch

# Train/test split: train on sales before this date and evaluate on sales on or after it.
CUTOFF = date(2025, 1, 1)


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sale price model, then reload it to predict prices for the holdout sales."""
    sales = priced_sales(
        load(spark, data_dir, "vendas"), load(spark, data_dir, "veiculos")
    )
    is_train = col("data_venda") < utc_midnight(CUTOFF)
    model_path = Lake.sandbox(spark).folder("models", "price")
    with job_scratch(spark):
        price.train(sales.filter(is_train)).save(spark, model_path)
    predictions = price.predict(
        price.PriceModel.load(spark, model_path), sales.filter(~is_train)
    )
    list_price = col("valor").alias("list_price")
    return predictions.select(
        "id_vendas", "data_venda", "valor_pago", list_price, "predicted_price"
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-month repeat purchase model, then publish each customer's propensity score."""
    lake = Lake.sandbox(spark)
    sales = load(spark, data_dir, "vendas")
    model = repeat_purchase.train(sales, CUTOFF)
    model.save(lake.folder("models", "repeat_purchase"))
    return publish(
        lake, repeat_purchase.score(model, sales, CUTOFF), "propensao_recompra"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five recency, frequency and monetary (RFM) segments and publish the centroids."""
    lake = Lake.sandbox(spark)
    rfm = segments.compute_rfm(load(spark, data_dir, "vendas"), RUN_DATE)
    rfm = lake.write(rfm, "silver.clientes_rfv")
    assignments = publish(lake, segments.assign_segments(rfm), "segmentos_clientes")
    publish(lake, segments.compute_segment_centres(assignments), "segmentos_centros")
    return assignments


def dealership_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly sales per dealership for the first half of 2025."""
    monthly_sales = publish(
        Lake.sandbox(spark),
        forecast.count_monthly_sales(load(spark, data_dir, "vendas")),
        "vendas_mensais",
    )
    return forecast.forecast(monthly_sales, CUTOFF)


def sales_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines on the sales snapshot and publish anomaly alerts for subsequent extracts."""
    lake = Lake.sandbox(spark)
    anomalies.fit_baselines(
        lake, load(spark, data_dir, "vendas"), load(spark, data_dir, "veiculos")
    )
    extracts = lake.write(
        conform_types(load(spark, data_dir, "vendas_lotes"), SALES_SCHEMA),
        "silver.vendas_lotes",
    )
    # The first few days establish the baseline used to score later extracts.
    is_warmup = col(DELIVERY_DATE) <= RUN_DATE + timedelta(days=5)
    publish(
        lake,
        anomalies.detect_anomalies(lake, extracts.filter(is_warmup)),
        "alertas_vendas",
    )
    return lake.write(
        anomalies.detect_anomalies(lake, extracts.filter(~is_warmup)),
        "gold.alertas_vendas",
        mode="append",
    )
