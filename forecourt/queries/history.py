"""Change-tracking queries: upserts, merges, incremental refreshes, SCD Type 2, as-of joins and purchase sequences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.lake import Lake
from forecourt.network import DELIVERY_DATE, SALES_SCHEMA, UPDATED_AT
from forecourt.operators.conform import conform_types
from forecourt.operators.history import build_scd2_history
from forecourt.plans import current_sales, customers, sales
from forecourt.sources.dataset import load

_SECOND_REFRESH_FROM = date(2025, 7, 10)


def silver_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer snapshot, upsert each daily extract in order, then replay the last extract."""
    lake = Lake.sandbox(spark)
    extracts = load(spark, data_dir, "clientes_lotes")
    batch_dates = sorted(
        row[0] for row in extracts.select(DELIVERY_DATE).distinct().collect()
    )
    current_customers = customers.apply_customer_extract(
        lake, load(spark, data_dir, "clientes"), "snapshot"
    )
    for batch_date in batch_dates + batch_dates[-1:]:
        extract = extracts.filter(col(DELIVERY_DATE) == batch_date).drop(DELIVERY_DATE)
        current_customers = customers.apply_customer_extract(
            lake, extract, batch_date.isoformat()
        )
    return current_customers


def silver_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw extracts into current sales and label each sale as inserted, updated or unchanged."""
    lake = Lake.sandbox(spark)
    current_sales.init_current_sales(lake, load(spark, data_dir, "vendas"))
    current_sales.merge_extracts(
        lake, load(spark, data_dir, "vendas_lotes"), "extracts"
    )
    return current_sales.with_merge_outcome(lake)


def gold_summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer metrics from the snapshot, then apply two incremental refreshes from the extracts."""
    lake = Lake.sandbox(spark)
    current_sales.init_current_sales(lake, load(spark, data_dir, "vendas"))
    current_sales.init_customer_metrics(lake)
    extracts = conform_types(load(spark, data_dir, "vendas_lotes"), SALES_SCHEMA)
    in_first_refresh = col(DELIVERY_DATE) < _SECOND_REFRESH_FROM
    current_sales.refresh_customer_metrics(lake, extracts.filter(in_first_refresh))
    return current_sales.refresh_customer_metrics(
        lake, extracts.filter(~in_first_refresh)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks address and dealership changes."""
    versions = load(spark, data_dir, "clientes").unionByName(
        load(spark, data_dir, "clientes_lotes").drop(DELIVERY_DATE)
    )
    history = build_scd2_history(
        versions, "id_clientes", UPDATED_AT, ["endereco", "id_concessionarias"]
    )
    return Lake.sandbox(spark).write(history, "silver.clientes_historico")


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the customer's address and home dealership as of the sale time."""
    return sales.with_customer_at_sale(
        load(spark, data_dir, "vendas"), load(spark, data_dir, "clientes")
    )


def customer_purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases in order, with days since the previous purchase and cumulative spend."""
    return sales.compute_purchase_sequence(load(spark, data_dir, "vendas"))
