"""Queries for type casting, deduplication, data quality rules and audits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt.lake import Lake
from forecourt.network import (
    DAILY_TABLES,
    SALES_SCHEMA,
    TABLES,
    UPDATED_AT,
    current_rows,
)
from forecourt.operators.conform import conform_types
from forecourt.operators.dedup import deduplicate_with_counts
from forecourt.operators.profile import profile_columns
from forecourt.operators.quality import FAILED_RULES
from forecourt.operators.reshape import union_by_name
from forecourt.plans import audits, sales
from forecourt.plans.bronze import write_bronze
from forecourt.plans.layers import run_silver
from forecourt.queries.sandbox import RUN_DATE
from forecourt.sources.dataset import load, load_all


def _run_report_per_table(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = load_all(spark, data_dir, *DAILY_TABLES)
    return union_by_name(
        [
            report_fn(df).select(lit(table).alias("table_name"), "*")
            for table, df in tables.items()
        ]
    )


def conform_sales_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw sales extracts to the sales schema, listing the columns that failed to cast in each row."""
    return conform_types(load(spark, data_dir, "vendas_lotes"), SALES_SCHEMA)


def dedup_exact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate sales caused by repeated loads, with each row's occurrence count in ``copies``."""
    return deduplicate_with_counts(load(spark, data_dir, "vendas"))


def dedup_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale, with its row count before deduplication."""
    return current_rows(load(spark, data_dir, "vendas"), row_count=count("*"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row across all seven tables."""
    return audits.orphan_keys(load_all(spark, data_dir, *TABLES))


def sales_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sales to silver or quarantine using the quality rules, and return all rows with validation results."""
    rules = sales.build_sales_rules(
        load(spark, data_dir, "clientes"), load(spark, data_dir, "vendedores")
    )
    valid, rejected = sales.split_by_quality(
        Lake.sandbox(spark), load(spark, data_dir, "vendas"), "vendas", rules
    )
    all_sales = valid.withColumn(FAILED_RULES, lit("")).unionByName(rejected)
    return all_sales.select(
        *SALES_SCHEMA.names, (col(FAILED_RULES) == "").alias("is_valid"), FAILED_RULES
    )


def cleansed_batches_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate and validate the sales extracts, then publish daily metrics per dealership."""
    extracts = load(spark, data_dir, "vendas_lotes")
    dealerships = load(spark, data_dir, "concessionarias")
    return sales.cleanse_extracts(Lake.sandbox(spark), extracts, dealerships)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check customers, sellers and sales against five quality rules each, and write the report."""
    report_fn = partial(
        audits.quality_report, dealerships=load(spark, data_dir, "concessionarias")
    )
    return Lake.sandbox(spark).write(
        _run_report_per_table(spark, data_dir, report_fn), "control.source_quality"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, skew and string length for every customer, seller and sales column."""
    return _run_report_per_table(spark, data_dir, profile_columns)


def daily_batch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume changes, resent rows, late-arriving rows and unparseable amounts per daily sales extract."""
    return audits.monitor_deliveries(load(spark, data_dir, "vendas_lotes"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze sales into silver, then reconcile monthly row counts and amounts between the layers."""
    lake = Lake.sandbox(spark)
    write_bronze(lake, load(spark, data_dir, "vendas"), "vendas", run_date=RUN_DATE)
    run_silver(
        lake,
        "vendas",
        {"action": "deduplicate", "keys": ["id_vendas"], "order_by": [UPDATED_AT]},
    )
    return audits.reconcile_sales(lake, "bronze.vendas", "silver.vendas")
