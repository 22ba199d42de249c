"""Queries covering the gold job actions and data marts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, month, year

from forecourt.functions.dates import utc_date, utc_midnight
from forecourt.lake import Lake
from forecourt.network import CUSTOMERS_SCHEMA, TABLES, UPDATED_AT
from forecourt.operators.joins import JOIN_TYPES, join_tables
from forecourt.operators.reshape import union_by_name
from forecourt.operators.skew import measure_skew
from forecourt.plans import daily, marts
from forecourt.plans.layers import publish, run_gold, run_silver
from forecourt.queries.sandbox import RUN_DATE, create_sandbox_lake
from forecourt.session import run_concurrently
from forecourt.sources.dataset import load, load_all, table_path
from forecourt.storage import job_scratch


def gold_customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily gold job: sales, spend, average ticket, first and last purchase, and sellers per customer."""
    lake = create_sandbox_lake(spark, data_dir, "bronze.vendas", "silver.vendedores")
    select_exprs = ["* EXCEPT (cliente)", "cliente AS nome_cliente"]
    lake.attach(
        "silver.clientes",
        table_path(data_dir, "clientes"),
        CUSTOMERS_SCHEMA,
        select_exprs,
    )
    return daily.publish_customer_summary(lake)


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by dealership and vehicle using a list of ``column:function`` measures."""
    action = {
        "action": "aggregate",
        "group_by": ["id_concessionarias", "id_veiculos"],
        "measures": "valor_pago:sum, valor_pago:avg, id_vendas:count, data_venda:min, data_venda:max, "
        "id_clientes:count_distinct",
    }
    return run_gold(
        create_sandbox_lake(spark, data_dir, "silver.vendas"),
        "vendas_por_veiculo",
        action,
        source="vendas",
    )


def gold_join_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to sellers on seller and dealership ID, suffixing conflicting seller columns with ``_b``."""
    lake = create_sandbox_lake(
        spark, data_dir, "silver.vendas", "silver.vendedores", ingest_date=RUN_DATE
    )
    action = {
        "action": "join",
        "table": "vendedores",
        "keys": ["id_vendedores", "id_concessionarias"],
    }
    return run_gold(lake, "vendas_vendedores", action, source="vendas")


def gold_customer_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver customers to bronze sales and silver sellers to get the customer summary's detail rows.

    Left joins preserve customers with no sales and sales with an unknown seller.
    """
    lake = create_sandbox_lake(
        spark, data_dir, "bronze.clientes", "bronze.vendas", "bronze.vendedores"
    )

    def publish_name_lookup(table: str, column: str, new_name: str) -> None:
        actions = [
            {
                "action": "deduplicate",
                "keys": [f"id_{table}"],
                "order_by": [UPDATED_AT],
            },
            {"action": "select", "columns": [f"id_{table}", column]},
            {"action": "rename", "column": column, "new_name": new_name},
        ]
        run_silver(lake, table, actions)

    lookup_specs = [
        ("clientes", "cliente", "nome_cliente"),
        ("vendedores", "nome", "nome_vendedor"),
    ]
    run_concurrently(
        spark, [partial(publish_name_lookup, *spec) for spec in lookup_specs]
    )
    joins = [
        {
            "action": "join",
            "table": "bronze.vendas",
            "keys": ["id_clientes"],
            "how": "left",
        },
        {
            "action": "join",
            "table": "silver.vendedores",
            "keys": ["id_vendedores"],
            "how": "left",
        },
    ]
    columns = [
        "id_clientes",
        "nome_cliente",
        "id_vendas",
        "data_venda",
        "valor_pago",
        "id_vendedores",
        "nome_vendedor",
    ]
    return run_gold(lake, "vendas_clientes", joins, source="clientes", keep=columns)


def gold_join_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to customers with all six join types and return one row of metrics per type."""
    lake = create_sandbox_lake(spark, data_dir, "silver.vendas", "silver.clientes")
    sales = lake.read("silver.vendas")
    customers = lake.read("silver.clientes")
    join_keys = ["id_clientes"]
    skew = measure_skew(sales, customers, join_keys)

    def summarize_join(join_type: str) -> DataFrame:
        joined = join_tables(sales, customers, join_keys, join_type, skew=skew)
        customer_created_at = (
            col("data_inclusao_b") if "data_inclusao_b" in joined.columns else lit(None)
        )
        return joined.agg(
            lit(join_type).alias("join_type"),
            count("*").alias("row_count"),
            count_distinct("id_clientes").alias("distinct_keys"),
            marts.total("valor_pago").alias("revenue"),
            count(customer_created_at).alias("customer_rows"),
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(summarize_join, join_type) for join_type in JOIN_TYPES]
        )
    )


def gold_query_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to vehicles in SQL, keeping the sales column wherever a column name is duplicated."""
    lake = create_sandbox_lake(spark, data_dir, "silver.vendas", "silver.veiculos")
    query = "SELECT s.*, v.* FROM {silver}.vendas s LEFT JOIN {silver}.veiculos v ON s.id_veiculos = v.id_veiculos"
    columns = [
        "id_vendas",
        "id_veiculos",
        "nome",
        "tipo",
        "valor",
        "valor_pago",
        "data_inclusao",
        "data_atualizacao",
    ]
    return run_gold(
        lake, "vendas_veiculos", {"action": "query", "query": query}, keep=columns
    )


def gold_partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a mart partitioned by year and month with fewer months and different measures.

    Stale partitions are dropped. The removed measure remains as a null column so existing queries keep working.
    """
    lake = Lake.sandbox(spark)
    sales = load(spark, data_dir, "vendas")
    sale_date = utc_date("data_venda")
    partition_cols = ["sale_year", "sale_month"]
    group_keys = [
        year(sale_date).alias("sale_year"),
        month(sale_date).alias("sale_month"),
        "id_concessionarias",
    ]
    sale_count = count("*").alias("sale_count")

    initial_mart = sales.groupBy(*group_keys).agg(
        sale_count, F.max("valor_pago").alias("max_paid")
    )
    publish(lake, initial_mart, "vendas_mensais", partition_cols)
    recent_sales = sales.filter(col("data_venda") >= utc_midnight(date(2024, 1, 1)))
    replacement_mart = recent_sales.groupBy(*group_keys).agg(
        sale_count, marts.total("valor_pago").alias("revenue")
    )
    return publish(lake, replacement_mart, "vendas_mensais", partition_cols).select(
        *initial_mart.columns, "revenue"
    )


def sales_fact_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table: one row per sale, with customer, seller, vehicle, dealership, city and state."""
    with job_scratch(spark):
        return publish(
            Lake.sandbox(spark),
            marts.build_sales_fact(load_all(spark, data_dir, *TABLES)),
            "fato_vendas",
        )


def seller_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales, customers and sales at other dealerships, including sellers with no sales."""
    summary = marts.summarize_seller_sales(
        load(spark, data_dir, "vendedores"), load(spark, data_dir, "vendas")
    )
    return publish(Lake.sandbox(spark), summary, "analise_vendas_vendedores")


def vehicle_discount_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue and discount from list price by vehicle body type."""
    mart = marts.compute_vehicle_discounts(
        load(spark, data_dir, "vendas"), load(spark, data_dir, "veiculos")
    )
    return publish(
        Lake.sandbox(spark), mart, "descontos_veiculos", ["sale_month"]
    ).select(*mart.columns)
