"""SQL reports run through the gold job: window functions, top-k, set operations, rollups and subqueries."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from forecourt.lake import Lake
from forecourt.plans import reports
from forecourt.plans.layers import run_gold
from forecourt.queries.sandbox import create_sandbox_lake


def _run_report(lake: Lake, table: str, query: str, **query_args: object) -> DataFrame:
    return run_gold(
        lake, table, {"action": "query", "query": query, "args": query_args}
    )


def sql_dealership_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per dealership, with running and three-month totals and month-over-month change."""
    return _run_report(
        create_sandbox_lake(spark, data_dir, "silver.vendas"),
        "tendencia_mensal",
        reports.DEALERSHIP_MONTHLY_TREND,
    )


def sql_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers by revenue for each dealership and year."""
    lake = create_sandbox_lake(spark, data_dir, "silver.vendas", "silver.vendedores")
    return _run_report(lake, "melhores_vendedores", reports.TOP_SELLERS, top=3)


def sql_customer_retention_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as retained, lost or gained from 2023 to 2024, or idle if they bought in neither year."""
    lake = create_sandbox_lake(spark, data_dir, "silver.vendas", "silver.clientes")
    return _run_report(
        lake,
        "retencao_clientes",
        reports.CUSTOMER_RETENTION,
        first_year=2023,
        second_year=2024,
    )


def sql_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, revenue and distinct customers by dealership, city and state, with a grand total."""
    lake = create_sandbox_lake(
        spark, data_dir, "silver.vendas", "silver.concessionarias", "silver.cidades"
    )
    return _run_report(lake, "vendas_por_regiao", reports.GEOGRAPHY_ROLLUP)


def sql_underpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced below 95% of the vehicle's average sale price."""
    lake = create_sandbox_lake(spark, data_dir, "silver.vendas")
    _run_report(lake, "receita_veiculos", reports.VEHICLE_REVENUE)
    return _run_report(
        lake,
        "vendas_abaixo_da_media",
        reports.UNDERPRICED_SALES,
        threshold=Decimal("0.95"),
    )
