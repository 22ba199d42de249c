"""Approximate sales metrics, each computed in a single pass using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import utc_month
from forecourt.lake import Lake
from forecourt.operators import sketches
from forecourt.plans.layers import publish
from forecourt.sources.dataset import load


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per dealership and month, and at every rollup level. A null key marks a total."""
    group_keys = ["id_concessionarias", "sale_month"]
    sales_df = load(spark, data_dir, "vendas").withColumn(
        "sale_month", utc_month("data_venda")
    )
    sketches_df = sketches.build_distinct_sketches(
        sales_df.select(*group_keys, "id_clientes").dropna(), group_keys, "id_clientes"
    )
    return sketches.roll_up_distinct(
        publish(Lake.sandbox(spark), sketches_df, "compradores"),
        group_keys,
        "approx_customers",
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of the amounts paid at each dealership."""
    return sketches.estimate_quantiles(
        load(spark, data_dir, "vendas"),
        ["id_concessionarias"],
        "valor_pago",
        [25, 50, 75, 95],
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicles, dealerships, sellers and customers with about 1% or more of sales each."""
    key_columns = ["id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes"]
    return sketches.find_heavy_hitters(
        load(spark, data_dir, "vendas"), key_columns, share=0.01
    )
