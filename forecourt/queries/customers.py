"""Customer cleaning, identity resolution and sampling."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.lake import Lake
from forecourt.network import TAX_ID
from forecourt.operators.dedup import deduplicate_with_counts
from forecourt.operators.protect import mask_columns
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.plans import customers
from forecourt.sources.dataset import load


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names and addresses, strip non-digits from tax ids and classify their type."""
    return customers.standardize(load(spark, data_dir, "clientes"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared tax id, or a shared name and address."""
    return customers.build_identity_clusters(load(spark, data_dir, "clientes"))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with the same address and names within an edit distance of 2."""
    return customers.find_near_duplicates(load(spark, data_dir, "clientes"))


def consistent_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of customers with all their sales, and count the rows written per customer."""
    sampled_customers_df, sampled_sales_df = customers.write_sample(
        Lake.sandbox(spark),
        load(spark, data_dir, "clientes"),
        load(spark, data_dir, "vendas"),
        fraction=0.1,
        seed=42,
    )
    customer_counts_df = deduplicate_with_counts(
        sampled_customers_df.select("id_clientes"), "customer_rows"
    )
    sale_counts_df = deduplicate_with_counts(
        sampled_sales_df.select("id_clientes"), "sale_rows"
    )
    return customer_counts_df.join(sale_counts_df, "id_clientes", "left").fillna(
        0, ["sale_rows"]
    )


def mask_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers with the tax id, name and address irreversibly masked."""
    masked_df = mask_columns(
        ensure_min_parallelism(load(spark, data_dir, "clientes")),
        [TAX_ID, "cliente", "endereco"],
    )
    return Lake.sandbox(spark).write(masked_df, "silver.clientes_mascarados")
