"""Customer jobs: cleaning, current state, identity resolution and test samples."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from forecourt.functions import text
from forecourt.lake import Lake
from forecourt.network import TAX_ID, current_rows
from forecourt.operators.components import cluster_by_shared_tokens
from forecourt.operators.protect import mask_columns
from forecourt.operators.similarity import find_near_duplicate_pairs
from forecourt.operators.sketches import in_sample
from forecourt.operators.skew import skew_safe_join
from forecourt.plans.keyed import upsert_rows
from forecourt.session import run_concurrently
from forecourt.storage import OwnedFolder

CURRENT_TABLE = "silver.clientes_atual"
UNIDENTIFIED_TABLE = "quarantine.clientes"


def standardize(customers: DataFrame) -> DataFrame:
    """Normalize whitespace in names and addresses, and extract the digits and type of each tax id."""
    cleaned_df = customers.select(
        "id_clientes",
        text.normalize_whitespace("cliente").alias("nome_cliente"),
        text.normalize_whitespace("endereco").alias("endereco"),
        text.extract_digits(TAX_ID).alias("tax_digits"),
    )
    return cleaned_df.withColumn("tax_kind", text.tax_kind(col("tax_digits")))


def apply_customer_extract(lake: Lake, extract: DataFrame, batch_id: str) -> DataFrame:
    """Bring ``silver.clientes_atual`` up to date with one extract, and return it.

    Stale and resent rows change nothing, and rows without an id are quarantined under the name
    ``batch``, so an extract may be applied twice or out of order.
    """
    missing_id_df = extract.filter(isnull("id_clientes"))
    current_df, _ = run_concurrently(
        lake.spark,
        [
            partial(
                upsert_rows, lake, extract, CURRENT_TABLE, "id_clientes", current_rows
            ),
            partial(
                lake.write_partition,
                missing_id_df,
                UNIDENTIFIED_TABLE,
                "batch",
                batch_id,
            ),
        ],
    )
    return current_df


def _normalize_address() -> Column:
    """Normalize the address for matching. Addresses without a house number are placeholders and become null."""
    return when(col("endereco").rlike("[0-9]"), text.normalize_for_matching("endereco"))


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer ids by person or company, returning each with its cluster's smallest id and size.

    Two ids are linked if any of their rows share a valid tax id, or a name and address.
    Links are transitive, with no limit on path length.
    """
    identified_df = customers.filter(isnotnull("id_clientes")).withColumn(
        "digits", text.extract_digits(TAX_ID)
    )
    valid_tax_id = when(text.tax_kind(col("digits")).isin("cpf", "cnpj"), col("digits"))
    # Normalized text has no newlines, so this token cannot collide with a different pair or a tax id.
    name_and_address = concat(
        text.normalize_for_matching("cliente"), lit("\n"), _normalize_address()
    )
    tokens_df = identified_df.select(
        col("id_clientes").alias("node"),
        explode(array(valid_tax_id, name_and_address)).alias("token"),
    )
    clusters_df = cluster_by_shared_tokens(
        tokens_df.filter(isnotnull("token"))
    ).withColumnRenamed("node", "id_clientes")
    all_customers_df = (
        identified_df.select("id_clientes")
        .distinct()
        .join(clusters_df, "id_clientes", "left")
    )
    return all_customers_df.withColumn(
        "cluster_id", coalesce("cluster_id", "id_clientes")
    ).fillna(1, ["cluster_size"])


def find_near_duplicates(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find customer pairs with the same current address and names within an edit distance of ``max_edits``."""
    normalized_df = current_rows(customers).select(
        col("id_clientes").alias("id"),
        _normalize_address().alias("block"),
        text.normalize_for_matching("cliente").alias("text"),
    )
    with OwnedFolder.fresh(customers.sparkSession, "customers") as scratch:
        return find_near_duplicate_pairs(
            scratch.materialize(normalized_df).dropna(), max_edits
        )


def write_sample(
    lake: Lake, customers: DataFrame, sales: DataFrame, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Write a test dataset of sampled customers, with masked tax ids, and all their sales; return both tables.

    Sampling depends only on the customer id and ``seed``, so both tables are filtered during the
    scan, and a sampled customer stays in the sample as the data grows.
    """
    is_sampled = in_sample(col("id_clientes"), fraction, seed)
    sampled_customers_df = customers.filter(is_sampled)
    sampled_sales_df = skew_safe_join(
        sales.filter(is_sampled), sampled_customers_df, ["id_clientes"], "semi"
    ).select(*sales.columns)
    stored_customers_df, stored_sales_df = run_concurrently(
        lake.spark,
        [
            partial(
                lake.write,
                mask_columns(sampled_customers_df, [TAX_ID]),
                "silver.clientes_amostra",
            ),
            partial(lake.write, sampled_sales_df, "silver.vendas_amostra"),
        ],
    )
    return stored_customers_df, stored_sales_df
