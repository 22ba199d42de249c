"""Streaming jobs for sales data.

Sales can arrive months late and none may be dropped, so these jobs do not use a
watermark. Each job documents the state it retains.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.columns import first_matching_label, named
from forecourt.functions.dates import utc_date
from forecourt.lake import Lake
from forecourt.network import SALES_SCHEMA
from forecourt.operators.conform import conform_types
from forecourt.operators.joins import enrich
from forecourt.plans import marts
from forecourt.plans.keyed import replace_rows, lookup_by_keys
from forecourt.session import cached, run_concurrently
from forecourt.storage import OwnedFolder
from forecourt.streaming.runner import BATCH_ID_COLUMN, append_once, drain

DISTINCT_TABLE = "silver.vendas_distintas"
ACCEPTED_TABLE = "silver.vendas_fluxo"
REJECTED_TABLE = "quarantine.vendas_fluxo"
ENRICHED_TABLE = "silver.vendas_enriquecidas"
DAILY_REVENUE_TABLE = "gold.receita_diaria"
METRICS_TABLE = "gold.vendas_por_cliente_fluxo"
INTERNAL_COLUMNS = ("spent", "priced_sales", BATCH_ID_COLUMN)


def deduplicate_stream(
    lake: Lake, rows: DataFrame, table: str = DISTINCT_TABLE
) -> None:
    """Append each distinct row to ``table`` the first time it is seen. The state holds every distinct row."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(lake, batch_df.filter("_new").drop("_new"), table, batch_id)

    drain(lake, _flag_new_rows(rows), table, write_batch, large_state=True)


def _flag_new_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of each micro-batch, with ``_new`` flagging those not seen in earlier batches.

    Streaming ``dropDuplicates`` would send every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle, and a row is new when its earliest and latest batch times are equal.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same on retry.
    timestamped_df = rows.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*map(named, rows.columns)).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )


def route_by_quality(lake: Lake, raw_sales: DataFrame) -> None:
    """Cast raw sales, writing those with a valid ID, amount and date to silver and the rest to quarantine.

    Quarantined rows keep their original strings and get the first matching ``reason``. This job is stateless.
    """
    reason = first_matching_label(
        {
            "bad_id": isnull("id_vendas"),
            "bad_amount": isnull("valor_pago") | (col("valor_pago") <= 0),
            "bad_date": isnull("data_venda"),
        }
    )
    validated_df = conform_types(
        raw_sales, SALES_SCHEMA, original_as="original"
    ).withColumn("reason", reason)
    is_rejected = isnotnull("reason")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = {
                ACCEPTED_TABLE: batch_df.filter(~is_rejected).drop(
                    "original", "reason"
                ),
                REJECTED_TABLE: batch_df.filter(is_rejected).select(
                    "original.*", "reason"
                ),
            }
            writes = [
                partial(append_once, lake, rows, table, batch_id)
                for table, rows in outputs.items()
            ]
            run_concurrently(lake.spark, writes)

    drain(
        lake,
        validated_df.withColumn("original", when(is_rejected, col("original"))),
        ACCEPTED_TABLE,
        write_batch,
    )


def enrich_sales(lake: Lake, sales: DataFrame, tables: Mapping[str, DataFrame]) -> None:
    """Append each sale with its vehicle, seller, dealership and discount to ``silver.vendas_enriquecidas``.

    There is no state. The lookups are planned per micro-batch, so each adapts to that batch's hot keys.
    """
    dimensions = [
        marts.build_dimension(tables["vendedores"], nome_vendedor="nome"),
        marts.build_dimension(tables["veiculos"], "valor", nome_veiculo="nome"),
        marts.build_dimension(tables["concessionarias"], "concessionaria"),
    ]
    columns = [
        "id_vendas",
        "data_venda",
        "valor_pago",
        "nome_veiculo",
        "nome_vendedor",
        "concessionaria",
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich(batch_df, dimensions).select(
            *columns, (col("valor") - col("valor_pago")).alias("discount")
        )
        append_once(lake, enriched_df, ENRICHED_TABLE, batch_id)

    drain(lake, sales, ENRICHED_TABLE, write_batch)


def track_daily_revenue(lake: Lake, sales: DataFrame) -> None:
    """Upsert the sale count, revenue and maximum amount per dealership and sale date into ``gold.receita_diaria``.

    The state holds one small row per dealership and day, regardless of sales volume.
    """
    dated_sales = sales.filter(isnotnull("data_venda"))
    grouped_sales = dated_sales.groupBy(
        "id_concessionarias", utc_date("data_venda").alias("sale_date")
    )
    daily_totals = grouped_sales.agg(
        count("*").alias("sale_count"),
        marts.total("valor_pago").alias("revenue"),
        F.max("valor_pago").alias("max_paid"),
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_rows(
            lake, batch_df, DAILY_REVENUE_TABLE, ["id_concessionarias", "sale_date"]
        )

    drain(lake, daily_totals, DAILY_REVENUE_TABLE, upsert_batch)


def track_customer_metrics(lake: Lake, sales: DataFrame) -> None:
    """Incrementally update per-customer sales metrics in ``gold.vendas_por_cliente_fluxo``.

    Each micro-batch merges its sales into the affected customers' rows; earlier sales are never
    reread. The state holds one small row per customer-seller pair, to detect pairs that have
    already been seen. The table's :data:`INTERNAL_COLUMNS` keep the sums exact and let a retried
    batch skip customers it has already updated.
    """
    sales = sales.filter(isnotnull("id_clientes"))
    sale_metrics = sales.select(
        "id_clientes",
        isnotnull("id_vendas").cast("long").alias("qtd_vendas"),
        isnotnull("valor_pago").cast("long").alias("priced_sales"),
        col("valor_pago").alias("spent"),
        *(
            col("data_venda").alias(name)
            for name in ("primeira_compra", "ultima_compra")
        ),
    )
    customer_sellers = _flag_new_rows(
        sales.select("id_clientes", "id_vendedores").dropna()
    )
    new_sellers = customer_sellers.select(
        "id_clientes", col("_new").cast("long").alias("qtd_vendedores_diferentes")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with OwnedFolder.fresh(lake.spark, "figures") as scratch:
            metrics_df = scratch.materialize(
                _merge_partial_metrics(batch_df.withColumn(BATCH_ID_COLUMN, lit(-1)))
            )
            if lake.exists(METRICS_TABLE):
                existing_df = lookup_by_keys(
                    lake, METRICS_TABLE, metrics_df.select("id_clientes")
                )
                metrics_df = _merge_partial_metrics(
                    metrics_df.unionByName(existing_df)
                ).filter(col(BATCH_ID_COLUMN) < batch_id)
            replace_rows(
                lake,
                metrics_df.withColumn(BATCH_ID_COLUMN, lit(batch_id)),
                METRICS_TABLE,
                ["id_clientes"],
            )

    drain(
        lake,
        sale_metrics.unionByName(new_sellers, allowMissingColumns=True),
        METRICS_TABLE,
        upsert_batch,
        large_state=True,
    )


def _merge_partial_metrics(parts: DataFrame) -> DataFrame:
    total_spent = F.sum("spent").cast("decimal(38,2)")
    return parts.groupBy("id_clientes").agg(
        F.sum("qtd_vendas").alias("qtd_vendas"),
        total_spent.cast("double").alias("valor_total_gasto"),
        try_divide(total_spent.cast("double"), F.sum("priced_sales")).alias(
            "ticket_medio"
        ),
        F.min("primeira_compra").alias("primeira_compra"),
        F.max("ultima_compra").alias("ultima_compra"),
        zeroifnull(F.sum("qtd_vendedores_diferentes")).alias(
            "qtd_vendedores_diferentes"
        ),
        total_spent.alias("spent"),
        F.sum("priced_sales").alias("priced_sales"),
        F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
    )
