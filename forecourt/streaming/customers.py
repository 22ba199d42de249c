"""Streaming jobs for customer changes and registrations."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, unix_micros

from forecourt.lake import Lake
from forecourt.network import CREATED_AT, CUSTOMERS_SCHEMA, DELIVERY_DATE, UPDATED_AT
from forecourt.operators.dedup import get_latest_per_key
from forecourt.operators.skew import skew_safe_join
from forecourt.plans.keyed import upsert_rows
from forecourt.session import run_concurrently
from forecourt.streaming.runner import BATCH_ID_COLUMN, append_once, drain

TRACKED_TABLE = "silver.clientes_fluxo"
EARLY_PURCHASES_TABLE = "gold.compras_novos_clientes"

_REGISTRATIONS_TABLE = "control.seen_registrations"
_PURCHASES_TABLE = "control.seen_purchases"


def track_customers(lake: Lake, changes: DataFrame) -> None:
    """Keep each customer's latest row, and their first and last day of delivery, in ``silver.clientes_fluxo``.

    Greatest and least do not care about order or repetition, so the table is all the state there is.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        aggregations = {
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
        }
        return get_latest_per_key(
            df,
            ["id_clientes"],
            [UPDATED_AT],
            columns=CUSTOMERS_SCHEMA.names,
            measures=aggregations,
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_rows(lake, batch_df, TRACKED_TABLE, "id_clientes", merge_versions)

    delivery_date = col(DELIVERY_DATE)
    updates = changes.select(
        *CUSTOMERS_SCHEMA.names,
        delivery_date.alias("first_seen"),
        delivery_date.alias("last_seen"),
    )
    drain(lake, updates, TRACKED_TABLE, upsert_batch)


def match_early_purchases(
    lake: Lake,
    customers: DataFrame,
    sales: DataFrame,
    within: timedelta = timedelta(days=30),
) -> None:
    """Append sales made less than ``within`` after the customer's registration to ``gold.compras_novos_clientes``.

    Either stream can be arbitrarily late, so no watermark could safely evict join state. State is
    therefore kept in two Parquet tables, where a hot customer key can be spread across many tasks.
    They are partitioned into periods of length ``within``. Matches fall in the same or adjacent periods,
    so a micro-batch reads only its own and adjacent periods, and joins only pairs with at least one new side.
    Because of this partitioning, ``within`` must not change between runs.
    """
    window_micros = within // timedelta(microseconds=1)
    registrations = customers.select(
        "id_clientes", col(CREATED_AT).alias("registered_at")
    ).dropna()
    registrations = registrations.withColumn(
        "period", _time_bucket("registered_at", window_micros)
    )
    purchases = sales.select("id_clientes", "id_vendas", "data_venda").dropna()
    purchases = purchases.withColumn(
        "period", _time_bucket("data_venda", window_micros)
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        periods = {
            row.period + offset
            for row in events.select("period").distinct().collect()
            for offset in (-1, 0, 1)
        }
        nearby = col("period").isin(sorted(periods))
        is_new = col(BATCH_ID_COLUMN) == batch_id
        columns_by_table = {
            _REGISTRATIONS_TABLE: registrations.columns,
            _PURCHASES_TABLE: purchases.columns,
        }
        registration_state, purchase_state = run_concurrently(
            lake.spark,
            [
                partial(
                    _update_event_state,
                    lake,
                    events.select(*columns),
                    table,
                    batch_id,
                    nearby,
                )
                for table, columns in columns_by_table.items()
            ],
        )
        matches = _join_early_purchases(
            registration_state.filter(is_new), purchase_state, window_micros
        ).unionByName(
            _join_early_purchases(
                registration_state.filter(~is_new),
                purchase_state.filter(is_new),
                window_micros,
            )
        )
        append_once(lake, matches, EARLY_PURCHASES_TABLE, batch_id)

    drain(
        lake,
        registrations.unionByName(purchases, allowMissingColumns=True),
        EARLY_PURCHASES_TABLE,
        process_batch,
    )


def _time_bucket(time_column: str, bucket_micros: int) -> Column:
    return expr(
        f"(unix_micros({time_column}) - pmod(unix_micros({time_column}), {bucket_micros})) div {bucket_micros}"
    )


def _update_event_state(
    lake: Lake, events: DataFrame, table: str, batch_id: int, nearby: Column
) -> DataFrame:
    """Idempotently append new events that have no nulls to ``table``, and return its rows matching ``nearby``."""
    new_events = events.dropna().distinct()
    if lake.exists(table):
        new_events = new_events.join(
            lake.read(table).filter(nearby), events.columns, "anti"
        )
    batch_df = new_events.withColumn(BATCH_ID_COLUMN, lit(batch_id)).hint(
        "rebalance", "period"
    )
    return lake.write(batch_df, table, mode="append", partition_by=["period"]).filter(
        nearby
    )


def _join_early_purchases(
    registrations: DataFrame, purchases: DataFrame, window_micros: int
) -> DataFrame:
    registration_periods = registrations.drop(BATCH_ID_COLUMN).withColumn(
        "period", explode(array("period", col("period") + 1))
    )
    candidates = skew_safe_join(
        purchases.drop(BATCH_ID_COLUMN), registration_periods, ["id_clientes", "period"]
    )
    elapsed_micros = unix_micros("data_venda") - unix_micros("registered_at")
    matches = candidates.filter(
        (elapsed_micros >= 0) & (elapsed_micros < window_micros)
    )
    return matches.select("id_clientes", "registered_at", "id_vendas", "data_venda")
