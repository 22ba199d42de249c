"""Daily pipeline: export source tables to landing CSV files, then build bronze, silver and the gold sales summary."""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from forecourt.functions.crypto import validate_key
from forecourt.lake import INGEST_DATE, Lake
from forecourt.network import DAILY_TABLES, TABLES, TAX_ID
from forecourt.plans.bronze import ingest_export
from forecourt.plans.layers import publish, run_silver
from forecourt.plans.marts import summarize_customer_sales
from forecourt.session import run_concurrently
from forecourt.sources.documents import load_documents, read_documents
from forecourt.sources.export import export_snapshot, get_landing_path
from forecourt.storage import WrittenFiles, has_data_files

log = logging.getLogger(__name__)

SUMMARY_TABLE = "analise_vendas_clientes"
STAGES = ("bronze", "silver", "gold")
SCHEDULED_TIME = time(2, tzinfo=UTC)

_ACTIVE_SELLERS = (
    "SELECT *, id_vendedores IS NOT NULL AS ativo FROM {bronze}.vendedores"
)


def run_daily(
    lake: Lake,
    sources: Mapping[str, DataFrame],
    run_date: date,
    key: bytes,
    *,
    stop_after: str | None = None,
    compressed: bool = True,
) -> DataFrame | None:
    """Process ``sources`` through every layer of ``lake`` and return the stored gold summary.

    ``sources`` maps table names to customers, sellers, sales and any additional tables to ingest into
    bronze. Tax ids are encrypted with ``key`` from bronze onwards. Uncompressed CSV would be larger than
    all layers combined, so landing batches are gzipped unless ``compressed`` is false.

    The run is safe to retry after a failure at any point: it derives batch names from ``run_date``,
    ingests only those batches, and overwrites every table. The batches are deleted once gold is
    written. ``stop_after`` ends the run at one of :data:`STAGES` and leaves them in place.
    Files left in these tables' landing folders by other runs trigger a warning but are not deleted.
    """
    validate_key(key)
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"Unknown stage {stop_after!r}; use one of {', '.join(STAGES)}"
        )
    if missing_tables := [table for table in DAILY_TABLES if table not in sources]:
        raise ValueError(
            f"The daily run needs the source tables {', '.join(missing_tables)}"
        )

    # Export every table to the landing zone before modifying any layer.
    run_timestamp = datetime.combine(run_date, SCHEDULED_TIME)
    export_tasks = [
        partial(export_snapshot, lake, df, table, run_timestamp, compressed)
        for table, df in sources.items()
    ]
    batches = run_concurrently(lake.spark, export_tasks)
    ingest_tasks = [
        partial(_ingest, lake, batch, table, df.columns, run_date, key)
        for batch, (table, df) in zip(batches, sources.items(), strict=True)
    ]
    run_concurrently(lake.spark, ingest_tasks)
    if stop_after == "bronze":
        return None
    run_concurrently(
        lake.spark,
        [
            partial(publish_silver_customers, lake),
            partial(publish_silver_sellers, lake),
        ],
    )
    if stop_after == "silver":
        return None
    summary_df = publish_customer_summary(lake)
    if stop_after != "gold":
        for batch in batches:
            batch.remove()
        landing_folders = [get_landing_path(lake, table) for table in sources]
        if non_empty_folders := [
            folder for folder in landing_folders if has_data_files(lake.spark, folder)
        ]:
            log.warning(
                "Unencrypted files of other runs remain in %s",
                ", ".join(non_empty_folders),
            )
    return summary_df


def run_from_documents(
    lake: Lake, folder: str, run_date: date, key: bytes
) -> DataFrame:
    """Bootstrap an empty lake: load source tables from the JSON documents in ``folder``, then run the daily pipeline."""
    sources = load_documents(
        lake,
        read_documents(lake.spark, folder),
        {table: TABLES[table] for table in DAILY_TABLES},
        load_time=datetime.combine(run_date, SCHEDULED_TIME),
        overwrite=True,
    )
    return run_daily(lake, sources, run_date, key)


def publish_silver_customers(lake: Lake) -> DataFrame:
    """Publish bronze customers to silver, renaming ``cliente`` to ``nome_cliente``."""
    rename_action = {
        "action": "rename",
        "column": "cliente",
        "new_name": "nome_cliente",
    }
    return run_silver(
        lake, "clientes", rename_action, partition_by=[INGEST_DATE], external=True
    )


def publish_silver_sellers(lake: Lake) -> DataFrame:
    """Publish bronze sellers to silver, adding an ``ativo`` flag that is true when the id is not null."""
    return run_silver(
        lake,
        "vendedores",
        {"action": "query", "query": _ACTIVE_SELLERS},
        partition_by=[INGEST_DATE],
    )


def publish_customer_summary(lake: Lake) -> DataFrame:
    """Publish the gold per-customer sales summary from silver customers and bronze sales.

    The silver sellers table must exist but is not joined: it contributes no columns, and a duplicate
    seller id would double-count its sales.
    """
    customers_df, sales_df, _sellers_df = map(
        lake.read, ("silver.clientes", "bronze.vendas", "silver.vendedores")
    )
    return publish(
        lake, summarize_customer_sales(customers_df, sales_df), SUMMARY_TABLE
    )


def _ingest(
    lake: Lake,
    batch: WrittenFiles,
    table: str,
    columns: list[str],
    run_date: date,
    key: bytes,
) -> None:
    sensitive_columns = [column for column in columns if column.lower() == TAX_ID]
    ingest_export(
        lake,
        batch.path,
        table,
        columns,
        encrypt=sensitive_columns,
        key=key,
        external=True,
        run_date=run_date,
    )
