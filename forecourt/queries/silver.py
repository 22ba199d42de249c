"""Queries covering the silver job actions and save modes."""

from functools import partial
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from forecourt.lake import INGEST_DATE, Lake
from forecourt.network import DELIVERY_DATE, TABLES
from forecourt.operators.reshape import union_by_name
from forecourt.plans import daily
from forecourt.plans.bronze import write_deliveries
from forecourt.plans.layers import run_silver
from forecourt.queries.sandbox import RUN_DATE, create_sandbox_lake
from forecourt.session import run_concurrently
from forecourt.sources.dataset import load


def silver_customers_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily silver job for customers, renaming ``cliente`` to ``nome_cliente``."""
    return daily.publish_silver_customers(
        create_sandbox_lake(spark, data_dir, "bronze.clientes", ingest_date=RUN_DATE)
    )


def silver_sellers_active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily silver SQL job for sellers, adding an ``ativo`` flag that is true when the ID is not null."""
    sellers = daily.publish_silver_sellers(
        create_sandbox_lake(spark, data_dir, "bronze.vendedores", ingest_date=RUN_DATE)
    )
    return sellers.select(*TABLES["vendedores"].schema.names, INGEST_DATE, "ativo")


def silver_filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales extracts to one date, given as a string, reading only the matching bronze partition."""
    lake = Lake.sandbox(spark)
    write_deliveries(
        lake, load(spark, data_dir, "vendas_lotes"), "vendas_lotes", DELIVERY_DATE
    )
    return run_silver(
        lake,
        "vendas_lotes",
        {"action": "filter", "column": INGEST_DATE, "value": "2025-07-08"},
    )


def silver_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers without PII columns."""
    lake = create_sandbox_lake(spark, data_dir, "bronze.clientes", ingest_date=RUN_DATE)
    action = {
        "action": "select",
        "columns": ["id_concessionarias", "id_clientes", "data_inclusao", INGEST_DATE],
    }
    return run_silver(lake, "clientes", action, partition_by=[INGEST_DATE])


def silver_add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant source system code to every sale."""
    lake = create_sandbox_lake(spark, data_dir, "bronze.vendas", ingest_date=RUN_DATE)
    return run_silver(
        lake, "vendas", {"action": "add_col", "column": "source_code", "value": "0042"}
    )


def silver_chained_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one day of customer extracts with tax IDs redacted, using six chained actions and a single write."""
    actions = [
        {"action": "rename", "column": "cliente", "new_name": "nome_cliente"},
        {"action": "rename", "column": "telefone", "new_name": "fone"},
        {"action": "rename", "column": DELIVERY_DATE, "new_name": INGEST_DATE},
        {"action": "filter", "column": INGEST_DATE, "value": "2025-07-06"},
        {"action": "add_col", "column": "cpf_cnpj", "value": "removed"},
        {
            "action": "select",
            "columns": ["id_clientes", "nome_cliente", "cpf_cnpj", INGEST_DATE],
        },
    ]
    return run_silver(
        create_sandbox_lake(spark, data_dir, "bronze.clientes_lotes"),
        "clientes_lotes",
        actions,
    )


def silver_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare save modes by writing customer extracts to managed and external tables that hold the snapshot."""
    lake = Lake.sandbox(spark)
    snapshot = load(spark, data_dir, "clientes")
    extracts = load(spark, data_dir, "clientes_lotes").drop(DELIVERY_DATE)

    def run_save_mode_case(mode: str, external: bool) -> DataFrame:
        table = f"silver.clientes_{mode}_{'external' if external else 'managed'}"
        write_rejected = False
        lake.write(snapshot, table, external=external)
        try:
            lake.write(extracts, table, mode=mode, external=external)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            write_rejected = True
        return lake.read(table).agg(
            lit(mode).alias("save_mode"),
            lit(external).alias("is_external"),
            lit(write_rejected).alias("write_refused"),
            count("*").alias("row_count"),
            count_distinct("id_clientes").alias("distinct_ids"),
        )

    cases = product(("overwrite", "append", "ignore", "error"), (False, True))
    return union_by_name(
        run_concurrently(spark, [partial(run_save_mode_case, *case) for case in cases])
    )
