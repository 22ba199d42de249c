"""Queries that load and export source tables and parse API responses."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from forecourt.functions.dates import utc_midnight
from forecourt.lake import Lake
from forecourt.network import (
    CUSTOMERS_SCHEMA,
    DAILY_TABLES,
    SALES_SCHEMA,
    TABLES,
    UPDATED_AT,
)
from forecourt.operators.reshape import union_by_name
from forecourt.plans.marts import total
from forecourt.queries.sandbox import RUN_DATE, RUN_TIME
from forecourt.session import run_concurrently
from forecourt.sources import documents, replies
from forecourt.sources.csv_files import RAGGED, read_csv_folder
from forecourt.sources.dataset import load, load_all
from forecourt.sources.export import (
    EXPORT_DIALECT,
    export_increment,
    export_snapshot,
    get_landing_path,
)
from forecourt.sources.landing import read_landing
from forecourt.sources.objects import restore_objects

EXPORT_CUTOFFS = (date(2025, 1, 1), date(2025, 6, 1), date(2025, 6, 1), RUN_DATE)


def restore_documents(lake: Lake, data_dir: str) -> str:
    """Restore the archived bulk-load documents as JSON files and return their directory."""
    output_dir = lake.folder("loads")
    archived_docs = load(lake.spark, data_dir, "cargas_json")
    restore_objects(
        archived_docs.select(
            concat(col("id_carga").cast("string"), lit(".json")), "documento"
        ),
        output_dir,
    )
    return output_dir


def source_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven source tables, bulk-load the JSON documents into them, and return the loaded sales."""
    lake = Lake.sandbox(spark)
    raw_docs = documents.read_documents(spark, restore_documents(lake, data_dir))
    return documents.load_documents(lake, raw_docs, TABLES, load_time=RUN_TIME)[
        "vendas"
    ]


def source_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents and rows that fail bulk-load validation, and return them with rejection reasons."""
    archived_docs = load(spark, data_dir, "cargas_json").toDF("source", "document")
    rejected = documents.get_rejected_rows(
        documents.validate_documents(archived_docs, TABLES)
    )
    quarantined = Lake.sandbox(spark).write(rejected, documents.REJECTS_TABLE)
    return quarantined.withColumnRenamed("source", "id_carga").drop("original_text")


def source_export_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers, sellers and sales to the landing zone as CSV, and read customers back as string columns."""
    lake = Lake.sandbox(spark)
    tables = load_all(spark, data_dir, *DAILY_TABLES)
    run_concurrently(
        spark,
        [
            partial(export_snapshot, lake, df, table, RUN_TIME)
            for table, df in tables.items()
        ],
    )
    return read_csv_folder(
        spark,
        get_landing_path(lake, "clientes"),
        CUSTOMERS_SCHEMA.names,
        EXPORT_DIALECT,
    ).drop(RAGGED)


def source_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental sales exports and return metrics for each. The third run has no new rows."""
    lake = Lake.sandbox(spark)
    sales = load(spark, data_dir, "vendas")
    runs = [
        export_increment(lake, sales, "vendas", UPDATED_AT, utc_midnight(cutoff))
        for cutoff in EXPORT_CUTOFFS
    ]
    return union_by_name(
        [
            read_landing(spark, run.batch.path, SALES_SCHEMA, EXPORT_DIALECT).agg(
                lit(run.run_number).alias("run_number"),
                count("*").alias("row_count"),
                total("valor_pago").alias("revenue"),
                F.max(UPDATED_AT).alias("last_update"),
            )
            for run in runs
        ]
    )


def api_roster_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored roster API responses into one row and message per person, with a fallback for failed calls."""
    return replies.add_messages(
        replies.explode_rosters(load(spark, data_dir, "respostas_api"))
    )
