"""End-to-end daily pipeline scenarios: scheduled run, restart after an interruption, and initial load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from forecourt.functions.crypto import new_key
from forecourt.lake import Lake
from forecourt.network import DAILY_TABLES, TAX_ID
from forecourt.operators.protect import decrypt_columns
from forecourt.operators.reshape import union_by_name
from forecourt.plans.daily import SUMMARY_TABLE, run_daily, run_from_documents
from forecourt.queries.sandbox import RUN_DATE
from forecourt.queries.source import restore_documents
from forecourt.sources.csv_files import read_csv_folder
from forecourt.sources.dataset import load_all
from forecourt.sources.export import EXPORT_DIALECT, get_landing_path


def daily_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers, sellers and sales, build every layer, and return the decrypted gold summary."""
    encryption_key = new_key()
    summary_df = run_daily(
        Lake.sandbox(spark),
        load_all(spark, data_dir, *DAILY_TABLES),
        RUN_DATE,
        encryption_key,
    )
    return decrypt_columns(summary_df, [TAX_ID], encryption_key)


def elt_run_from_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables from JSON documents, build every layer, and return the decrypted gold summary."""
    lake = Lake.sandbox(spark)
    encryption_key = new_key()
    return decrypt_columns(
        run_from_documents(
            lake, restore_documents(lake, data_dir), RUN_DATE, encryption_key
        ),
        [TAX_ID],
        encryption_key,
    )


def daily_elt_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily run after bronze, retry it, and return row counts for the tables in each layer."""
    lake = Lake.sandbox(spark)
    encryption_key = new_key()
    source_dfs = load_all(spark, data_dir, *DAILY_TABLES)
    run_daily(lake, source_dfs, RUN_DATE, encryption_key, stop_after="bronze")
    run_daily(lake, source_dfs, RUN_DATE, encryption_key)

    raw_dfs = {
        f"raw.{table}": read_csv_folder(
            spark, get_landing_path(lake, table), df.columns, EXPORT_DIALECT
        )
        for table, df in source_dfs.items()
    }
    tables = [f"bronze.{table}" for table in source_dfs]
    tables += ["silver.clientes", "silver.vendedores", f"gold.{SUMMARY_TABLE}"]
    table_dfs = {table: lake.read(table) for table in tables}
    return union_by_name(
        [_count_table_rows(table, df) for table, df in (raw_dfs | table_dfs).items()]
    )


def _count_table_rows(qualified_name: str, df: DataFrame) -> DataFrame:
    layer, table_name = qualified_name.split(".")
    sale_count = coalesce(F.sum("qtd_vendas"), lit(0)) if layer == "gold" else lit(None)
    return df.agg(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(df.columns[0]).alias("distinct_ids"),
        sale_count.cast("long").alias("sale_count"),
    )
