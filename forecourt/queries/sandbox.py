"""Shared query setup: the run date and a sandbox lake with the input tables attached."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.lake import INGEST_DATE, Lake
from forecourt.plans.daily import SCHEDULED_TIME
from forecourt.sources.dataset import SCHEMAS, load, table_path

# Date of the source snapshot; daily extracts start the following day.
RUN_DATE = date(2025, 7, 4)
RUN_TIME = datetime.combine(RUN_DATE, SCHEDULED_TIME)


def create_sandbox_lake(
    spark: SparkSession, data_dir: str, *tables: str, ingest_date: date | None = None
) -> Lake:
    """Create a sandbox lake where each ``layer.name`` in ``tables`` is backed by the matching table in ``data_dir``."""
    lake = Lake.sandbox(spark)
    ingest_date_exprs = (
        [f"DATE '{ingest_date}' AS {INGEST_DATE}"] if ingest_date else []
    )
    for table in tables:
        name = table.partition(".")[2]
        lake.attach(
            table, table_path(data_dir, name), SCHEMAS[name], ["*", *ingest_date_exprs]
        )
    return lake


def load_archived_objects(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load the archived objects for a landing folder, including marker and temporary files."""
    return load(spark, data_dir, "arquivos_raw").filter(
        col("caminho").startswith(f"{folder}/")
    )
