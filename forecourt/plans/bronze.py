"""Bronze ingestion: load landing files into tables, adding the ingest date and encrypting sensitive columns."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from forecourt.functions.columns import parse_name_list
from forecourt.lake import BASE_SUFFIX, INGEST_DATE, RECENT_SUFFIX, Lake
from forecourt.network import TABLES
from forecourt.operators.protect import encrypt_columns, rekey_columns
from forecourt.plans.keyed import compact
from forecourt.sources.csv_files import RAGGED, Dialect, read_csv_folder
from forecourt.sources.export import EXPORT_DIALECT
from forecourt.sources.json_files import CORRUPT_RECORD
from forecourt.sources.landing import read_landing

REPLACE_DAY = "replace_day"


def run_bronze(
    lake: Lake,
    folder: str,
    table: str,
    *,
    schema: StructType | str | None = None,
    dialect: Dialect | None = None,
    row_tag: str | None = None,
    **storing: object,
) -> DataFrame:
    """Ingest every data file under ``folder`` into ``bronze.<table>`` and return the stored table.

    Format, delimiter and header are detected unless ``dialect`` is given; see
    :func:`~forecourt.sources.landing.read_landing` for ``schema`` and ``row_tag``, and :func:`write_bronze`
    for the other arguments. If all files are empty, zero rows are written to an existing or declared table.
    """
    default_columns = _get_default_columns(lake, table)
    landing_df = read_landing(
        lake.spark,
        folder,
        schema,
        dialect,
        row_tag=row_tag,
        usual_columns=default_columns,
    )
    return write_bronze(lake, landing_df, table, **storing)


def _get_default_columns(lake: Lake, table: str) -> list[str]:
    if lake.exists(f"bronze.{table}"):
        return lake.read(f"bronze.{table}").drop(INGEST_DATE).columns
    return TABLES[table].schema.names if table in TABLES else []


def ingest_export(
    lake: Lake, batch_path: str, table: str, columns: Sequence[str], **storing: object
) -> DataFrame:
    """Ingest the CSV export of ``columns`` at ``batch_path``; see :func:`write_bronze` for write options."""
    # Exports write every field, so a record with too few or too many fields indicates corruption.
    is_well_formed = assert_true(
        ~col(RAGGED), f"A file in {batch_path} is damaged"
    ).isNull()
    landing_df = (
        read_csv_folder(lake.spark, batch_path, columns, EXPORT_DIALECT)
        .filter(is_well_formed)
        .drop(RAGGED)
    )
    return write_bronze(lake, landing_df, table, **storing)


def write_bronze(
    lake: Lake,
    rows: DataFrame,
    table: str,
    *,
    encrypt: str | Sequence[str] = (),
    key: bytes | None = None,
    external: bool = False,
    run_date: date | None = None,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = INGEST_DATE,
) -> DataFrame:
    """Write ``rows`` to bronze with ``dt_ingest`` set to ``run_date``, which defaults to today in UTC.

    The ``encrypt`` columns are encrypted with ``key`` before anything is written. ``mode`` is either a Spark
    save mode (``overwrite`` replaces the whole table) or ``replace_day``, which overwrites only that day.
    ``partition_by`` defaults to the ingest date; pass other columns, or ``None`` for no partitioning.
    """
    run_date = run_date or datetime.now(UTC).date()
    partition_columns = parse_name_list(partition_by)
    if set(partition_columns) & set(parse_name_list(encrypt)):
        raise ValueError(
            "An encrypted column differs in every row, so a table cannot be partitioned by it"
        )
    if mode == REPLACE_DAY and partition_columns != [INGEST_DATE]:
        raise ValueError(
            f"Only a table partitioned by {INGEST_DATE} can have one day replaced"
        )
    if encrypt:
        # Corrupt records may contain sensitive values, so encrypt them too.
        corrupt_record_columns = (
            [CORRUPT_RECORD] if CORRUPT_RECORD in rows.columns else []
        )
        rows = encrypt_columns(
            rows, [*parse_name_list(encrypt), *corrupt_record_columns], key
        )
    if mode == REPLACE_DAY:
        return lake.write_partition(
            rows, f"bronze.{table}", INGEST_DATE, run_date, external=external
        )
    bronze_df = rows.withColumn(INGEST_DATE, lit(run_date))
    if set(partition_columns) - {INGEST_DATE}:
        bronze_df = bronze_df.hint("rebalance", *partition_columns)
    return lake.write(
        bronze_df,
        f"bronze.{table}",
        mode=mode,
        partition_by=partition_columns,
        external=external,
    )


def write_deliveries(
    lake: Lake,
    rows: DataFrame,
    table: str,
    date_column: str,
    *,
    external: bool = False,
    mode: str = "overwrite",
) -> DataFrame:
    """Write multiple days to ``bronze.<table>``, using ``date_column`` as the ``dt_ingest`` partition column."""
    # Without the rebalance, every task would write a small file to every date partition.
    bronze_df = rows.withColumnRenamed(date_column, INGEST_DATE).hint(
        "rebalance", INGEST_DATE
    )
    return lake.write(
        bronze_df,
        f"bronze.{table}",
        mode=mode,
        partition_by=[INGEST_DATE],
        external=external,
    )


def rotate_key(
    lake: Lake, table: str, columns: str | Sequence[str], old_key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt ``columns`` of a table in any layer, without reading the source or persisting plaintext.

    The table is replaced only once the re-encrypted copy is complete, so a failure leaves it unchanged.
    """
    if lake.exists(table + RECENT_SUFFIX) and lake.exists(table + BASE_SUFFIX):
        compact(lake, table)
        rotate_key(lake, table + BASE_SUFFIX, columns, old_key, new_key)
        return lake.read(table)
    rekeyed_df = rekey_columns(
        lake.read(table), parse_name_list(columns), old_key, new_key
    )
    if lake.describe(table).get("partition_columns"):
        return lake.overwrite_partitions(rekeyed_df, table)
    return lake.replace(rekeyed_df, table)
