"""CSV exports to the landing zone: full snapshots, and incremental exports that track a high-water mark."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from forecourt.functions.columns import named
from forecourt.lake import Lake, validate_name
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.sources.csv_files import Dialect
from forecourt.sources.landed_files import FAST_GZIP_OPTIONS
from forecourt.storage import WrittenFiles

log = logging.getLogger(__name__)

EXPORT_DIALECT = Dialect(delimiter=",", header=True)
PROGRESS_TABLE = "control.export_progress"

_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so cap the size of each file.
    "maxRecordsPerFile": 1_000_000,
}


def get_landing_path(lake: Lake, table: str, *parts: str) -> str:
    """Return the landing folder of ``table``, or a path inside it."""
    return lake.folder("raw", validate_name(table), *parts)


def export_snapshot(
    lake: Lake, df: DataFrame, table: str, stamp: datetime, compressed: bool = False
) -> WrittenFiles:
    """Export all of ``df`` as a batch named after ``stamp``, overwriting only a batch with the same name.

    A naive ``stamp`` is treated as UTC. If reading fails, nothing is exported.
    With ``compressed``, the CSV files are gzipped.
    """
    utc_stamp = stamp.astimezone(UTC) if stamp.tzinfo else stamp
    return _write_landing_csv(
        ensure_min_parallelism(df),
        get_landing_path(lake, table, utc_stamp.strftime("%Y%m%dT%H%M%S")),
        compressed,
    )


def _write_landing_csv(
    df: DataFrame, path: str, compressed: bool = False
) -> WrittenFiles:
    log.info("Landing %s", path)
    options = _EXPORT_OPTIONS | (FAST_GZIP_OPTIONS if compressed else {})
    # Without quoting, a null in a single-column table becomes an empty line, which readers skip.
    return WrittenFiles(df, path, "csv", quoteAll=len(df.columns) == 1, **options)


@dataclass(frozen=True)
class Increment:
    """The run number and output files of one incremental export."""

    run_number: int
    batch: WrittenFiles


def export_increment(
    lake: Lake, df: DataFrame, table: str, time_column: str, cutoff: datetime
) -> Increment:
    """Export the rows whose ``time_column`` is at or after the last saved cutoff and before ``cutoff``.

    The first run has no lower bound and includes rows with a null timestamp. The cutoff is saved only
    after the batch is complete. Batches are named by run number, so retrying an interrupted run
    overwrites its partial output and creates no duplicates.
    """
    upper_bound = lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))
    last_run, last_cutoff_micros = _read_export_progress(lake, table)
    timestamp = named(time_column)
    if last_cutoff_micros is None:
        in_range = timestamp.isNull() | (timestamp < upper_bound)
    else:
        in_range = (timestamp >= timestamp_micros(lit(last_cutoff_micros))) & (
            timestamp < upper_bound
        )

    run_number = last_run + 1
    batch = _write_landing_csv(
        df.filter(in_range), get_landing_path(lake, table, f"run-{run_number:06d}")
    )
    progress_df = lake.spark.range(0, 1, 1, 1).select(
        lit(table).alias("table_name"),
        lit(run_number).alias("run_number"),
        upper_bound.alias("cutoff"),
    )
    lake.write(progress_df, PROGRESS_TABLE, mode="append")
    return Increment(run_number, batch)


def _read_export_progress(lake: Lake, table: str) -> tuple[int, int | None]:
    """Return the number of completed runs and their maximum cutoff in epoch microseconds."""
    if not lake.exists(PROGRESS_TABLE):
        return 0, None
    runs = lake.read(PROGRESS_TABLE).filter(col("table_name") == table)
    last_run, cutoff_micros = runs.agg(
        F.max("run_number"), unix_micros(F.max("cutoff"))
    ).first()
    return last_run or 0, cutoff_micros
