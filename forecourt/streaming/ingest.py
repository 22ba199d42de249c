"""Bronze ingestion that processes each landed CSV file exactly once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, substr, url_decode
from pyspark.sql.types import StructType

from forecourt.lake import INGEST_DATE, Lake
from forecourt.operators.protect import encrypt_columns
from forecourt.sources.csv_files import Dialect
from forecourt.sources.export import EXPORT_DIALECT
from forecourt.sources.landed_files import filter_data_files
from forecourt.storage import WrittenFiles, qualify_path
from forecourt.streaming.runner import create_available_now_writer

SOURCE_FILE = "caminho"

# By default Spark silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def ingest_new_files(
    lake: Lake,
    folder: str,
    table: str,
    schema: StructType,
    run_date: date,
    *,
    dialect: Dialect = EXPORT_DIALECT,
    encrypt: Sequence[str] = (),
    key: bytes | None = None,
    discard: Sequence[WrittenFiles] = (),
) -> DataFrame:
    """Append unprocessed files under ``folder`` to ``bronze.<table>`` and return the table.

    Each row records its source path in ``caminho``, starting at the landing folder's name. ``discard``
    lists batches that the caller exported to ``folder``, to be deleted once their rows are written.
    Only files written by those exports are deleted, all of which existed before the stream started.
    """
    folder = qualify_path(lake.spark, folder)
    for batch in discard:
        subpath = batch.path.removeprefix(folder + "/")
        if subpath == batch.path or any(
            segment.startswith(("_", ".")) for segment in subpath.split("/")
        ):
            raise ValueError(
                f"{batch.path} is not read from {folder}, so it may not be discarded"
            )

    raw_df = lake.spark.readStream.options(
        **dialect.reader_options, maxFileAge=_MAX_FILE_AGE
    ).csv(folder, schema)
    raw_df = filter_data_files(raw_df, folder)
    bronze_df = raw_df.select(
        _relative_path(folder).alias(SOURCE_FILE), "*", lit(run_date).alias(INGEST_DATE)
    )
    if encrypt:
        bronze_df = encrypt_columns(bronze_df, encrypt, key)

    target = f"bronze.{table}"
    writer = (
        create_available_now_writer(lake, bronze_df, target)
        .format(lake.table_format)
        .partitionBy(INGEST_DATE)
    )
    writer.toTable(lake.writable_name(target)).awaitTermination()
    for batch in discard:
        batch.remove()
    return lake.refresh(target)


def _relative_path(folder: str) -> Column:
    # The path is percent-encoded but, unlike in form encoding, a plus sign is literal.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return substr(replace(path, lit(":///"), lit(":/")), lit(folder.rindex("/") + 2))
