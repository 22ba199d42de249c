"""List the data files in landing folders, detect their format, and read them."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from forecourt import storage
from forecourt.functions.columns import named
from forecourt.operators.conform import FAILED_COLUMNS, as_schema, conform_types
from forecourt.operators.sizing import estimate_size_bytes, coalesce_small_files
from forecourt.sources.csv_files import RAGGED, Dialect, read_csv_folder
from forecourt.sources.json_files import CORRUPT_RECORD, read_json_lines
from forecourt.sources.landed_files import (
    LANDING_READ_OPTIONS,
    is_data_file,
    list_files,
    filter_data_files,
)
from forecourt.sources.xml_files import detect_row_tag

log = logging.getLogger(__name__)

MALFORMED = "malformed"

_COMPRESSION_SUFFIX = r"\.(?:gz|bz2|snappy|zst)\z"
# Suffixes that differ from their Spark format name.
_FORMAT_BY_SUFFIX = {
    "txt": "text",
    "log": "text",
    "tsv": "csv",
    "jsonl": "json",
    "ndjson": "json",
}


def extract_format_suffix(path: Column) -> Column:
    """Return the lowercase file suffix, ignoring one compression suffix, or ``unknown`` if there is none."""
    file_name = regexp_replace(
        lower(substring_index(path, "/", -1)), _COMPRESSION_SUFFIX, ""
    )
    return coalesce(
        nullif(regexp_extract(file_name, r"\.([^.]*)\z", 1), lit("")), lit("unknown")
    )


def summarize_folders(manifest: DataFrame) -> DataFrame:
    """Report whether each top-level folder can be ingested, given a manifest of relative ``path`` and ``bytes``.

    ``status`` is ``empty`` if there are no data files, ``mixed`` if there are several formats, and otherwise ``ok``.
    """
    path = col("path")
    format_stats = manifest.groupBy(
        when(path.contains("/"), substring_index(path, "/", 1))
        .otherwise("")
        .alias("folder"),
        when(is_data_file(path), extract_format_suffix(path)).alias("format"),
    ).agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    is_data = isnotnull("format")
    format_count = count("format")
    return format_stats.groupBy("folder").agg(
        F.sum(when(is_data, col("files")).otherwise(0)).alias("data_files"),
        F.sum(when(~is_data, col("files")).otherwise(0)).alias("skipped_files"),
        F.sum(when(is_data, col("bytes")).otherwise(0)).alias("data_bytes"),
        array_join(sort_array(collect_list("format")), ",").alias("formats"),
        when(format_count == 0, "empty")
        .when(format_count == 1, "ok")
        .otherwise("mixed")
        .alias("status"),
    )


def list_landed_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """List the data files currently in the given landing folders as ``folder``, relative ``path`` and ``bytes``.

    Marker, hidden and empty files contain no records and are excluded. Missing folders are skipped.
    """
    root = storage.qualify_path(spark, root)
    existing_folders = [
        path
        for name in folders
        if storage.exists(spark, path := storage.join_path(root, name))
    ]
    files = list_files(spark, existing_folders)
    path = substr("path", lit(len(root) + 2))
    listing = files.select(substring_index(path, "/", 1), path, "length").toDF(
        "folder", "path", "bytes"
    )
    return listing.filter(is_data_file(col("path")))


def inspect_folder(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Return the Spark format and file listing of ``folder``. Raises if it is missing, empty or mixes formats."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"The landing folder {folder} does not exist")
    listing = list_files(spark, folder)
    formats = _sample_formats(filter_data_files(listing, folder))
    if not formats and (empty_files := listing.inputFiles()):
        # Scans skip empty files, so they determine the format only when there are no other files.
        formats = _sample_formats(
            spark.createDataFrame(pa.table({"path": empty_files}))
        )
    if not formats:
        raise ValueError(f"The landing folder {folder} has no data file")
    if len(formats) > 1:
        raise ValueError(
            f"The landing folder {folder} mixes formats, such as {' and '.join(formats)}"
        )
    if formats == ["unknown"]:
        raise ValueError(
            f"The files in {folder} have no suffix to tell their format by"
        )
    return formats[0], listing


def _sample_formats(files: DataFrame) -> list[str]:
    """Return up to two distinct file formats, which is enough to detect a mixed folder."""
    formats = files.select(extract_format_suffix(col("path")).alias("format")).replace(
        _FORMAT_BY_SUFFIX
    )
    return sorted(row.format for row in formats.distinct().take(2))


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    dialect: Dialect | None = None,
    *,
    row_tag: str | None = None,
    usual_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all records under ``folder`` recursively, detecting the format from the file suffixes.

    Without ``schema``, CSV and XML values stay strings and other formats keep their own types. With
    it, the result has those columns plus ``malformed``, which flags nonconforming records; CSV fields
    are matched by position and others by name. ``dialect`` reads the files as CSV in that dialect,
    and ``usual_columns`` is the fallback if all CSV files are empty. ``row_tag`` names the XML element
    that holds a record; it is required if the root elements have children with different tags.
    """
    file_format, listing = ("csv", None) if dialect else inspect_folder(spark, folder)
    log.info("Reading %s as %s", folder, file_format)
    schema = as_schema(schema) if schema else None
    if file_format != "csv":
        records = _read_self_describing(listing, folder, file_format, row_tag)
        records = coalesce_small_files(records, estimate_size_bytes(listing))
    elif schema:
        records = read_csv_folder(spark, folder, schema.names, dialect, listing=listing)
        records = _strip_trailing_cr(records, schema)
    else:
        records = read_csv_folder(spark, folder, None, dialect, usual_columns, listing)
    return _apply_schema(records, schema) if schema else records.drop(RAGGED)


def _strip_trailing_cr(records: DataFrame, schema: StructType) -> DataFrame:
    """Strip trailing carriage returns from non-string columns. They come from CRLF lines in an LF-delimited file."""
    non_string_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    if schema.names[0] in non_string_columns:
        is_blank_line = named(non_string_columns[0]).eqNullSafe("\r") & (
            concat_ws("", *map(named, schema.names)) == "\r"
        )
        records = records.filter(~is_blank_line)
    return records.withColumns(
        {name: rtrim(named(name), lit("\r")) for name in non_string_columns}
    )


def _apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    existing_columns = {name.lower() for name in records.columns}
    if RAGGED not in existing_columns:
        records = records.withColumn(
            RAGGED,
            (
                isnotnull(CORRUPT_RECORD)
                if CORRUPT_RECORD in existing_columns
                else lit(False)
            ),
        )
    schema_columns = [
        (named(name) if name.lower() in existing_columns else lit(None)).alias(name)
        for name in schema.names
    ]
    typed_df = conform_types(records.select(*schema_columns, RAGGED), schema)
    return typed_df.select(
        *map(named, schema.names),
        (col(RAGGED) | (col(FAILED_COLUMNS) != "")).alias(MALFORMED),
    )


def _read_self_describing(
    listing: DataFrame, folder: str, file_format: str, row_tag: str | None
) -> DataFrame:
    spark = listing.sparkSession
    if file_format == "json":
        return read_json_lines(spark, folder)
    if file_format == "xml":
        row_tag = row_tag or detect_row_tag(listing, folder)
        options = {
            "rowTag": row_tag,
            "inferSchema": False,
            "ignoreSurroundingSpaces": False,
        }
    else:
        options = {"mergeSchema": True}
    return filter_data_files(
        spark.read.format(file_format)
        .options(**LANDING_READ_OPTIONS, **options)
        .load(folder),
        folder,
    )
