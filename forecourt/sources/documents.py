"""Bulk loads from JSON documents of the form ``{"table": [[value, ...], ...], ...}``, or from JSON Lines.

Values map to columns by position. A row that violates its table's schema is rejected individually,
while a malformed document is rejected in full.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_values,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from forecourt.functions.columns import quote_identifier
from forecourt.functions.parsing import parse_as, parse_json
from forecourt.lake import Lake
from forecourt.metadata import ColumnSpec, TableSpec
from forecourt.operators.reshape import union_by_name
from forecourt.operators.sizing import estimate_size_bytes, coalesce_small_files
from forecourt.session import run_concurrently
from forecourt.sources.landed_files import LANDING_READ_OPTIONS, filter_data_files
from forecourt.storage import OwnedFolder, join_path

REJECTS_TABLE = "quarantine.source_load"

_ROW_SCHEMA = ArrayType(StringType())
_DOCUMENT_SCHEMA = MapType(StringType(), ArrayType(_ROW_SCHEMA))
# Captures everything up to the next number outside a string, then that number if it ends an array element.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty JSON file under ``folder`` as one row with ``source`` and ``document`` columns."""
    files = filter_data_files(
        spark.read.options(**LANDING_READ_OPTIONS).text(folder, wholetext=True), folder
    )
    documents = files.select(
        col("_metadata.file_path").alias("source"), col("value").alias("document")
    )
    return coalesce_small_files(documents, estimate_size_bytes(files))


def create_table(lake: Lake, table: TableSpec) -> None:
    """Create ``source.<table>`` if it does not exist. Spark enforces its length limits and defaults on every insert."""
    columns_ddl = ", ".join(
        f"{quote_identifier(column.name)} {column.spark_declaration}"
        for column in table.columns
    )
    table_name = lake.writable_name(f"source.{table.name}")
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING {lake.table_format}"
    )


def validate_documents(
    documents: DataFrame, tables: Mapping[str, TableSpec]
) -> DataFrame:
    """Explode ``source`` and ``document`` into rows, each with a rejection ``reason`` that is null if valid.

    The reason is the first match among ``bad_document``, ``unknown_table``, ``too_many_values``,
    ``bad_value`` and ``too_long``; for the last two, ``column_name`` is the first invalid column.
    """
    # A single task parses each document, so rebalance to validate and write a large one's rows in parallel.
    return _with_validation_errors(
        _explode_documents(documents).hint("rebalance", "source", "row_position"),
        tables,
    )


def validate_lines(
    spark: SparkSession, folder: str, tables: Mapping[str, TableSpec]
) -> DataFrame:
    """Like :func:`validate_documents`, but for files under ``<folder>/<table>`` with one JSON array per line.

    These files are splittable at any size. A line that is not a JSON array of values is a ``bad_document``.
    """

    def read_table_lines(table: str) -> DataFrame:
        path = join_path(folder, table)
        lines = filter_data_files(
            spark.read.options(**LANDING_READ_OPTIONS).text(path, lineSep="\n"), path
        )
        return lines.select(
            col("_metadata.file_path").alias("source"),
            lit(table).alias("table_name"),
            "value",
        )

    lines = union_by_name([read_table_lines(table) for table in tables]).filter(
        col("value").rlike(r"\S")
    )
    parsed_df = lines.withColumn(
        "values", parse_json(_quote_json_numbers("value"), _ROW_SCHEMA)
    )
    error_columns = {
        "bad_document": when(isnull("values"), col("value")),
        "row_position": lit(None).cast("int"),
    }
    return _with_validation_errors(
        parsed_df.withColumns(error_columns).drop("value"), tables
    )


def _with_validation_errors(
    df: DataFrame, tables: Mapping[str, TableSpec]
) -> DataFrame:
    error = when(isnotnull("bad_document"), _build_error_struct("bad_document"))
    for table in tables.values():
        error = error.when(col("table_name") == table.name, _validate_row(table))
    return (
        df.withColumn("fault", error.otherwise(_build_error_struct("unknown_table")))
        .select("*", "fault.*")
        .drop("fault")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows :func:`validate_documents` rejected, with the values or full document as ``original_text``."""
    original_text = coalesce("bad_document", to_json("values")).alias("original_text")
    return validated_df.filter(isnotnull("reason")).select(
        "source", "table_name", "row_position", "reason", "column_name", original_text
    )


def load_documents(
    lake: Lake,
    documents: DataFrame,
    tables: Mapping[str, TableSpec],
    *,
    load_time: datetime | None = None,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Create the declared source tables, append the documents' valid rows, and quarantine the rest.

    Missing trailing values take their column defaults, with ``load_time`` as the current time.
    ``overwrite`` replaces the existing rows instead, which makes the load safe to rerun. Returns the tables.
    """
    return _load(
        lake, validate_documents(documents, tables), tables, load_time, overwrite
    )


def load_lines(
    lake: Lake,
    folder: str,
    tables: Mapping[str, TableSpec],
    *,
    load_time: datetime | None = None,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Like :func:`load_documents`, but for the files :func:`validate_lines` reads. Each table must have a folder."""
    return _load(
        lake, validate_lines(lake.spark, folder, tables), tables, load_time, overwrite
    )


def _load(
    lake: Lake,
    validated_df: DataFrame,
    tables: Mapping[str, TableSpec],
    load_time: datetime | None,
    overwrite: bool,
) -> dict[str, DataFrame]:
    load_time = load_time or datetime.now(UTC)
    with OwnedFolder.fresh(lake.spark, "documents") as scratch:
        # Stage by target table so the input is parsed once and each table reads only its own valid rows.
        validated_df = validated_df.withColumn(
            "target", when(isnull("reason"), col("table_name"))
        )
        staged_df = scratch.materialize(validated_df, partition_by=["target"])

        def load_table(table: TableSpec) -> None:
            create_table(lake, table)
            values = (
                _parse_value(position, column, load_time)
                for position, column in enumerate(table.columns)
            )
            valid_df = staged_df.filter(col("target") == table.name).select(*values)
            valid_df.write.insertInto(lake.full_name(f"source.{table.name}"), overwrite)

        rejected_df = get_rejected_rows(staged_df.filter(isnull("target")))
        write_rejects = partial(
            lake.write,
            rejected_df,
            REJECTS_TABLE,
            mode="overwrite" if overwrite else "append",
        )
        run_concurrently(
            lake.spark,
            [*(partial(load_table, table) for table in tables.values()), write_rejects],
        )
    return {name: lake.read(f"source.{name}") for name in tables}


def _quote_json_numbers(column: str) -> Column:
    """Quote numbers to preserve their exact text; the JSON reader would turn 12345678.90 into 1.23456789E7."""
    return regexp_replace(column, _NEXT_NUMBER_PATTERN, '$1"$2"')


def _explode_documents(documents: DataFrame) -> DataFrame:
    parsed_df = documents.withColumn(
        "content", parse_json(_quote_json_numbers("document"), _DOCUMENT_SCHEMA)
    )
    has_null_rows = exists(
        map_values("content"), lambda rows: rows.isNull() | exists(rows, isnull)
    )
    is_valid = isnotnull("content") & ~has_null_rows
    per_table_df = parsed_df.select(
        "source",
        when(~is_valid, coalesce("document", lit(""))).alias("bad_document"),
        when(is_valid, col("content")).alias("content"),
    ).select(
        "source", "bad_document", explode_outer("content").alias("table_name", "rows")
    )
    return (
        per_table_df.select(
            "source",
            "bad_document",
            "table_name",
            posexplode_outer("rows").alias("index", "values"),
        )
        .filter(isnotnull("values") | isnotnull("bad_document"))
        .select(
            "source",
            "bad_document",
            "table_name",
            (col("index") + 1).alias("row_position"),
            "values",
        )
    )


def _build_error_struct(reason: str, column: str | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("column_name")
    )


def _validate_row(table: TableSpec) -> Column:
    error = when(
        size("values") > len(table.columns), _build_error_struct("too_many_values")
    )
    raw_values = [
        (column, get("values", position))
        for position, column in enumerate(table.columns)
    ]
    for column, raw_value in raw_values:
        if not isinstance(column.data_type, StringType):
            parse_failed = (
                raw_value.isNotNull() & parse_as(raw_value, column.data_type).isNull()
            )
            error = error.when(
                parse_failed, _build_error_struct("bad_value", column.name)
            )
    for column, raw_value in raw_values:
        if column.max_length is not None:
            error = error.when(
                length(raw_value) > column.max_length,
                _build_error_struct("too_long", column.name),
            )
    return error


def _parse_value(position: int, column: ColumnSpec, load_time: datetime) -> Column:
    raw_value = get("values", position)
    value = (
        raw_value
        if isinstance(column.data_type, StringType)
        else trim(raw_value).cast(column.data_type)
    )
    if column.default:
        now = lit(load_time if load_time.tzinfo else load_time.replace(tzinfo=UTC))
        default = now if column.defaults_to_now else expr(column.default)
        value = when(size("values") > position, value).otherwise(
            default.cast(column.data_type)
        )
    return value.alias(column.name)
