"""Read CSV folders whose delimiter and header are not known in advance and may differ between files.

Each file's dialect is inferred from its first record, and Spark's CSV parser reads the files of each dialect.
Fields may contain line breaks, so Spark reads each file in a single task. Files too large for that, and files
with CRLF line endings, are split into records by :mod:`forecourt.sources.csv_ranges` for the same parser.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    from_csv,
    inline,
    isnotnull,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.functions import delimited
from forecourt.functions.columns import make_unique_names, named
from forecourt.operators.reshape import union_by_name
from forecourt.operators.sizing import estimate_size_bytes, coalesce_small_files
from forecourt.sources.csv_ranges import (
    LandedFolder,
    read_first_records,
    open_folder,
    read_records,
)
from forecourt.sources.landed_files import (
    LANDING_READ_OPTIONS,
    list_files,
    filter_data_files,
)

RAGGED = "_ragged"

# Default size limit for a file read by a single task. Override it per session with WHOLE_FILE_SETTING.
WHOLE_FILE_BYTES = 128 * 2**20
WHOLE_FILE_SETTING = "spark.forecourt.wholeFileBytes"

# Unlike a whole file, a byte range is held in memory, so it is smaller by this factor.
_RANGES_PER_WHOLE_FILE = 8
_UNPARSED = "_unparsed"


@dataclass(frozen=True)
class Dialect:
    """The format of a CSV file. Quotes are always escaped by doubling, and a backslash is a literal character.

    A record ends at LF, or in a ``crlf`` file also at CRLF. Any other CR is treated as data.
    """

    delimiter: str = ","
    header: bool = True
    crlf: bool = False

    @property
    def field_options(self) -> dict[str, str]:
        """Spark CSV parser options for splitting a record of this dialect into fields."""
        # With the default charToEscapeQuoteEscaping, the parser drops a NUL next to a quote.
        return {"sep": self.delimiter, "escape": '"', "charToEscapeQuoteEscaping": '"'}

    @property
    def reader_options(self) -> dict[str, object]:
        """Spark options for batch or streaming reads of whole files of this dialect."""
        record_options = {
            "header": self.header,
            "multiLine": True,
            "lineSep": "\r\n" if self.crlf else "\n",
        }
        return self.field_options | record_options | LANDING_READ_OPTIONS


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    dialect: Dialect | None = None,
    fallback_columns: Sequence[str] = (),
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read all records under ``folder`` as strings, flagging those with the wrong field count in ``_ragged``.

    Fields are mapped by position and empty ones are null. Without ``columns``, the names come from the
    most common header, or from ``fallback_columns`` if all files are empty. Passing both ``columns``
    and ``dialect`` skips inspecting each file's first record, and passing the folder's
    :func:`~forecourt.sources.landed_files.list_files` result as ``listing`` avoids listing it again.
    """
    listing = list_files(spark, folder) if listing is None else listing
    files = filter_data_files(listing, folder).select(
        col("_metadata.file_path").alias("file"), "length"
    )
    limit = int(spark.conf.get(WHOLE_FILE_SETTING, str(WHOLE_FILE_BYTES)))
    if (
        columns
        and dialect
        and not dialect.crlf
        and estimate_size_bytes(listing) <= limit
    ):
        return _read_whole_files(spark, folder, columns, dialect)

    arrow_folder = open_folder(listing, folder)
    if columns and dialect:
        groups = _group_files_by_dialect(
            files.withColumns(
                {name: lit(value) for name, value in vars(dialect).items()}
            )
        )
    else:
        groups = _group_files_by_dialect(
            _infer_dialects(_with_first_records(files, folder, arrow_folder), dialect)
        )
    columns = columns or _infer_column_names(groups) or fallback_columns
    if not columns:
        raise ValueError(
            f"The files in {folder} hold no record to take columns from; declare a schema"
        )

    dfs = []
    for group in groups:
        group_dialect = Dialect(group.delimiter, group.header, group.crlf)
        # With lineSep set to CRLF, Spark's reader would merge an LF-terminated line with the next record.
        if split_files := {
            file: size
            for file, size in group.files
            if arrow_folder and (size > limit or group.crlf)
        }:
            dfs.append(
                _read_split_files(
                    spark, arrow_folder, split_files, columns, group_dialect, limit
                )
            )
        if whole_files := {
            file: size for file, size in group.files if file not in split_files
        }:
            paths = list(whole_files) if split_files or len(groups) > 1 else None
            records = _read_whole_files(spark, folder, columns, group_dialect, paths)
            dfs.append(coalesce_small_files(records, sum(whole_files.values())))
    return (
        union_by_name(dfs)
        if dfs
        else _read_whole_files(spark, folder, columns, Dialect()).limit(0)
    )


def _with_first_records(
    files: DataFrame, folder: str, arrow_folder: LandedFolder | None
) -> DataFrame:
    """Add each file's first ``record``. Requires a full scan if only Hadoop supports the filesystem or codec."""
    if arrow_folder:
        return read_first_records(files, arrow_folder).dropna()
    lines = filter_data_files(
        files.sparkSession.read.options(**LANDING_READ_OPTIONS).text(
            folder, lineSep="\n"
        ),
        folder,
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    return (
        lines.filter(~col("value").isin("", "\r"))
        .select("_metadata.file_path", "_metadata.file_size", "value", position)
        .groupBy("file_path", "file_size")
        .agg(min_by("value", "place"))
        .toDF("file", "length", "record")
    )


def _infer_dialects(files: DataFrame, dialect: Dialect | None) -> DataFrame:
    """Infer each file's dialect and column names from its first ``record``."""
    line = delimited.remove_stray_quotes(regexp_replace("record", r"\r\z", ""))
    names = when(col("header"), col("fields")).otherwise(
        array_repeat(lit(""), F.size("fields"))
    )
    return (
        files.withColumn(
            "delimiter",
            lit(dialect.delimiter) if dialect else delimited.detect_delimiter(line),
        )
        .withColumn("fields", delimited.split_fields(line, col("delimiter")))
        .withColumn(
            "header",
            (
                lit(dialect.header)
                if dialect
                else delimited.looks_like_header(col("fields"))
            ),
        )
        .withColumns({"names": to_json(names), "crlf": col("record").endswith("\r")})
    )


def _group_files_by_dialect(files: DataFrame) -> list[Row]:
    """Collect one row per dialect with its ``files``: only the listing Spark holds for any scan, not file contents."""
    names = mode("names", deterministic=True) if "names" in files.columns else lit(None)
    file_list = collect_list(struct("file", "length"))
    return (
        files.groupBy("delimiter", "header", "crlf")
        .agg(file_list.alias("files"), names.alias("names"))
        .collect()
    )


def _infer_column_names(groups: list[Row]) -> list[str]:
    most_common = max(
        groups,
        key=lambda group: (group.header, len(group.files), group.names),
        default=None,
    )
    return make_unique_names(json.loads(most_common.names)) if most_common else []


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*columns, _UNPARSED]]
    )


def _read_whole_files(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    dialect: Dialect,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    reader = spark.read.options(
        **dialect.reader_options, columnNameOfCorruptRecord=_UNPARSED
    )
    records = filter_data_files(reader.csv(folder, _text_schema(columns)), folder)
    if paths:
        # Spark pushes this filter down to the file listing, so the other files are never opened.
        literals = ", ".join(f"string(X'{path.encode().hex()}')" for path in paths)
        records = records.filter(f"_metadata.file_path IN ({literals})")
    return records.select(*map(named, columns), isnotnull(_UNPARSED).alias(RAGGED))


def _read_split_files(
    spark: SparkSession,
    folder: LandedFolder,
    sizes: Mapping[str, int],
    columns: Sequence[str],
    dialect: Dialect,
    whole_file_bytes: int,
) -> DataFrame:
    range_bytes = max(whole_file_bytes // _RANGES_PER_WHOLE_FILE, 1)
    records = read_records(
        spark, folder, sizes, dialect.delimiter, dialect.header, range_bytes
    )
    line_ending = r"\r?\n\z" if dialect.crlf else r"\n\z"
    lines = records.select(
        regexp_replace("record", line_ending, "").alias("line")
    ).filter("line != ''")

    # from_csv treats U+FFFF as a record terminator, so swap it for a placeholder while parsing.
    terminator = lit("\uffff")
    placeholder = lit(uuid.uuid4().hex)
    options = dialect.field_options | {"columnNameOfCorruptRecord": _UNPARSED}
    parsed = from_csv(
        replace("line", terminator, placeholder), _text_schema(columns).toDDL(), options
    )
    fields = lines.select(inline(array(parsed)))
    restored = (
        replace(named(name), placeholder, terminator).alias(name) for name in columns
    )
    return fields.select(*restored, isnotnull(_UNPARSED).alias(RAGGED))


def audit_dialects(files: DataFrame, content_column: str) -> DataFrame:
    """Replace ``content_column``, which holds whole CSV files, with each file's dialect and record counts.

    A ragged record has a different number of fields than the file's first record. A file without
    records has no delimiter.
    """
    text = regexp_replace(named(content_column), r"\A\x{FEFF}", "")
    profiled = (
        files.withColumn("_text", text)
        .withColumn("_first", delimited.first_record(col("_text")))
        .withColumn(
            "_records",
            array_remove(split(delimited.mask_quoted(col("_text")), r"\r?\n"), ""),
        )
        .withColumn("_delimiter", delimited.detect_delimiter(col("_first")))
        .withColumn("_fields", delimited.split_fields(col("_first"), col("_delimiter")))
        .withColumn(
            "has_header",
            coalesce(delimited.looks_like_header(col("_fields")), lit(False)),
        )
        .withColumn("column_count", coalesce(array_size("_fields"), lit(0)))
    )
    ragged = F.filter(
        "_records",
        lambda record: delimited.count_occurrences(record, col("_delimiter")) + 1
        != col("column_count"),
    )
    return profiled.select(
        *(named(name) for name in files.columns if name != content_column),
        delimited.delimiter_name(col("_delimiter")).alias("delimiter"),
        "has_header",
        "column_count",
        (F.size("_records") - col("has_header").cast("long")).alias("data_records"),
        F.size(ragged).cast("long").alias("ragged_records"),
    )
