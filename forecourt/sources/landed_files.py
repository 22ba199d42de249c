"""Data file discovery and read/write options for landing folders."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from forecourt.storage import qualify_path

# Read recursively and bypass checksums. On a mounted disk, Hadoop would look for a checksum file next
# to each data file and fail on names that contain a colon, such as a time of day.
LANDING_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Write options for short-lived text files. Gzip is not splittable, so limit the records per file.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def list_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """List files recursively. The listing is computed once, and files are opened only if ``content`` is read."""
    return spark.read.options(**LANDING_READ_OPTIONS).format("binaryFile").load(folders)


def is_data_file(path: Column) -> Column:
    """Return false for folder placeholders and for paths with a segment that starts with ``_`` or a dot."""
    return ~path.rlike(r"(?:\A|/)[_.]|/\z")


def filter_data_files(df: DataFrame, folder: str) -> DataFrame:
    """Filter out hidden files that Spark still reads because it treats names like ``_attempt=1`` as partitions."""
    path = col("_metadata.file_path")
    depth = len(re.split("/+", qualify_path(df.sparkSession, folder)))
    relative_path = regexp_replace(path, rf"\A(?:[^/]*/+){{{depth}}}", "")
    return df.filter(~path.contains("=") | is_data_file(relative_path))
