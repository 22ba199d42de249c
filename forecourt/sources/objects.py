"""Restore archived objects, stored one per row, as files with their original names."""

from functools import partial
from itertools import batched

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    conv,
    format_string,
    length,
    raise_error,
    sha2,
    split,
    substring,
    when,
)

from forecourt import storage
from forecourt.session import run_concurrently

_RENAME_BATCH_SIZE = 1_000


def restore_objects(objects: DataFrame, folder: str) -> None:
    """Write each row of ``objects`` (relative path, UTF-8 content) as a file under ``folder``.

    A path with a trailing slash is a folder. Executors write the content byte for byte, and task
    retries are idempotent.
    """
    target = storage.qualify_path(objects.sparkSession, folder)
    storage.make_folder(objects.sparkSession, target)
    traversal_error = raise_error(
        format_string("The object path %s leads out of the landing folder", "path")
    )
    safe_path = when(
        array_contains(split("path", "/"), ".."), traversal_error
    ).otherwise(col("path"))
    files = objects.toDF("path", "content").withColumn("path", safe_path)
    if arrow_location := storage.get_arrow_filesystem(target):
        _write_directly(files, *arrow_location)
    else:
        _write_and_rename(files, target)


def _write_directly(files: DataFrame, filesystem: fs.FileSystem, root: str) -> None:
    # Nested so that it is pickled by value and executors do not need this library installed.
    def write_files(batches):
        created_folders = set()
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                parent, _, name = f"{root}/{path}".rpartition("/")
                if parent not in created_folders:
                    filesystem.create_dir(parent)
                    created_folders.add(parent)
                if name:
                    with filesystem.open_output_stream(
                        f"{parent}/{name}", compression=None
                    ) as file:
                        file.write(content.as_buffer() or b"")
            yield batch.slice(0, 0)

    files.mapInArrow(write_files, files.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_and_rename(files: DataFrame, folder: str) -> None:
    """Stage each object separately and then rename it, because Spark's writers cannot set file names."""
    spark = files.sparkSession
    files = files.withColumn("object", when(col("content") != "", sha2("path", 256)))
    with storage.OwnedFolder.fresh(spark, "_restoring", folder) as staging:
        _stage_objects(files.dropna(subset="object"), staging)

        def commit_object(row: Row) -> None:
            target = storage.join_path(folder, row.path)
            if row.path.endswith("/"):
                storage.make_folder(spark, target)
            elif row.object is None:
                storage.make_empty_file(spark, target)
            else:
                staging.hand_over(f"object={row.object}/part-*", target)

        for rows in batched(
            files.select("path", "object").toLocalIterator(), _RENAME_BATCH_SIZE
        ):
            run_concurrently(spark, [partial(commit_object, row) for row in rows])


def _stage_objects(files: DataFrame, staging: storage.OwnedFolder) -> None:
    """Write one partition per ``object``. The text writer always appends ``lineSep``, so set it to the last byte."""
    content = col("content").cast("binary")
    body = substring(content, 1, length(content) - 1).alias("body")
    last_byte = (
        conv(F.hex(substring(content, -1, 1)), 16, 10).cast("int").alias("last_byte")
    )
    bodies = staging.materialize(
        files.select("object", body, last_byte), partition_by=["last_byte"]
    )
    for (byte,) in bodies.select("last_byte").distinct().collect():
        partition_df = bodies.filter(col("last_byte") == byte).select(
            "object", col("body").cast("string")
        )
        writer = (
            partition_df.write.mode("append")
            .partitionBy("object")
            .option("encoding", "ISO-8859-1")
        )
        writer.text(staging.path, lineSep=chr(byte))
