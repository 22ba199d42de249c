"""Path utilities for Hadoop-compatible filesystems, and scratch space that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, SparkSession


def join_path(base: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([base.rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders directly under ``path``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return filesystem.globStatus(hadoop_path) or []


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a file at any depth, ignoring marker and hidden files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)

    def has_file(parent) -> bool:
        visible_entries = (
            entry
            for entry in filesystem.listStatus(parent)
            if entry.getPath().getName()[0] not in "_."
        )
        return any(
            entry.isFile() or has_file(entry.getPath()) for entry in visible_entries
        )

    return filesystem.exists(hadoop_path) and has_file(hadoop_path)


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return when Spark last finished writing the folder, in epoch milliseconds, or ``None`` if it never did."""
    markers = _glob(spark, folder, "{_SUCCESS,_spark_metadata}")
    return max((marker.getModificationTime() for marker in markers), default=None)


def get_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str] | None:
    """Return the Arrow filesystem and path that Python tasks use to access an existing, qualified folder.

    Returns ``None`` if Arrow lacks the connector or credentials. A ``file:`` folder must be mounted on every node.
    """
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    try:
        filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        return (
            (filesystem, root)
            if filesystem.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (ArrowException, OSError):
        return None


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, which the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


class OwnedFolder:
    """A folder created by the current run. The library only ever deletes these and :class:`WrittenFiles`.

    Create one with :meth:`fresh`. When used as a context manager, it is removed on exit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = qualify_path(spark, path)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str, parent: str | None = None) -> Self:
        """Allocate a uniquely named folder, in the shared scratch space by default."""
        return cls(
            spark,
            join_path(parent or get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}"),
        )

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to this folder as Parquet and read it back.

        This truncates lineage in a way that survives executor loss. It also gives the optimizer
        accurate size statistics, so the data is broadcast only when it really is small.
        """
        path = join_path(self.path, uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def hand_over(self, pattern: str, target: str) -> None:
        """Move the single file matching ``pattern`` from this folder to its permanent location, ``target``."""
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, target)
        (source_file,) = _glob(self._spark, self.path, pattern)
        if not (
            filesystem.mkdirs(hadoop_path.getParent())
            and filesystem.rename(source_file.getPath(), hadoop_path)
        ):
            raise OSError(f"Could not create {target}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        if filesystem.exists(hadoop_path) and not filesystem.delete(hadoop_path, True):
            raise OSError(f"Could not remove {self.path}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


class WrittenFiles:
    """The output files of a single write by this run, in a folder that other processes can read and add to."""

    def __init__(self, df: DataFrame, path: str, file_format: str, **options: object):
        """Overwrite ``path`` with ``df``. If reading ``df`` fails, the existing content is preserved."""
        self._spark = df.sparkSession
        self.path = qualify_path(df.sparkSession, path)
        with ExitStack() as cleanup:
            if exists(self._spark, path):
                staging = OwnedFolder.fresh(
                    self._spark, "_staging", self.path.rpartition("/")[0]
                )
                renamed_df = df.toDF(
                    *(f"_{position}" for position in range(len(df.columns)))
                )
                df = (
                    cleanup.enter_context(staging)
                    .materialize(renamed_df)
                    .toDF(*df.columns)
                )
            df.write.format(file_format).options(**options).mode("overwrite").save(path)
        # All part file names from one write share a UUID, and Spark always writes the first part file.
        first_file = (
            _glob(self._spark, self.path, "part-00000-*-c000*")[0].getPath().getName()
        )
        self._pattern = f"{{_SUCCESS,part-*-{first_file.removeprefix('part-00000-').rpartition('-')[0]}-*}}"

    def remove(self) -> None:
        """Delete the written files, and the folder too if it is left empty."""
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        for file in _glob(self._spark, self.path, self._pattern):
            if not filesystem.delete(file.getPath(), False):
                raise OSError(f"Could not remove {file.getPath()}")
        if filesystem.exists(hadoop_path) and not filesystem.listStatus(hadoop_path):
            filesystem.delete(hadoop_path, False)


_JOB_SCRATCH: ContextVar[OwnedFolder | None] = ContextVar("job_scratch", default=None)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[OwnedFolder]:
    """Store all :func:`materialize` output from the ``with`` block in one folder that is removed on exit.

    Intended for jobs that write their results before the block exits.
    """
    with OwnedFolder.fresh(spark, "job") as folder:
        token = _JOB_SCRATCH.set(folder)
        try:
            yield folder
        finally:
            _JOB_SCRATCH.reset(token)


def create_result_folder(spark: SparkSession, prefix: str = "result") -> OwnedFolder:
    """Return a new folder that is removed with the enclosing :func:`job_scratch`, or kept if there is none."""
    job_folder = _JOB_SCRATCH.get()
    return OwnedFolder.fresh(spark, prefix, job_folder and job_folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` using :func:`create_result_folder`, so it stays readable after the calling function returns."""
    return create_result_folder(df.sparkSession).materialize(df)
