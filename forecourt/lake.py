"""Read, write and manage the tables of a layered data lake through the Spark catalog."""

import json
import logging
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import compress
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt import storage
from forecourt.functions.columns import quote_identifier
from forecourt.operators.evolve import merge_schemas
from forecourt.session import run_concurrently, scoped_settings

log = logging.getLogger(__name__)

LAYERS = ("source", "bronze", "silver", "gold", "quarantine", "control")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
INGEST_DATE = "dt_ingest"
BASE_SUFFIX, RECENT_SUFFIX = "_base", "_recent"

_SCHEMA_EVOLUTION_LAYERS = ("bronze", "gold")
_SLOTS = ("a", "b")
_LAYER_PLACEHOLDER = re.compile(r"\{(" + "|".join(LAYERS) + r")\}")
_time_zone_lock = threading.Lock()


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe as both a table name and a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


def _split_table_name(table: str) -> tuple[str, str]:
    layer, _, name = table.partition(".")
    if layer not in LAYERS:
        raise ValueError(
            f"{table!r} must be written as layer.name, with a layer among {', '.join(LAYERS)}"
        )
    return layer, validate_name(name).lower()


class BucketSpec(NamedTuple):
    """Bucketing spec: rows are hashed by ``column`` into ``count`` buckets so that joins on it avoid a shuffle."""

    column: str
    count: int

    @classmethod
    def of(cls, metadata: Mapping) -> Self | None:
        """Extract the bucket spec from :meth:`Lake.describe` output, or return ``None`` if the table is unbucketed."""
        return (
            cls(metadata["bucket_columns"][0], metadata["num_buckets"])
            if "num_buckets" in metadata
            else None
        )


class Lake:
    """A data lake with one catalog database per layer. Tables are addressed as ``"layer.name"``.

    ``root`` is the storage root for landed files, external tables and streaming checkpoints; without
    it, only managed tables in the session's warehouse can be written. ``prefix`` is prepended to each
    database name so that multiple lakes can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        prefix: str = "",
        catalog: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root) if root else None
        self.table_format = table_format
        self._prefix = prefix
        self._catalog = catalog
        self._known_layers: set[str] = set()
        self._creating_layer = threading.Lock()

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Self:
        """Create an empty lake with isolated databases in the shared scratch space."""
        return cls(
            spark,
            storage.OwnedFolder.fresh(spark, "lake").path,
            prefix=f"sandbox_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the storage root."""
        if self.root is None:
            raise ValueError(
                f"{'/'.join(parts)} needs a storage root, and this lake has none"
            )
        return storage.join_path(self.root, *parts)

    def full_name(self, table: str) -> str:
        """Return the qualified Spark SQL name of ``table``."""
        layer, name = _split_table_name(table)
        return f"{self._database(layer)}.{quote_identifier(name)}"

    def writable_name(self, table: str) -> str:
        """Return :meth:`full_name`, creating the layer's database if it does not exist."""
        layer, _ = _split_table_name(table)
        with self._creating_layer:
            if layer not in self._known_layers:
                location_clause = (
                    f" LOCATION {_quote_sql_string(self.folder('managed', layer))}"
                    if self.root
                    else ""
                )
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self._database(layer)}{location_clause}"
                )
                self._known_layers.add(layer)
        return self.full_name(table)

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def describe(self, table: str) -> dict:
        """Return the catalog metadata for ``table``, such as ``type``, ``location`` and ``partition_columns``."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
            ).first()[0]
        )

    def read(self, table: str) -> DataFrame:
        """Read ``table``. Spark raises ``AnalysisException`` if it does not exist."""
        return self.spark.table(self.full_name(table))

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Plan a Spark SQL query, replacing ``{bronze}``, ``{silver}``, etc. with this lake's database names.

        ``args`` binds ``:name`` parameters. Date parts are evaluated in UTC.
        """
        statement = _LAYER_PLACEHOLDER.sub(
            lambda match: self._database(match[1]), query
        )
        with _time_zone_lock, scoped_settings(
            self.spark, {"spark.sql.session.timeZone": "UTC"}
        ):
            return self.spark.sql(statement, args=dict(args or {}))

    def attach(
        self, table: str, path: str, schema: StructType, columns: Sequence[str] = ("*",)
    ) -> None:
        """Expose Parquet files as a read-only table without copying them; ``columns`` are SQL expressions.

        The table is registered as a view, so writes to it cannot modify the underlying files.
        """
        layer, name = _split_table_name(table)
        backing_table = self.writable_name(
            f"{layer}.{name}_files_{uuid.uuid4().hex[:8]}"
        )
        self.spark.catalog.createTable(
            backing_table, storage.qualify_path(self.spark, path), "parquet", schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(table)} AS SELECT {', '.join(columns)} FROM {backing_table}"
        )

    def write(
        self,
        df: DataFrame,
        table: str,
        *,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        external: bool = False,
        merge_schema: bool | None = None,
    ) -> DataFrame:
        """Write ``df`` with the given Spark save mode and return the resulting table.

        External tables are stored in ``<root>/<layer>/<name>``. With ``merge_schema`` (the default in
        bronze and gold), new columns are added to the table and columns missing from ``df`` are set to null.
        An overwrite replaces every partition, and ``df`` may read from the table being overwritten.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        if merge_schema is None:
            merge_schema = _split_table_name(table)[0] in _SCHEMA_EVOLUTION_LAYERS
        table_exists = self.exists(table)
        location = self._location_for(table, external, table_exists, mode)
        if table_exists and merge_schema and mode == "overwrite":
            df = df.to(merge_schemas(self.read(table), df, keep_types=False))
        if table_exists and merge_schema and mode == "append":
            df = self._evolve(df, table)

        log.info("Writing %s in mode %s", table, mode)
        options = {"partitionOverwriteMode": "static"} | (
            {"path": location} if location else {}
        )
        if _split_table_name(table)[0] == "bronze" and self.table_format == "parquet":
            # Bronze stores numbers and timestamps as strings, which Snappy compresses poorly.
            options["compression"] = "zstd"
        save_args = (
            self.writable_name(table),
            self.table_format,
            mode,
            list(partition_by) or None,
        )
        try:
            df.write.saveAsTable(*save_args, **options)
        except AnalysisException as exc:
            if exc.getCondition() != "UNSUPPORTED_OVERWRITE.TABLE":
                raise
            # If the overwrite fails, the staged data is the only remaining copy, so delete it only on success.
            staging_folder = storage.OwnedFolder.fresh(self.spark, "overwrite")
            staging_folder.materialize(df).write.saveAsTable(*save_args, **options)
            staging_folder.remove()
        if partition_by:
            self._record_size(table)
        return self.refresh(table)

    def write_partition(
        self,
        df: DataFrame,
        table: str,
        column: str,
        value: date | int | str,
        *,
        external: bool = False,
    ) -> DataFrame:
        """Overwrite a single partition with ``df``. The write is idempotent.

        The table is created if it does not exist, and its schema evolves as in :meth:`write`.
        """
        if not self.exists(table):
            partition_df = df.withColumn(column, lit(value))
            return self.write(
                partition_df,
                table,
                mode="append",
                partition_by=[column],
                external=external,
            )
        aligned_df = self._evolve(df.drop(column), table).drop(column)
        partition_spec = f"{quote_identifier(column)} = {_quote_sql_string(str(value))}"
        log.info("Writing %s where %s", table, partition_spec)
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.full_name(table)} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            rows=aligned_df,
        )
        return self.refresh(table)

    def overwrite_partitions(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the complete output before it swaps any partition, so ``df`` may read from ``table``.
        """
        log.info("Rewriting partitions of %s", table)
        metadata = self.describe(table)
        if storage.exists(
            self.spark, storage.join_path(metadata["location"], "_spark_metadata")
        ):
            raise ValueError(
                f"{table} is written by a stream, whose log of files a rewrite would break"
            )
        writer = (
            df.to(self.read(table).schema)
            .write.format(metadata["provider"])
            .mode("overwrite")
        )
        writer = writer.partitionBy(*metadata["partition_columns"]).option(
            "partitionOverwriteMode", "dynamic"
        )
        # Write by path: writing by table name ignores the option above and would drop all other partitions.
        writer.save(metadata["location"])
        self._register_partitions(table)
        return self.refresh(table)

    def replace(
        self, df: DataFrame, table: str, *, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Replace the contents of an unpartitioned table by swapping its location; ``df`` may read from ``table``.

        Writes alternate between two folders, and the catalog is updated only after the write
        completes, so an interrupted write leaves the previous version readable. The existing
        bucket spec is preserved unless ``buckets`` overrides it.
        """
        log.info("Replacing %s", table)
        slots = self._slots(table)
        if not self.exists(table):
            self._refuse_unregistered(table, *slots)
            self._save_at(df, table, slots[0], self.table_format, buckets)
            return self.refresh(table)

        metadata = self.describe(table)
        if metadata.get("partition_columns") or "location" not in metadata:
            raise ValueError(
                f"{table} must be an unpartitioned table to be replaced as a whole"
            )
        inactive_slot = (
            slots[1]
            if storage.qualify_path(self.spark, metadata["location"]) == slots[0]
            else slots[0]
        )
        aligned_df = self._evolve(df, table)
        if buckets := buckets or BucketSpec.of(metadata):
            # Bucketed writes require a table. The staging table is external, so dropping it keeps its files.
            staging_table = f"{table}_{uuid.uuid4().hex}"
            self._save_at(
                aligned_df, staging_table, inactive_slot, metadata["provider"], buckets
            )
            if buckets != BucketSpec.of(metadata):
                # A table's bucket spec cannot be altered, so swap in the staging table.
                self.spark.sql(f"DROP TABLE {self.full_name(table)}")
                self.spark.sql(
                    f"ALTER TABLE {self.full_name(staging_table)} RENAME TO {self.full_name(table)}"
                )
                return self.refresh(table)
            self.spark.sql(f"DROP TABLE {self.full_name(staging_table)}")
        else:
            aligned_df.write.save(inactive_slot, metadata["provider"], "overwrite")
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} SET LOCATION {_quote_sql_string(inactive_slot)}"
        )
        return self.refresh(table)

    def overlay(self, table: str) -> DataFrame:
        """Create and return ``table`` as a merge-on-read view that applies ``<table>_recent`` to ``<table>_base``.

        Each change has a ``key``, a ``turn`` and a ``row``. The highest ``turn`` per key wins; a null row is a delete.
        """
        base_table = self.full_name(table + BASE_SUFFIX)
        changes_table = self.full_name(table + RECENT_SUFFIX)
        keys = [
            quote_identifier(name)
            for name in self.read(table + RECENT_SUFFIX).select("key.*").columns
        ]
        # Spark can use the base table's bucketing only with plain equality, not null-safe equality.
        join_condition = " AND ".join(
            f"base.{key} {'<=>' if keys[1:] else '='} recent.key.{key}" for key in keys
        )
        self.spark.sql(f"""CREATE OR REPLACE VIEW {self.full_name(table)} AS
            SELECT base.* FROM {base_table} base ANTI JOIN {changes_table} recent ON {join_condition}
            UNION ALL
            SELECT latest.* FROM (SELECT max_by(`row`, turn) AS latest FROM {changes_table} GROUP BY key)
            WHERE latest IS NOT NULL""")
        return self.read(table)

    def refresh(self, table: str) -> DataFrame:
        """Refresh the cached file listing and read ``table``. Needed after writes by a stream or another session."""
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.read(table)

    def recover(self) -> list[str]:
        """Register tables found under the root that are missing from the catalog, and return their names.

        Spark's in-memory catalog starts empty in every process. A metastore makes this unnecessary
        and also persists metadata that the files lack: bucket specs, defaults and partition column types.
        """
        discovered_tables = {
            f"{layer}.{name}"
            for layer in LAYERS
            for path_prefix in ([], ["managed"], ["slots"])
            for name in storage.list_subfolders(
                self.spark, self.folder(*path_prefix, layer)
            )
        }
        missing = [
            table for table in sorted(discovered_tables) if not self.exists(table)
        ]
        registered = run_concurrently(
            self.spark, [partial(self._register_newest, table) for table in missing]
        )
        recovered = list(compress(missing, registered))
        for table in [
            name.removesuffix(RECENT_SUFFIX)
            for name in recovered
            if name.endswith(RECENT_SUFFIX)
        ]:
            if self.exists(table + BASE_SUFFIX) and self.read(
                table + RECENT_SUFFIX
            ).columns == ["key", "turn", "row"]:
                self.overlay(table)
                recovered.append(table)
        return sorted(recovered)

    def _database(self, layer: str) -> str:
        database = quote_identifier(self._prefix + layer)
        return (
            f"{quote_identifier(self._catalog)}.{database}"
            if self._catalog
            else database
        )

    def _slots(self, table: str) -> list[str]:
        return [
            self.folder("slots", *_split_table_name(table), slot) for slot in _SLOTS
        ]

    def _save_at(
        self,
        df: DataFrame,
        table: str,
        path: str,
        table_format: str,
        buckets: BucketSpec | None,
    ) -> None:
        writer = (
            df.write.bucketBy(buckets.count, buckets.column) if buckets else df.write
        )
        writer.saveAsTable(
            self.writable_name(table), table_format, "overwrite", path=path
        )

    def _location_for(
        self, table: str, external: bool, table_exists: bool, mode: str
    ) -> str | None:
        """Return the explicit output path for a write, or ``None`` to let the catalog choose."""
        if table_exists and mode != "overwrite":
            return None
        location = (
            self.folder(*_split_table_name(table))
            if external
            else self._disowned_folder(table, table_exists)
        )
        if location and mode != "overwrite":
            self._refuse_unregistered(table, location)
            if external and storage.has_data_files(self.spark, location):
                raise FileExistsError(
                    f"{location} holds files that are not {table}; only an overwrite replaces them"
                )
        return location

    def _disowned_folder(self, table: str, table_exists: bool) -> str | None:
        """Return the table's managed folder if it was orphaned by a killed write, a previous catalog or a replace.

        Spark refuses to create a managed table in such a folder, but writes to it when given an explicit path.
        """
        folder = (
            self.folder("managed", *_split_table_name(table)) if self.root else None
        )
        if not folder or not storage.exists(self.spark, folder):
            return None
        metadata = self.describe(table) if table_exists else {}
        in_use = (
            metadata.get("type") == "MANAGED"
            and storage.qualify_path(self.spark, metadata["location"]) == folder
        )
        return None if in_use else folder

    def _refuse_unregistered(self, table: str, *paths: str) -> None:
        """Raise if ``paths`` hold committed data, since Spark clears a new table's folder even in append mode."""
        if self._newest_content(paths):
            raise FileExistsError(
                f"{table} has stored rows but is not in the catalog; call recover() first"
            )

    def _newest_content(self, paths: Sequence[str]) -> str | None:
        """Return the most recently committed folder in ``paths``, or ``None`` if there is none or it is empty."""
        committed = [
            (commit_time, path)
            for path in paths
            if (commit_time := storage.get_completion_time(self.spark, path))
            is not None
        ]
        latest_path = max(committed)[1] if committed else None
        return (
            latest_path
            if latest_path and storage.has_data_files(self.spark, latest_path)
            else None
        )

    def _register_newest(self, table: str) -> bool:
        paths = [
            self.folder(*_split_table_name(table)),
            self.folder("managed", *_split_table_name(table)),
            *self._slots(table),
        ]
        if not (latest_path := self._newest_content(paths)):
            return False
        # Batches may have different columns, so inferring the schema from a single file could miss some.
        self.spark.catalog.createTable(
            self.writable_name(table),
            latest_path,
            self.table_format,
            mergeSchema="true",
        )
        if self.describe(table).get("partition_columns"):
            self._register_partitions(table)
        return True

    def _register_partitions(self, table: str) -> None:
        self.spark.catalog.recoverPartitions(self.full_name(table))
        self._record_size(table)

    def _record_size(self, table: str) -> None:
        """Compute size statistics. Without them, Spark assumes a partitioned table is huge and uses shuffle joins."""
        self.spark.sql(
            f"ANALYZE TABLE {self.full_name(table)} COMPUTE STATISTICS NOSCAN"
        )

    def _evolve(self, df: DataFrame, table: str) -> DataFrame:
        """Add any new columns in ``df`` to the table and align ``df`` with the table's schema."""
        existing_df = self.read(table)
        schema = merge_schemas(existing_df, df, keep_types=True)
        aligned_df = df.to(schema)
        if new_fields := schema.fields[len(existing_df.columns) :]:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
            df.sparkSession.catalog.refreshTable(self.full_name(table))
        return aligned_df


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
