"""Merge-on-read tables with one row per key, where update cost scales with the size of the change.

Updates are spread across the whole table, so rewriting the affected files would mean a full rewrite.
Instead, each batch appends to a change log, ``<table>_recent``, and the table itself is a view in
which those rows override ``<table>_base`` (see :meth:`~forecourt.lake.Lake.overlay`). Once the change log
exceeds half the size of the base, it is compacted into the base. Until then the base is not shuffled: a
small batch is broadcast, and a large base is bucketed by its key and rebucketed at each compaction.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from forecourt.functions.columns import named
from forecourt.lake import BASE_SUFFIX, RECENT_SUFFIX, BucketSpec, Lake
from forecourt.operators.sizing import bucket_count, estimate_size_bytes

# Skip compaction below this size: the change log is cheap to read, however small the base is.
_NEGLIGIBLE_BYTES = 256 * 2**10


def write_keyed_table(
    lake: Lake, rows: DataFrame, table: str, keys: Sequence[str]
) -> DataFrame:
    """Overwrite ``table`` with ``rows`` and return it. A single-column key must not be null."""
    return _write_base(lake, rows, table, keys, estimate_size_bytes(rows))


def compact(lake: Lake, table: str) -> DataFrame:
    """Compact the change log of ``table`` into its base and return the table."""
    base_df = lake.read(table + BASE_SUFFIX)
    change_log_df = lake.read(table + RECENT_SUFFIX)
    size = estimate_size_bytes(base_df) + estimate_size_bytes(change_log_df)
    return _write_base(
        lake, lake.read(table), table, change_log_df.select("key.*").columns, size
    )


def _write_base(
    lake: Lake, rows: DataFrame, table: str, keys: Sequence[str], size: int
) -> DataFrame:
    num_buckets = bucket_count(lake.spark, size) if len(keys) == 1 else None
    output_df = rows.repartition(num_buckets, named(keys[0])) if num_buckets else rows
    # Write the base first: if compaction fails between the writes, the change log only overrides identical rows.
    base_df = lake.replace(
        output_df,
        table + BASE_SUFFIX,
        buckets=num_buckets and BucketSpec(keys[0], num_buckets),
    )
    lake.replace(_to_change_records(base_df.limit(0), keys, 0), table + RECENT_SUFFIX)
    return lake.overlay(table)


def lookup_by_keys(lake: Lake, table: str, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key appears in the single-column DataFrame ``keys``."""
    return lake.read(table).join(keys.distinct(), keys.columns, "semi")


def upsert_rows(
    lake: Lake,
    rows: DataFrame,
    table: str,
    key: str,
    settle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``rows`` into ``table``, creating it if needed; ``settle`` deduplicates to one row per key."""
    if not lake.exists(table):
        return write_keyed_table(lake, settle(rows), table, [key])
    matched_df = lookup_by_keys(lake, table, rows.select(named(key)))
    return replace_rows(lake, settle(rows.unionByName(matched_df)), table, [key])


def replace_rows(
    lake: Lake,
    updates_df: DataFrame,
    table: str,
    keys: Sequence[str],
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Insert or replace rows from ``updates_df`` by ``keys``, creating the table if needed.

    Keys listed in ``withdrawn`` are deleted unless they also appear in ``updates_df``.
    """
    if not lake.exists(table):
        return write_keyed_table(lake, updates_df, table, keys)
    base_df = lake.read(table + BASE_SUFFIX)
    change_log_df = lake.read(table + RECENT_SUFFIX)
    latest_version = change_log_df.agg(F.max("turn")).first()[0] or 0
    changes_df = _to_change_records(
        updates_df.to(base_df.schema), keys, latest_version + 2
    )
    if withdrawn is not None:
        tombstones_df = _to_change_records(withdrawn, keys, latest_version + 1).drop(
            "row"
        )
        changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
    change_log_df = lake.write(
        changes_df, table + RECENT_SUFFIX, mode="append", merge_schema=False
    )
    if estimate_size_bytes(change_log_df) > max(
        estimate_size_bytes(base_df) // 2, _NEGLIGIBLE_BYTES
    ):
        return compact(lake, table)
    return lake.read(table)


def _to_change_records(rows: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    return rows.select(
        struct(*map(named, keys)), lit(version).cast("long"), struct("*")
    ).toDF("key", "turn", "row")
