"""Upserts of a batch into a table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, when

from forecourt.functions.columns import all_not_null, named
from forecourt.operators.dedup import unpack_version, pack_version

CHANGE_COLUMN = "change"
INSERTED = "inserted"
UPDATED = "updated"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"


def compute_upsert_changes(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute the changes from upserting ``source_df`` into ``target_df``, in a single shuffle.

    The ``change`` column marks applied source rows as ``inserted`` or ``updated``, superseded target
    rows as ``withdrawn``, and all other target rows as ``unchanged``. Stale and replayed rows are ignored.
    """
    columns = source_df.columns
    version = pack_version(columns, [key], order_by)
    source_df = source_df.filter(all_not_null([key]))
    versions = target_df.select(
        named(key), version.alias("_version"), lit(True).alias("_is_stored")
    ).unionByName(
        source_df.select(
            named(key), version.alias("_version"), lit(False).alias("_is_stored")
        )
    )
    versions_by_key = versions.groupBy(named(key)).agg(
        F.max("_version").alias("_new"),
        # An interrupted merge can leave a duplicate key in the target; taking the minimum retracts the stale row.
        F.min(when(col("_is_stored"), col("_version"))).alias("_old"),
    )
    is_unchanged = col("_new").eqNullSafe(col("_old"))
    change_type = (
        when(is_unchanged, UNCHANGED).when(isnull("_old"), INSERTED).otherwise(UPDATED)
    )
    change_rows = stack(
        lit(2), change_type, "_new", lit(WITHDRAWN), when(~is_unchanged, col("_old"))
    )
    return (
        versions_by_key.select(named(key), change_rows.alias(CHANGE_COLUMN, "_version"))
        .filter(isnotnull("_version"))
        .select(*unpack_version("_version", columns, [key]), CHANGE_COLUMN)
    )
