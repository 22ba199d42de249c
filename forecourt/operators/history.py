"""Change tracking: SCD Type 2 history and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from forecourt.functions.columns import concat_matching_labels, named
from forecourt.operators.dedup import get_latest_per_key
from forecourt.operators.ordered import add_window_columns


def build_scd2_history(
    df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one numbered version per key and period of unchanged ``tracked_columns``.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version. Rows with the
    same key and time are deduplicated by keeping the one that sorts highest on the remaining columns.
    """
    states = get_latest_per_key(df, [key, time_column], []).select(
        named(key),
        named(time_column),
        struct(*map(named, tracked_columns)).alias("_state"),
    )
    lagged = add_window_columns(
        states, key, [time_column], previous={"_before": col("_state")}, sample_from=df
    )
    changes = lagged.filter(~col("_state").eqNullSafe(col("_before"))).drop("_before")
    versions = add_window_columns(
        changes,
        key,
        [time_column],
        totals={"_number": lit(1)},
        following={"valid_to": named(time_column)},
        sample_from=df,
    )
    return versions.select(
        named(key),
        col("_number").cast("int").alias("version_number"),
        "_state.*",
        named(time_column).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``. Both must have one row per key.

    Updates list the columns that differ in ``changed_columns``. Comparisons are null-safe.
    """
    state = struct(*map(named, compare_columns))
    joined = old.select(named(key), state.alias("_old")).join(
        new.select(named(key), state.alias("_new")), key, "full"
    )
    before, after = col("_old"), col("_new")
    changed_columns = concat_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in compare_columns}
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        named(key),
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )
