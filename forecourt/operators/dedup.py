"""Deduplication of identical rows and of superseded record versions.

Both use aggregations, so each task partially aggregates its rows before the shuffle, and a heavily
skewed key costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from forecourt.functions.columns import all_not_null, named, require_columns


def deduplicate_with_counts(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts. Nulls compare equal."""
    return df.groupBy(*map(named, df.columns)).agg(count("*").alias(count_column))


def pack_version(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack a row's non-key values into a struct that sorts highest for the latest version.

    Structs compare by ``order_by``, with the remaining columns as tie-breakers in order; nulls sort
    first. The latest version is therefore deterministic regardless of input row order.
    """
    return struct(
        *(
            named(name)
            for name in dict.fromkeys([*order_by, *columns])
            if name not in keys
        )
    )


def unpack_version(
    version_column: str, columns: Sequence[str], keys: Sequence[str]
) -> list[Column]:
    """Restore the original columns from the keys and the :func:`pack_version` struct in ``version_column``."""
    return [
        named(name) if name in keys else col(version_column)[name].alias(name)
        for name in columns
    ]


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    columns: Sequence[str] | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the entire latest row for each key. Rows with a null key are dropped.

    ``columns`` restricts the columns returned; ``measures`` adds aggregates over all rows of the key.
    """
    columns = columns or df.columns
    require_columns(df, [*keys, *order_by, *columns])
    measures = measures or {}
    return (
        df.filter(all_not_null(keys))
        .groupBy(*map(named, keys))
        .agg(
            F.max(pack_version(columns, keys, order_by)).alias("_winner"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*unpack_version("_winner", columns, keys), *measures)
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicates or, given ``keys``, keep only the latest row for each key."""
    return get_latest_per_key(df, keys, order_by) if keys else df.distinct()
