"""Approximate aggregations using bounded-size sketches, and deterministic sampling by key.

Each task builds partial sketches before the shuffle, so a skewed group shuffles at most one sketch per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from forecourt.functions.columns import named

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
# The top m counts of a frequent-items sketch of size m have an error of at most 4.5 / m of the row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 4.5
_SKETCHES_PER_MERGE = 1_000


def build_distinct_sketches(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return each group's ``row_count`` and a mergeable HyperLogLog ``sketch`` of ``column``."""
    return df.groupBy(*map(named, group_by)).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(named(column), _REGISTER_BITS).alias("sketch"),
    )


def roll_up_distinct(
    sketches: DataFrame, group_by: Sequence[str], estimate_column: str
) -> DataFrame:
    """Estimate distinct counts for every subset of ``group_by`` from the output of :func:`build_distinct_sketches`."""
    return sketches.cube(*map(named, group_by)).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(estimate_column),
    )


def estimate_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``column``, returning one row per group and ``percentile``.

    ``value_count`` is the group's non-null count, and ``amount`` is an actual value from the group, not interpolated.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    agg_df = (
        df.filter(named(column).isNotNull())
        .groupBy(*map(named, group_by))
        .agg(
            count("*").alias("value_count"),
            percentile_approx(named(column), fractions, _RANK_ACCURACY).alias("amount"),
        )
    )
    amounts = map_from_arrays(lit(list(percentiles)), "amount")
    return agg_df.select(
        *map(named, group_by),
        "value_count",
        explode(amounts).alias("percentile", "amount"),
    ).select(*map(named, group_by), "percentile", "value_count", "amount")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the most frequent non-null values in each of ``columns``, which must all have the same type.

    Every value in at least ``share`` of the rows is returned, and none below half that threshold.
    The count error is at most ``share / 4`` of the total row count, regardless of row order.
    """
    sketch_size = lit(int(4 * _FREQUENT_ITEMS_ERROR_FACTOR / share) + 1)
    top_k_exprs = [
        call_function("approx_top_k", named(name), sketch_size, sketch_size)
        for name in columns
    ]
    # Merge sketches in groups of partitions so that no single reducer receives one from every scan task.
    merge_groups = df.withColumn(
        "_team", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    ).groupBy("_team")
    return (
        merge_groups.agg(
            map_from_arrays(lit(list(columns)), array(*top_k_exprs)).alias("tops")
        )
        .select(explode("tops").alias("column_name", "top"))
        .select("column_name", inline("top").alias("key_value", "rows"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= 0.75 * share * col("total_rows"))
        )
    )


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return a predicate that selects about ``fraction`` of the non-null keys, based only on the key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = shiftrightunsigned(
        xxhash64(lit(seed), key.cast("string")), 11
    ) / float(2**53)
    return key.isNotNull() & (normalized_hash < fraction)
