"""Skew-safe window functions that spread each hot key across multiple tasks.

A window partitioned by the key alone would sort all rows of the largest key in a single task. Instead,
hot keys are range-partitioned into slices by sort order. Each slice gets its own window, and a small
per-slice summary propagates running totals and lag/lead values across slice boundaries. The rows are
shuffled once, as with a regular window.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, IntegralType, TimestampType

from forecourt.functions.columns import named
from forecourt.operators import skew

_SAMPLED_ROWS_PER_SLICE = 16
_MIN_POSITION = -(2**63)
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class _SlicePlan:
    """The hot keys to slice and their range boundaries. The plan affects load balance, never the result.

    Each boundary in ``cuts`` is a key hash followed by a sort position, so every key gets its own
    boundaries, in proportion to its row count.
    """

    hot_values: list
    cuts: list[list[int]]

    @classmethod
    def measure(cls, df: DataFrame, key: str, position: Column) -> Self | None:
        hot_keys = skew.find_hot_keys(df, [key])
        if not hot_keys:
            return None
        hot_values = [entry.values[0] for entry in hot_keys]
        num_slices = sum(entry.pieces for entry in hot_keys)
        fraction = min(
            1.0,
            num_slices
            * _SAMPLED_ROWS_PER_SLICE
            / sum(entry.rows for entry in hot_keys),
        )
        sampled = (
            df.filter(_null_safe_isin(key, hot_values))
            .sample(fraction, seed=0)
            .select(_build_sort_key(key, position))
        )
        sort_keys = sorted(row[0] for row in sampled.collect())
        step = len(sort_keys) // num_slices + 1
        return cls(hot_values, sort_keys[step::step])

    def slice_of(self, key: str, position: Column) -> Column:
        """Return the slice index for a hot key, or null for any other key.

        The index is the number of boundaries at or before ``position``, found by binary search.
        """
        bounds = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        sort_key = _build_sort_key(key, position)
        strides = lit(
            [1 << bit for bit in reversed(range(max(1, len(self.cuts).bit_length())))]
        )

        def advance(count: Column, stride: Column) -> Column:
            return when(
                get(bounds, count + stride - 1) <= sort_key, count + stride
            ).otherwise(count)

        return when(
            _null_safe_isin(key, self.hot_values), aggregate(strides, lit(0), advance)
        )

    def every_slice(self, df: DataFrame, key: str, num_order_columns: int) -> DataFrame:
        """Return one row for each slice of each hot key, including empty slices."""
        values = lit(self.hot_values).cast(ArrayType(df.schema[key].dataType))
        keys_df = df.sparkSession.range(0, 1, 1, 1).select(explode(values).alias(key))
        first_slice, last_slice = (
            self.slice_of(key, array_repeat(lit(bound), num_order_columns))
            for bound in (_MIN_POSITION, _MAX_POSITION)
        )
        return keys_df.select(
            named(key), explode(sequence(first_slice, last_slice)).alias("_slice")
        )


def _build_sort_key(key: str, position: Column) -> Column:
    return concat(array(xxhash64(named(key))), position)


def add_window_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add columns computed over a window partitioned by ``key`` and ordered by ``order_by``.

    * ``totals``: the running sum, including the current row.
    * ``previous``: the last non-null value before the current row.
    * ``following``: the value in the next row.

    All are null where the key is null. ``order_by`` must name integer, date or timestamp columns; nulls
    sort first. If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar distribution
    of key and ordering values as ``sample_from``.
    """
    totals, previous = totals or {}, previous or {}
    # Wrap values in a struct to distinguish a null in the next row from the end of the slice.
    following = {
        name: struct(value.alias("boxed")) for name, value in (following or {}).items()
    }
    position = array(*(_to_sortable_long(df, name) for name in order_by))
    slice_plan = _SlicePlan.measure(
        df if sample_from is None else sample_from, key, position
    )

    sliced_df = (
        df.withColumn("_slice", slice_plan.slice_of(key, position))
        if slice_plan
        else df
    )
    partition_by = [key, "_slice"] if slice_plan else [key]
    window = Window.partitionBy(*map(named, partition_by)).orderBy(
        *map(named, order_by)
    )
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    result = sliced_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
        | {
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        }
        | {name: lead(value).over(window) for name, value in following.items()}
    )
    if slice_plan:
        has_value = reduce(
            or_,
            (
                value.isNotNull()
                for value in {**totals, **previous, **following}.values()
            ),
        )
        summaries = (
            sliced_df.filter(isnotnull("_slice") & has_value)
            .groupBy(*map(named, partition_by))
            .agg(
                *(F.sum(value).alias(name) for name, value in totals.items()),
                *(
                    max_by(value, when(value.isNotNull(), position)).alias(name)
                    for name, value in previous.items()
                ),
                *(
                    min_by(value, position).alias(name)
                    for name, value in following.items()
                ),
            )
        )
        summaries = slice_plan.every_slice(df, key, len(order_by)).join(
            summaries, partition_by, "left"
        )
        result = _propagate_across_slices(
            result, summaries, key, list(totals), list(previous), list(following)
        )

    outputs = {name: col(name) for name in [*totals, *previous]} | {
        name: col(name)["boxed"] for name in following
    }
    has_key = named(key).isNotNull()
    window_columns = (
        when(has_key, value).alias(name) for name, value in outputs.items()
    )
    return result.select(*map(named, df.columns), *window_columns)


def _propagate_across_slices(
    partial_df: DataFrame,
    summaries: DataFrame,
    key: str,
    totals: list[str],
    previous: list[str],
    following: list[str],
) -> DataFrame:
    """Combine each slice's partial window results with the summaries of the same key's other slices."""
    preceding_window, following_window = (
        Window.partitionBy(named(key))
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ),
        *(
            last(name, ignorenulls=True).over(following_window).alias(name)
            for name in following
        ),
    )
    merged_columns = {
        name: coalesce(name, col("_carried")[name]) for name in previous + following
    }
    for name in totals:
        slice_sum = col(name)
        offset = col("_carried")[name]
        merged_columns[name] = coalesce(slice_sum + offset, slice_sum, offset).cast(
            partial_df.schema[name].dataType
        )
    carryover_df = summaries.select(named(key), "_slice", carryover.alias("_carried"))
    return partial_df.join(carryover_df, [key, "_slice"], "left").withColumns(
        merged_columns
    )


def _null_safe_isin(key: str, values: list) -> Column:
    is_in_values = named(key).isin([value for value in values if value is not None])
    return is_in_values | named(key).isNull() if None in values else is_in_values


def _to_sortable_long(df: DataFrame, name: str) -> Column:
    match df.schema[name].dataType:
        case TimestampType():
            numeric_value = unix_micros(named(name))
        case DateType():
            numeric_value = unix_date(named(name))
        case IntegralType():
            numeric_value = named(name)
        case unsupported_type:
            raise TypeError(
                f"Cannot order by {name}, which is {unsupported_type.simpleString()}"
            )
    return coalesce(numeric_value.cast("long"), lit(_MIN_POSITION))


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to its key's latest version at or before ``event_time``; unmatched events get nulls.

    ``versions`` must have one row per key and time. Both inputs are unioned into one timeline per key
    and scanned once in order, which avoids a cross product of events and versions.
    """
    attributes = [name for name in versions.columns if name != key]
    version_rows = versions.filter(
        named(key).isNotNull() & named(version_time).isNotNull()
    ).select(
        named(key),
        named(version_time).alias("_time"),
        lit(-1).alias("_turn"),
        struct(*map(named, attributes)).alias("_version"),
    )
    # Versions sort before events with the same time; the partition ID lets identical events span slices.
    event_rows = events.withColumns(
        {"_time": named(event_time), "_turn": spark_partition_id()}
    )
    timeline = add_window_columns(
        event_rows.unionByName(version_rows, allowMissingColumns=True),
        key,
        ["_time", "_turn"],
        previous={"_found": col("_version")},
    )
    return timeline.filter(col("_turn") >= 0).select(
        *map(named, events.columns), "_found.*"
    )
