"""Replay stored rows through a streaming job in batches, for backfills or restart testing."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from forecourt.functions.columns import named
from forecourt.lake import Lake, validate_name


def build_batch_filters(df: DataFrame, order_by: str, waves: int) -> list[Column]:
    """Return filters that split ``df`` into ``waves`` similar-sized batches by a date or time column, nulls first."""
    if waves < 2:
        raise ValueError("A replay needs at least two waves")
    order_col = named(order_by)
    bounds = (
        df.agg(percentile_approx(order_col, [i / waves for i in range(1, waves)], 100))
        .toArrow()[0][0]
        .as_py()
    )
    if bounds is None:
        return [lit(i == 0) for i in range(waves)]
    range_filters = [
        (order_col > start) & (order_col <= end) for start, end in pairwise(bounds)
    ]
    return [
        order_col.isNull() | (order_col <= bounds[0]),
        *range_filters,
        order_col > bounds[-1],
    ]


def replay(
    lake: Lake, name: str, df: DataFrame, order_by: str, waves: int = 3
) -> Iterator[DataFrame]:
    """Append ``df`` to the inbox ``name`` in batches, yielding a stream over the inbox after each write."""
    inbox = lake.folder("inbox", validate_name(name))
    for batch_filter in build_batch_filters(df, order_by, waves):
        df.filter(batch_filter).write.parquet(inbox, mode="append")
        yield lake.spark.readStream.schema(df.schema).parquet(inbox)
