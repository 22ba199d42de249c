"""Grouped aggregations specified by column and function names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, try_divide
from pyspark.sql.types import DecimalType, StringType

from forecourt.functions.columns import named, require_columns
from forecourt.functions.parsing import as_decimal


def mean(values: Column | str) -> Column:
    """Return the mean as a double. Decimals are summed exactly, so their mean is independent of row order."""
    return try_divide(F.sum(values).cast("double"), count(values))


AGG_FUNCTIONS = {
    "sum": F.sum,
    "avg": mean,
    "count": count,
    "min": F.min,
    "max": F.max,
    "count_distinct": count_distinct,
}
_NUMERIC_AGGS = ("sum", "avg")
_TEXT_DECIMAL_SCALE = 10


def _parse_measures(measures: str | Sequence[Sequence[str]]) -> list[tuple[str, str]]:
    items = (
        [item.split(":") for item in measures.split(",")]
        if isinstance(measures, str)
        else measures
    )
    if not items or any(len(item) != 2 for item in items):
        raise ValueError(f"Measures must be column:function pairs, not {measures!r}")
    pairs = list(
        dict.fromkeys((column.strip(), function.strip()) for column, function in items)
    )
    if unknown := [function for _, function in pairs if function not in AGG_FUNCTIONS]:
        raise ValueError(
            f"Unknown aggregate functions: {', '.join(unknown)}. Use {', '.join(AGG_FUNCTIONS)}"
        )
    return pairs


def _build_agg_expr(df: DataFrame, column: str, function: str) -> Column:
    if function in _NUMERIC_AGGS and isinstance(df.schema[column].dataType, StringType):
        return AGG_FUNCTIONS[function](
            as_decimal(named(column), _TEXT_DECIMAL_SCALE)
        ).cast("double")
    if function == "avg" and not isinstance(df.schema[column].dataType, DecimalType):
        return avg(named(column))
    return AGG_FUNCTIONS[function](named(column))


def aggregate(
    df: DataFrame, group_by: Sequence[str], measures: str | Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per group, with a ``<function>_<column>`` column for each measure.

    ``measures`` is a string like ``"valor_pago:sum, id_vendas:count"`` or the equivalent pairs. String
    columns, as stored in bronze, can be summed and averaged; non-numeric strings are treated as null,
    and a number with more than 28 digits before the decimal point fails the job.
    """
    pairs = _parse_measures(measures)
    require_columns(df, [*group_by, *(column for column, _ in pairs)])
    agg_exprs = [
        _build_agg_expr(df, column, function).alias(f"{function}_{column}")
        for column, function in pairs
    ]
    return df.groupBy(*map(named, group_by)).agg(*agg_exprs)
