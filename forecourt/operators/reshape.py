"""Row filters and column transformations that require no shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, trim, when
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from forecourt.functions.columns import get_name_normalizer, named, require_columns
from forecourt.functions.parsing import parse_as


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value``. Null, or a value invalid for the column type, matches nothing.

    The value is cast rather than the column, to allow predicate pushdown. Timestamps must include
    seconds and are treated as UTC unless they have an offset.
    """
    data_type = df.select(named(column)).schema[0].dataType
    text = lit(str(value) if isinstance(value, datetime) else value).cast("string")
    if isinstance(data_type, TimestampType | TimestampNTZType):
        text = regexp_replace(
            regexp_replace(trim(text), r"(?<=\d)T(?=\d)", " "), r"Z\z", "+00"
        )
        typed_value = coalesce(
            parse_as(text, data_type), parse_as(concat(text, lit("+00")), data_type)
        )
    else:
        typed_value = (
            parse_as(text, data_type)
            if isinstance(data_type, DateType)
            else text.try_cast(data_type)
        )
    if isinstance(data_type, DecimalType):
        # The cast rounds to the column's scale, which would make 1.004 match 1.00.
        typed_value = when(
            ~text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]"), typed_value
        )
    return df.filter(named(column) == typed_value)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order."""
    if not columns:
        raise ValueError("Select at least one column")
    require_columns(df, columns)
    return df.select(*map(named, columns))


def rename_column(df: DataFrame, column: str, new_name: str) -> DataFrame:
    """Rename a column, keeping its position; a no-op if it is missing. Raise if another column has the new name."""
    normalize = get_name_normalizer(df.sparkSession)
    renamed_df = df.withColumnRenamed(column, new_name)
    if [normalize(name) for name in renamed_df.columns].count(normalize(new_name)) > 1:
        raise ValueError(
            f"Cannot rename {column} to {new_name}, which is the name of another column"
        )
    return renamed_df


def add_constant(df: DataFrame, column: str, value: object) -> DataFrame:
    """Add a column with the literal ``value``, replacing any existing column of that name."""
    return df.withColumn(column, lit(value))


def flag_present(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column that is true where ``column`` is not null."""
    return df.withColumn(flag, named(column).isNotNull())


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, for example after ``SELECT a.*, b.*``. Rows are not deduplicated."""
    normalize = get_name_normalizer(df.sparkSession)
    names = df.columns
    first_positions: dict[str, int] = {}
    for position, name in enumerate(names):
        first_positions.setdefault(normalize(name), position)
    if len(first_positions) == len(names):
        return df
    indexed_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return indexed_df.select(
        *(
            col(f"_{position}").alias(names[position])
            for position in first_positions.values()
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    result, *remaining_dfs = dfs
    for df in remaining_dfs:
        result = result.unionByName(df)
    return result
