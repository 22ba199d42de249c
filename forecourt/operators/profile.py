"""Data profiling with exact per-column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField

from forecourt.functions.columns import named
from forecourt.operators.reshape import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and maximum string length.

    Each column is aggregated separately. On columnar files this reads no more data than one full scan,
    and the narrow grouping keys aggregate faster. The result contains no values from the table.
    """
    profiles = union_by_name([_profile_column(df, field) for field in df.schema])
    return profiles.fillna(0, ["row_count", "null_count", "top_count"])


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, count = col("value"), col("count")
    length = (
        F.length(value)
        if isinstance(field.dataType, StringType)
        else lit(None).cast("int")
    )
    frequencies = df.groupBy(named(field.name).alias("value")).count()
    return frequencies.agg(
        lit(field.name).alias("column_name"),
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
        F.max(length).alias("max_length"),
    )
