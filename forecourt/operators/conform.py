"""Conform raw string columns to the data types of a target schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct
from pyspark.sql.types import StringType, StructType

from forecourt.functions.columns import concat_matching_labels, named, require_columns
from forecourt.functions.parsing import has_content, parse_as

FAILED_COLUMNS = "failed_columns"


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_types(
    df: DataFrame, schema: StructType | str, *, original_as: str | None = None
) -> DataFrame:
    """Cast the columns named in ``schema``, preserving column order, and add ``failed_columns``.

    Blank strings become null. A value that cannot be cast also becomes null rather than failing the job,
    and its column is listed in ``failed_columns``. ``original_as`` names a struct column for the input row.
    """
    target_types = {field.name: field.dataType for field in as_schema(schema)}
    require_columns(df, target_types)
    temp_names = {
        name: f"_typed_{position}" for position, name in enumerate(target_types)
    }
    cast_exprs, cast_failed = {}, {}
    for name, data_type in target_types.items():
        source_col = named(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        cast_exprs[temp_names[name]] = (
            parse_as(source_col, data_type)
            if is_string
            else source_col.try_cast(data_type)
        )
        cast_failed[name] = isnull(temp_names[name]) & (
            has_content(source_col) if is_string else source_col.isNotNull()
        )

    original = (
        [struct(*map(named, df.columns)).alias(original_as)] if original_as else []
    )
    return df.withColumns(cast_exprs).select(
        *(named(temp_names.get(name, name)).alias(name) for name in df.columns),
        concat_matching_labels(cast_failed).alias(FAILED_COLUMNS),
        *original,
    )
