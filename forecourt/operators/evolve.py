"""Additive schema evolution: new batch columns are added to a table, and existing ones are never dropped."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from forecourt.functions.columns import get_name_normalizer


def merge_schemas(
    target_df: DataFrame, batch_df: DataFrame, *, keep_types: bool
) -> StructType:
    """Return the ``target_df`` schema plus the new columns of ``batch_df``, matched by name and all nullable.

    With ``keep_types``, which is required while old files remain, shared columns keep their target type.
    A new nested field in such a column raises ``ValueError`` rather than being silently dropped.
    """
    normalize = get_name_normalizer(target_df.sparkSession)
    old = {normalize(field.name): field for field in target_df.schema.toNullable()}
    new = {normalize(field.name): field for field in batch_df.schema.toNullable()}
    if not keep_types:
        return StructType(list((old | new).values()))

    target_paths = {normalize(path) for path in field_paths(target_df.schema)}
    shared_schema = StructType([field for name, field in new.items() if name in old])
    if added_paths := [
        path
        for path in field_paths(shared_schema)
        if normalize(path) not in target_paths
    ]:
        raise ValueError(
            f"Only an overwrite can add fields inside stored columns: {', '.join(added_paths)}"
        )
    return StructType(
        [*old.values(), *(field for name, field in new.items() if name not in old)]
    )


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every field in ``data_type``, including nested fields."""
    match data_type:
        case StructType():
            for field in data_type:
                yield prefix + field.name
                yield from field_paths(field.dataType, f"{prefix}{field.name}.")
        case ArrayType():
            yield from field_paths(data_type.elementType, prefix)
        case MapType():
            yield from field_paths(data_type.valueType, prefix)
