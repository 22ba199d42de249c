"""Tables declared as ordered maps from column name to SQL type, such as ``{"sigla": "VARCHAR(2)"}``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TABLES_KEY = "tabelas"

# Maps non-parameterized SQL type names to their Spark types.
_PLAIN_TYPES = {
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "REAL": FloatType(),
    "DOUBLE PRECISION": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TEXT": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
    "TIMESTAMPTZ": TimestampType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, data type, maximum length in characters and SQL default expression."""

    name: str
    data_type: DataType
    max_length: int | None = None
    default: str | None = None

    @classmethod
    def of(cls, name: str, declaration: str) -> Self:
        """Interpret a declaration like ``NUMERIC(10,2)`` or ``TIMESTAMPTZ DEFAULT CURRENT_TIMESTAMP``."""
        type_name, *rest = re.split(
            r"\s+DEFAULT\s+", declaration.strip(), maxsplit=1, flags=re.IGNORECASE
        )
        type_name = type_name.upper()
        default = rest[0] if rest else None
        if varchar_match := re.fullmatch(r"VARCHAR *\( *(\d+) *\)", type_name):
            return cls(name, StringType(), int(varchar_match[1]), default)
        if decimal_match := re.fullmatch(
            r"(?:NUMERIC|DECIMAL) *\( *(\d+) *(?:, *(\d+) *)?\)", type_name
        ):
            return cls(
                name,
                DecimalType(int(decimal_match[1]), int(decimal_match[2] or 0)),
                None,
                default,
            )
        if type_name not in _PLAIN_TYPES:
            raise ValueError(f"Column {name} has the unsupported type {type_name!r}")
        return cls(name, _PLAIN_TYPES[type_name], None, default)

    @property
    def defaults_to_now(self) -> bool:
        """Whether a missing value defaults to the load timestamp."""
        return (self.default or "").upper().removesuffix("()") in (
            "CURRENT_TIMESTAMP",
            "NOW",
        )

    @property
    def spark_declaration(self) -> str:
        """The type and default as DDL for Spark's ``CREATE TABLE``."""
        type_name = (
            self.data_type.simpleString()
            if self.max_length is None
            else f"varchar({self.max_length})"
        )
        return f"{type_name} DEFAULT {self.default}" if self.default else type_name


@dataclass(frozen=True)
class TableSpec:
    """A table's name and ordered column specs."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def schema(self) -> StructType:
        """The Spark schema, in which every column is nullable."""
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    @property
    def text_schema(self) -> StructType:
        """The schema with every column as a string, matching the raw input files."""
        return StructType(
            [StructField(column.name, StringType()) for column in self.columns]
        )


def parse_table_specs(metadata: Mapping[str, Mapping]) -> dict[str, TableSpec]:
    """Parse a ``{table: {column: SQL type}}`` mapping, optionally nested under ``tabelas``."""
    if TABLES_KEY in metadata and all(
        isinstance(entry, Mapping) for entry in metadata[TABLES_KEY].values()
    ):
        metadata = metadata[TABLES_KEY]
    return {
        table: TableSpec(
            table, tuple(ColumnSpec.of(*column) for column in columns.items())
        )
        for table, columns in metadata.items()
    }
