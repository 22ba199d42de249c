"""Read folders of JSON Lines files, handling schema evolution and corrupt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from forecourt.functions.columns import make_unique_names
from forecourt.functions.parsing import STRICT_JSON_OPTIONS, parse_json
from forecourt.session import clone_session
from forecourt.sources.landed_files import LANDING_READ_OPTIONS, filter_data_files

CORRUPT_RECORD = "corrupt_record"

_LINE_READ_OPTIONS = {**LANDING_READ_OPTIONS, "lineSep": "\n"}


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files with a merged schema, putting lines that are not JSON objects in ``corrupt_record``.

    Spark's JSON reader is used only for schema inference. It would partially parse a malformed line
    and drop anything after a complete object, so the lines themselves are parsed more strictly.
    """
    schema = _infer_schema(spark, folder)
    lines = _read_lines(spark, folder)
    parsed_df = lines.select(
        "value",
        parse_json(col("value"), schema)
        .cast(_to_storable_type(schema))
        .alias("record"),
    )
    corrupt_record = when(isnull("record"), regexp_replace("value", r"\r\z", ""))
    return parsed_df.select("record.*", corrupt_record.alias(CORRUPT_RECORD))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return filter_data_files(
        spark.read.options(**_LINE_READ_OPTIONS).text(folder), folder
    ).filter(col("value").rlike(r"\S"))


def _infer_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer the schema from valid lines only, so that malformed lines cannot affect the types."""
    # Without case sensitivity, Spark merges keys that differ only in case and then reads just one of them.
    session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    object_schema = MapType(StringType(), StringType())
    valid_df = _read_lines(session, folder).filter(
        parse_json(col("value"), object_schema).isNotNull()
    )
    reader = session.read.options(
        **STRICT_JSON_OPTIONS,
        prefersDecimal=True,
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )
    # Use the JVM reader: PySpark's accepts lines only as an RDD, which would serialize them all through Python.
    string_dataset = getattr(valid_df._jdf, "as")(
        session._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    schema = DataFrame(reader._jreader.json(string_dataset), session).schema
    return StructType([field for field in schema if field.name != CORRUPT_RECORD])


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            renamed_fields = zip(
                make_unique_names(data_type.names), data_type.fields, strict=True
            )
            return StructType(
                [
                    StructField(name, _to_storable_type(field.dataType))
                    for name, field in renamed_fields
                ]
            )
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
    return data_type
