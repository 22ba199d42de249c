"""Strict parsing of strings into typed values.

A plain cast is too lenient for monetary amounts and keys: it would read ``1.005`` as 1.01, ``1e3`` as 1000
and a timestamp without an offset as local time. Strings are cast only if they match the expected format exactly.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    raise_error,
    size,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_OFFSET_TIMESTAMP_PATTERN = _LOCAL_TIMESTAMP_PATTERN + "[+-][0-9]{2}(?::[0-9]{2})?"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _get_type_pattern(data_type: DataType) -> str | None:
    match data_type:
        case IntegralType():
            return _INTEGER_PATTERN
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return _LOCAL_TIMESTAMP_PATTERN
        case TimestampType():
            return _OFFSET_TIMESTAMP_PATTERN
    return None


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, ignoring surrounding spaces. Malformed input yields null, never an error."""
    if isinstance(data_type, StringType):
        return text
    value = trim(text).try_cast(data_type)
    pattern = _get_type_pattern(data_type)
    return value if pattern is None else when(text.rlike(rf"\A *{pattern} *\z"), value)


def as_decimal(text: Column, scale: int) -> Column:
    """Cast ``text`` to a 38-digit decimal for exact sums. Return null if it is not numeric; fail on overflow."""
    is_number = text.rlike(
        r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
    )
    overflow_error = raise_error(
        format_string(f"%s has more than {38 - scale} digits before the point", text)
    )
    return coalesce(
        text.try_cast(DecimalType(38, scale)), when(is_number, overflow_error)
    )


def has_content(text: Column) -> Column:
    """Return true unless ``text`` is null, empty or only spaces."""
    return text.isNotNull() & (trim(text) != "")


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` if it is exactly one valid JSON value of ``data_type``; otherwise return null.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    Wrapping the text in a JSON envelope detects both cases. The envelope uses a random sentinel key so
    that the input cannot close it early or inject another one.
    """
    sentinel = uuid.uuid4().hex
    envelope = from_json(
        concat(
            lit(f'{{"{sentinel}":{{"values":['), text, lit(f'],"{sentinel}":[]}}}}')
        ),
        StructType()
        .add(sentinel, MapType(StringType(), ArrayType(data_type)))
        .add("fault", "string"),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    values = envelope[sentinel]["values"]
    has_expected_keys = map_keys(envelope[sentinel]) == lit(["values", sentinel])
    is_valid = envelope["fault"].isNull() & has_expected_keys & (size(values) == 1)
    return when(is_valid, get(values, 0))
