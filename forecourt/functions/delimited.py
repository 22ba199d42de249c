"""Column expressions for parsing delimited text where the delimiter varies by row.

Delimiters are ignored inside a quoted span, which runs from a double quote to the next one or the end of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    concat,
    exists,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

# Supported delimiters for landed files, in tie-break order.
DELIMITERS = {"soh": "\x01", "tab": "\t", "comma": ",", "semicolon": ";", "pipe": "|"}

_QUOTED_SPAN_PATTERN = '"[^"]*+"?+'
_RECORD_PATTERN = rf'(?:{_QUOTED_SPAN_PATTERN}|[^"\r\n]++|\r(?!\n))++'


def count_occurrences(text: Column, character: Column | str) -> Column:
    """Count the occurrences of a single-byte ``character`` in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def mask_quoted(text: Column) -> Column:
    """Replace each quoted span in ``text`` with a placeholder letter so that only unquoted delimiters remain."""
    return regexp_replace(text, _QUOTED_SPAN_PATTERN, "q")


def remove_stray_quotes(record: Column) -> Column:
    """Remove quotes inside the unquoted fields of ``record``, since they do not start a quoted span."""
    quoted_field_pattern = f'(?<![^{"".join(DELIMITERS.values())}])"(?:[^"]++|"")*+"?'
    return regexp_replace(record, f'({quoted_field_pattern})|"', "$1")


def first_record(content: Column) -> Column:
    """Return the first non-empty record in a file's content, or null if there is none."""
    return regexp_substr(content, lit(_RECORD_PATTERN))


def detect_delimiter(record: Column) -> Column:
    """Return the most frequent delimiter outside quotes, defaulting to a comma."""
    masked = mask_quoted(record)
    counts = array(
        *(count_occurrences(masked, character) for character in DELIMITERS.values())
    )
    max_count = array_max(counts)
    delimiter = substring(
        lit("".join(DELIMITERS.values())),
        array_position(counts, max_count).cast("int"),
        1,
    )
    return when(max_count > 0, delimiter).when(max_count == 0, ",")


def delimiter_name(delimiter: Column) -> Column:
    """Look up the name of ``delimiter`` in :data:`DELIMITERS`."""
    return coalesce(
        *(when(delimiter == character, name) for name, character in DELIMITERS.items())
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'(?s)\A *"(.*)" *\z', "$1")
    return when(unquoted == field, field).otherwise(
        replace(unquoted, lit('""'), lit('"'))
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split ``record`` into fields and unquote them."""
    field_pattern = replace(
        lit(f'[D]((?:{_QUOTED_SPAN_PATTERN}|[^"D]++)*+)'), lit("D"), delimiter
    )
    quote_aware_split = transform(
        regexp_extract_all(concat(delimiter, record), field_pattern), _unquote
    )
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, concat(lit("\\"), delimiter))
    )


def looks_like_header(fields: Column) -> Column:
    """Return true unless a field is all digits, since column names are assumed to be non-numeric."""
    return ~exists(fields, lambda field: field.rlike(r"\A *[0-9]+ *\z"))
