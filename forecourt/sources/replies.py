"""Parse stored crew-roster API responses into one row and one message per person."""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from forecourt.functions.parsing import parse_json

# Default message template and greeting, and the fallback roster for failed requests.
MESSAGE = "{name} is currently in space flying on the {craft}! {greeting}"
GREETING = "Hello! :)"
FALLBACK_ROSTER = ({"name": "Unknown", "craft": "Unknown"},)

_PERSON_SCHEMA = StructType().add("name", "string").add("craft", "string")
_ROSTER_SCHEMA = (
    StructType().add("number", "long").add("people", ArrayType(_PERSON_SCHEMA))
)
_MIN_HTTP_ERROR_STATUS = 400


def explode_rosters(
    responses: DataFrame, fallback: Sequence[Mapping[str, str]] = FALLBACK_ROSTER
) -> DataFrame:
    """Explode each response into one row per person, in list order.

    A response that timed out, has an error status, or lacks an integer ``number`` or a list of
    ``people`` yields the ``fallback`` roster instead, flagged by ``used_fallback``.
    """
    body = when(col("status_http") < _MIN_HTTP_ERROR_STATUS, col("corpo"))
    parsed_df = responses.select(
        "id_resposta", parse_json(body, _ROSTER_SCHEMA).alias("roster")
    )
    number = col("roster.number")
    people = col("roster.people")
    is_invalid = number.isNull() | people.isNull() | exists(people, isnull)
    fallback_people = array(
        *(
            struct(*(lit(person[field]) for field in _PERSON_SCHEMA.names))
            for person in fallback
        )
    )
    rosters = parsed_df.select(
        "id_resposta",
        when(is_invalid, len(fallback)).otherwise(number).alias("reported_number"),
        is_invalid.alias("used_fallback"),
        when(is_invalid, fallback_people.cast(ArrayType(_PERSON_SCHEMA)))
        .otherwise(people)
        .alias("people"),
    )
    # A non-outer explode would make Spark add a filter that parses every response a second time.
    exploded_df = rosters.select(
        "*", posexplode_outer("people").alias("index", "person")
    ).filter(isnotnull("index"))
    return exploded_df.select(
        "id_resposta",
        (col("index") + 1).alias("list_position"),
        "reported_number",
        "used_fallback",
        "person.*",
    )


def add_messages(
    people: DataFrame, greeting: str = GREETING, template: str = MESSAGE
) -> DataFrame:
    """Render ``template`` into ``message`` using the greeting and the row's columns; null if any value used is null."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            parts.append(
                lit(greeting) if field == "greeting" else col(field).cast("string")
            )
    return people.withColumn("message", concat(*parts))
