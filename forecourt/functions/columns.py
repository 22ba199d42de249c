"""Helpers for column names that come from files or job parameters and may contain special characters."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains a dot."""
    return col(quote_identifier(name))


def parse_name_list(names: str | Iterable[str] | None) -> list[str]:
    """Return a list of names from an iterable or a comma-separated string, as passed by schedulers."""
    if isinstance(names, str):
        return [name.strip() for name in names.split(",") if name.strip()]
    return list(names or ())


def make_unique_names(names: Sequence[str]) -> list[str]:
    """Add a positional suffix to column names that are empty or case-insensitive duplicates.

    Among duplicates, the first lowercase name is left unchanged, or the first name if none is lowercase.
    """
    preferred_positions: dict[str, int] = {}
    for position, name in sorted(
        enumerate(names), key=lambda entry: entry[1] != entry[1].lower()
    ):
        preferred_positions.setdefault(name.lower(), position)
    return [
        (
            name
            if name and preferred_positions[name.lower()] == position
            else f"{name}_c{position}"
        )
        for position, name in enumerate(names)
    ]


def get_name_normalizer(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that normalizes column names according to the session's case sensitivity."""
    return (
        str
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``. The check is case-sensitive."""
    available = df.columns
    if missing := [name for name in dict.fromkeys(names) if name not in available]:
        raise ValueError(
            f"Missing columns: {', '.join(missing)}. Available: {', '.join(available)}"
        )


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated and in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))
