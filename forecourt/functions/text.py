"""Column expressions for cleaning names, addresses and Brazilian tax ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

_CPF_DIGITS = 11
_CNPJ_DIGITS = 14


def _collapse_whitespace(text: Column | str, pattern: str) -> Column:
    return nullif(trim(regexp_replace(text, pattern, " ")), lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse and trim whitespace for display. Return null if the result is empty."""
    return _collapse_whitespace(text, r"[ \t\r\n\xA0]+")


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase ``text`` and collapse spaces, tabs and line breaks for matching. Accents are preserved."""
    return _collapse_whitespace(lower(text), r"[ \t\r\n]+")


def extract_digits(text: Column | str) -> Column:
    """Return the ASCII digits of ``text`` in order, or null if it has none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def tax_kind(digits: Column) -> Column:
    """Classify a tax id as ``cpf`` (individual), ``cnpj`` (company), ``missing`` or ``invalid``.

    An id made of a single repeated digit is a placeholder and counts as invalid. Check digits are not validated.
    """
    return (
        when(digits.isNull(), "missing")
        .when(replace(digits, substring(digits, 1, 1)) == "", "invalid")
        .when(length(digits) == _CPF_DIGITS, "cpf")
        .when(length(digits) == _CNPJ_DIGITS, "cnpj")
        .otherwise("invalid")
    )
