"""Joins on same-named keys, with a predictable column layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from forecourt.functions.columns import get_name_normalizer, named, require_columns
from forecourt.operators.sizing import is_broadcastable
from forecourt.operators.skew import (
    JoinSkew,
    skew_safe_join,
    find_hot_keys_per_key_set,
    join_many_to_one,
)

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")

# Spark's aliases for these join types, with underscores removed.
_JOIN_TYPE_ALIASES = {
    "leftouter": "left",
    "rightouter": "right",
    "outer": "full",
    "fullouter": "full",
    "leftsemi": "semi",
    "leftanti": "anti",
}


def join_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffix: str = "_b",
    skew: JoinSkew | None = None,
) -> DataFrame:
    """Join on ``keys``, returning all left columns in order followed by the right side's non-key columns.

    Right columns whose names collide with left columns get ``suffix``. Null keys never match, and
    unmatched right rows keep their own key. Semi and anti joins return only the left columns.

    A join key that is a string on only one side is compared in the other side's type; strings that cannot
    be cast never match. The output key is a string whenever its value can come from the string side.
    """
    normalized_how = how.lower().replace("_", "")
    join_type = _JOIN_TYPE_ALIASES.get(normalized_how, normalized_how)
    if join_type not in JOIN_TYPES:
        raise ValueError(
            f"Unknown join type {how!r}; use one of {', '.join(JOIN_TYPES)}"
        )
    if not keys:
        raise ValueError("A join needs at least one key")
    require_columns(left, keys)
    require_columns(right, keys)

    right_aliases = (
        {}
        if join_type in ("semi", "anti")
        else _resolve_right_column_names(left, right, keys, suffix)
    )
    columns = {name: named(name) for name in [*left.columns, *right_aliases.values()]}
    right = right.select(
        *map(named, keys),
        *(named(old).alias(new) for old, new in right_aliases.items()),
    )
    for index, key in enumerate(keys):
        left_is_string, right_is_string = (
            side.schema[key].dataType.typeName() == "string" for side in (left, right)
        )
        if left_is_string != right_is_string and (
            left_is_string or join_type in ("right", "full")
        ):
            left_key = f"_left_key{index}"
            right_key = f"_right_key{index}"
            left = left.withColumn(left_key, named(key).cast("string"))
            right = right.withColumn(right_key, named(key).cast("string"))
            columns[key] = coalesce(
                left_key, right_key if join_type in ("right", "full") else left_key
            ).alias(key)
    return skew_safe_join(left, right, keys, join_type, skew).select(*columns.values())


def _resolve_right_column_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str
) -> dict[str, str]:
    normalize = get_name_normalizer(left.sparkSession)
    used = {normalize(name) for name in left.columns}
    aliases = {
        name: name + suffix if normalize(name) in used else name
        for name in right.columns
        if name not in keys
    }
    for name in aliases.values():
        if normalize(name) in used:
            raise ValueError(
                f"The join would have two columns called {name}; rename one or choose another suffix"
            )
        used.add(normalize(name))
    return aliases


def enrich(
    fact: DataFrame,
    dimensions: Sequence[DataFrame],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each dimension to ``fact`` without dropping or duplicating rows.

    A dimension's first column is its join key, which must be unique and also be a column of ``fact``.
    List large dimensions first so that rows are still narrow when they are shuffled. Hot keys are
    detected in ``sample_from``, which defaults to ``fact``.
    """
    result, columns = fact, list(fact.columns)
    sample_df = fact if sample_from is None else sample_from
    shuffle_keys = [
        dimension.columns[0]
        for dimension in dimensions
        if not is_broadcastable(dimension)
    ]
    hot_keys = (
        dict(
            zip(
                shuffle_keys,
                find_hot_keys_per_key_set(sample_df, [[key] for key in shuffle_keys]),
                strict=True,
            )
        )
        if shuffle_keys
        else {}
    )
    for dimension in dimensions:
        key, *attributes = dimension.columns
        result = join_many_to_one(
            result, dimension, [key], sample_from=sample_df, hot=hot_keys.get(key)
        )
        columns += attributes
    return result.select(*map(named, columns))
