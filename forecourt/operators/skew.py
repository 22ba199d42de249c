"""Skew-safe equi-joins for tables where one key accounts for a large share of the rows.

Adaptive query execution splits skewed partitions only in some plans: not next to an aggregate, not in a
full join, and never on the null-supplying side. :func:`skew_safe_join` covers those cases too. It
detects hot keys from a sample, salts their rows across many tasks, and replicates only the matching
rows on the other side. Sampling affects only partitioning, so the result always equals a plain join.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType

from forecourt.functions.columns import all_not_null, named
from forecourt.operators.sizing import is_broadcastable, get_shuffle_partitions

# Minimum row count for a hot key, regardless of table size. Can be overridden in the session config.
HOT_KEY_ROWS = 20_000
HOT_KEY_ROWS_SETTING = "spark.forecourt.hotKeyRows"

_SAMPLED_ROWS_PER_HOT_KEY = 50
_HOT_KEYS_PER_PARTITION = 4
_SALT_BUCKETS_PER_PARTITION = 8
_FILTERING_JOINS = ("semi", "anti")


class HotKey(NamedTuple):
    """A hot key's values, estimated row count and number of salt buckets (``pieces``)."""

    values: tuple
    rows: int
    pieces: int


class JoinSkew(NamedTuple):
    """The hot keys on each side of a join."""

    left: list[HotKey]
    right: list[HotKey]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[HotKey]:
    """Return the keys, including null, whose rows would fill at least a quarter of an average shuffle partition.

    There are at most four such keys per partition, regardless of table size.
    """
    return find_hot_keys_per_key_set(df, [keys])[0]


def find_hot_keys_per_key_set(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[HotKey]]:
    """Find hot keys for several sets of key columns from a single sample; see :func:`find_hot_keys`."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    set_names = [f"set{index}" for index in range(len(key_sets))]
    key_structs = [
        struct(*map(named, keys)).cast(df.select(*map(named, keys)).schema.toNullable())
        for keys in key_sets
    ]
    # The first row is the grand total. The limit allows for that row plus the maximum number of hot keys.
    counts = (
        df.select(*key_structs)
        .toDF(*set_names)
        .sample(fraction, seed=0)
        .groupingSets([[], *([name] for name in set_names)], *set_names)
        .agg(ceil(count("*") / fraction).alias("rows"))
        .where(col("rows") >= min_rows)
        .orderBy(desc("rows"))
        .limit(1 + len(set_names) * _HOT_KEYS_PER_PARTITION * num_partitions)
        .toArrow()
        .to_pylist()
    )
    rows_per_partition = counts[0]["rows"] // num_partitions if counts else 0
    rows_per_bucket = max(
        1, max(min_rows, rows_per_partition) // _SALT_BUCKETS_PER_PARTITION
    )
    hot_counts = [
        row
        for row in counts
        if row["rows"] * _HOT_KEYS_PER_PARTITION > rows_per_partition
    ]
    return [
        [
            HotKey(
                tuple(row[name].values()), row["rows"], row["rows"] // rows_per_bucket
            )
            for row in hot_counts
            if row[name]
        ]
        for name in set_names
    ]


def measure_skew(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> JoinSkew:
    """Find the hot keys on both sides of a join, skipping any side that is small enough to broadcast."""
    return JoinSkew(
        *(
            [] if is_broadcastable(side) else find_hot_keys(side, keys)
            for side in (left, right)
        )
    )


def _scatter(df: DataFrame) -> Column:
    """Return a hash for salting rows that share a key, including exact duplicates read by different tasks.

    Unlike ``rand()``, it does not depend on row order, so it is deterministic across task retries.
    """
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(spark_partition_id(), *map(named, atomic_columns[:2]))


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: JoinSkew | None = None,
) -> DataFrame:
    """Run an inner, left, right, full, semi or anti join on ``keys``, handling hot keys on either side.

    Mismatched key types are cast by :func:`align_key_types`. To join the same two tables
    several times, call :func:`measure_skew` on the aligned keys and pass the result as ``skew``.
    """
    keys = list(keys)
    left, right = align_key_types(left, right, keys)
    if how in _FILTERING_JOINS:
        return join_many_to_one(
            left,
            right.select(*map(named, keys)).distinct(),
            keys,
            how,
            hot=skew and skew.left,
        )
    if (is_broadcastable(right) and how in ("inner", "left")) or (
        is_broadcastable(left) and how in ("inner", "right")
    ):
        return left.join(right, keys, how)
    return _salted_join(left, right, keys, how, skew or measure_skew(left, right, keys))


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    hot: list[HotKey] | None = None,
) -> DataFrame:
    """Run a skew-safe inner, left, semi or anti join where ``right`` has one row per key.

    If ``left`` is expensive to compute, pass a cheaper table with a similar key distribution as
    ``sample_from``, or pass its known hot keys as ``hot``.
    """
    keys_df = (left if sample_from is None else sample_from).select(*map(named, keys))
    if _find_mismatched_key_types(left, right, keys):
        keys_df = align_key_types(keys_df, right, keys)[0]
        hot = None
        left, right = align_key_types(left, right, keys)
    if is_broadcastable(right):
        return left.join(right, list(keys), how)
    return _salted_join(
        left,
        right,
        list(keys),
        how,
        JoinSkew(find_hot_keys(keys_df, keys) if hot is None else hot, []),
    )


def align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast each join key to a common type: the wider type, or the non-string type if one side is a string.

    Strings that cannot be cast become null and therefore never match.
    """
    casts = {}
    for key in _find_mismatched_key_types(left, right, keys):
        non_string_dfs = [
            side.select(named(key))
            for side in (left, right)
            if side.schema[key].dataType.typeName() != "string"
        ]
        casts[key] = named(key).try_cast(
            non_string_dfs[0].union(non_string_dfs[-1]).schema[0].dataType
        )
    return (
        (left.withColumns(casts), right.withColumns(casts)) if casts else (left, right)
    )


def _find_mismatched_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return [key for key in keys if left_types[key] != right_types[key]]


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, skew: JoinSkew
) -> DataFrame:
    if not (skew.left or skew.right):
        return left.join(right, keys, how)

    # A key that is hot on both sides is salted on the side where it has more rows.
    keys_with_side = [(key, "left") for key in skew.left] + [
        (key, "right") for key in skew.right
    ]
    salt_specs = {
        key.values: (side, key.pieces)
        for key, side in sorted(keys_with_side, key=lambda pair: pair[0].rows)
    }
    schema = (
        left.select(*map(named, keys))
        .schema.toNullable()
        .add("_dealt", "string")
        .add("_pieces", "long")
    )
    rows = [
        dict(zip(schema.names, values + spec, strict=True))
        for values, spec in salt_specs.items()
    ]
    hot_keys_df = left.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )

    joined_df = _salt(left, "left", keys, hot_keys_df).join(
        _salt(right, "right", keys, hot_keys_df), [*keys, "_salt"], how
    )
    if how not in ("inner", *_FILTERING_JOINS):
        # A hot key always exists on the salted side, so a replica in an empty salt bucket is not truly unmatched.
        joined_df = joined_df.where("NOT (_left_copy <=> true AND _right_copy IS NULL)")
        joined_df = joined_df.where("NOT (_right_copy <=> true AND _left_copy IS NULL)")
    return joined_df.drop("_salt", "_left_copy", "_right_copy")


def _salt(df: DataFrame, side: str, keys: list[str], hot: DataFrame) -> DataFrame:
    """Add ``_salt``: one bucket per hot-key row on the salted side, every bucket on the replicated side, else 0."""
    is_salted_side = col("_dealt") == side
    first_salt = (
        when(~all_not_null(keys), col("_scatter"))
        .when(is_salted_side, pmod("_scatter", "_pieces"))
        .otherwise(lit(0).cast("long"))
    )
    last_salt = when(~is_salted_side, col("_pieces") - 1).otherwise(first_salt)
    return (
        df.withColumn("_scatter", _scatter(df))
        .join(broadcast(hot), keys, "left")
        .select(
            *map(named, df.columns),
            coalesce(~is_salted_side, lit(False)).alias(f"_{side}_copy"),
            explode(sequence(first_salt, last_salt)).alias("_salt"),
        )
    )
