"""Tests that skew-safe joins and windows match native Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from forecourt.operators.joins import JOIN_TYPES, enrich, join_tables
from forecourt.operators.ordered import join_as_of, add_window_columns
from forecourt.operators.skew import HOT_KEY_ROWS_SETTING, skew_safe_join, find_hot_keys
from forecourt.session import scoped_settings
from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 240_000


def make_skewed_rows(seed, hot_key_counts):
    rng = random.Random(seed)
    keys = [key for key, count in hot_key_counts.items() for _ in range(count)] + [
        rng.randint(1, 30) for _ in range(60)
    ]
    return [
        (key, "x" if rng.random() < 0.9 else None, rng.randint(0, 2)) for key in keys
    ]


@pytest.fixture
def uncoalesced(spark):
    """Use 16 fixed shuffle partitions, with AQE and auto-broadcast disabled, so that task skew is measurable."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with scoped_settings(spark, settings):
        yield


def get_max_task_share(df):
    # Hash every column so that the optimizer cannot prune the joins and windows that produce them.
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max(F.hash("*"))).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def make_skewed_df(spark, hot_key, hot_time="id"):
    columns = [
        f"if(id % 3 = 0, {hot_key}, id) AS key",
        f"if(id % 3 = 0, {hot_time}, id) AS time",
    ]
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(*columns)


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("keys", [["k"], ["k", "j"]])
def test_salted_join_matches_native_join(spark, as_if_large, how, keys):
    # Key 1 is hot on the left, 2 on the right, and 3 and null on both sides. Keys 98 and 99 are unmatched.
    left_df = make_df(
        spark,
        make_skewed_rows(1, {1: 70, 3: 40, 98: 40, None: 40}),
        "k int, j string, a int",
    ).select(*keys, "a")
    right_df = make_df(
        spark,
        make_skewed_rows(2, {2: 70, 3: 60, 99: 40, None: 40}),
        "k int, j string, b int",
    ).select(*keys, "b")
    joined_df = skew_safe_join(left_df, right_df, keys, how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, collect_sorted_rows(left_df.join(right_df, keys, how)))


def test_only_hot_keys_are_reported(spark):
    (hot_key,) = find_hot_keys(make_skewed_df(spark, 7), ["key"])
    assert hot_key.values == (7,) and hot_key.rows == pytest.approx(
        NUM_ROWS / 3, rel=0.25
    )


@pytest.mark.parametrize(
    ("hot_key", "hot_time"), [("7", "id"), ("NULL", "id"), ("7", "7")]
)
def test_lookup_joins_spread_hot_keys_including_nulls_and_duplicates(
    spark, uncoalesced, hot_key, hot_time
):
    fact_df = make_skewed_df(spark, hot_key, hot_time)
    dimension_df = (
        spark.range(NUM_ROWS)
        .groupBy(col("id").alias("key"))
        .agg(F.count("*").alias("since"))
    )
    assert get_max_task_share(fact_df.join(dimension_df, "key", "left")) > 1 / 3
    assert get_max_task_share(enrich(fact_df, [dimension_df])) < 0.12
    assert (
        get_max_task_share(join_as_of(fact_df, dimension_df, "key", "time", "since"))
        < 0.12
    )


def test_running_totals_spread_a_hot_key(spark, uncoalesced):
    numbered_df = add_window_columns(
        make_skewed_df(spark, -1), "key", ["time"], totals={"number": lit(1)}
    )
    assert get_max_task_share(numbered_df) < 0.12
    assert numbered_df.filter("key = -1 AND number != time / 3 + 1").isEmpty()


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        enrich(
            make_skewed_df(spark, 7),
            [make_df(spark, [(7, "x")], "key long, name string")],
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("misleading_sample", [False, True])
def test_sliced_window_matches_native_window(spark, as_if_large, misleading_sample):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaabbc"), time // 3, time, rng.choice([None] * 8 + [1, 5]))
        for time in range(300)
    ]
    df = make_df(
        spark,
        [*rows, ("a", None, -1, 9), (None, 1, 1, 1)],
        "key string, day int, time long, value int",
    )
    # Range boundaries from an unrepresentative sample leave many slices empty.
    sample_df = df.withColumn("day", col("day") % 2 + 50) if misleading_sample else None
    value = col("value")
    result_df = add_window_columns(
        df,
        "key",
        ["day", "time"],
        totals={"t": value},
        previous={"p": value},
        following={"f": value},
        sample_from=sample_df,
    )

    window = Window.partitionBy("key").orderBy("day", "time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_columns = [
        F.sum(value).over(window),
        last(value, ignorenulls=True).over(preceding_window),
        lead(value).over(window),
    ]
    assert "_slice" in get_physical_plan(result_df)
    assert_rows_equal(
        result_df,
        collect_sorted_rows(
            df.select(
                "*", *(when(isnotnull("key"), column) for column in native_columns)
            )
        ),
    )


def test_join_column_order_suffixes_and_right_only_keys(spark):
    left_df = make_df(spark, [("l1", 1), ("l0", None)], "v string, k int")
    right_df = make_df(
        spark,
        [(1, "r1", True), (2, "r2", False), (None, "r0", None)],
        "k int, V string, w boolean",
    )
    joined_df = join_tables(left_df, right_df, ["k"], "full_outer")
    assert joined_df.columns == ["v", "k", "V_b", "w"]
    unmatched = [
        ("l0", None, None, None),
        (None, 2, "r2", False),
        (None, None, "r0", None),
    ]
    assert_rows_equal(joined_df, [("l1", 1, "r1", True), *unmatched])
    assert_rows_equal(join_tables(left_df, right_df, ["k"], "anti"), [("l0", None)])
    with pytest.raises(ValueError, match="two columns called V_b"):
        join_tables(joined_df.drop("w"), right_df, ["k"])


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_hot_key_is_spread_when_join_key_types_differ(spark, uncoalesced, key_type):
    fact_df = make_skewed_df(spark, 7).withColumn("key", col("key").cast(key_type))
    joined_df = join_tables(
        fact_df,
        spark.range(NUM_ROWS).selectExpr("id AS key", "id AS since"),
        ["key"],
        "left",
    )
    assert get_max_task_share(joined_df) < 0.12
    assert joined_df.filter("since IS NOT NULL").count() == NUM_ROWS


def test_non_numeric_string_key_is_unmatched_and_preserved(spark, as_if_large):
    string_df = make_df(
        spark,
        [("7", "hot")] * 30 + [("007", "padded"), ("sete", "word")],
        "k string, a string",
    )
    numeric_df = make_df(spark, [(7, "seven"), (8, "eight")], "k long, b string")
    matched = [("7", "hot", "seven")] * 30 + [("007", "padded", "seven")]
    assert_rows_equal(join_tables(string_df, numeric_df, ["k"]), matched)
    assert_rows_equal(
        join_tables(string_df, numeric_df, ["k"], "anti"), [("sete", "word")]
    )
    assert_rows_equal(
        join_tables(string_df, numeric_df, ["k"], "full"),
        [*matched, ("sete", "word", None), ("8", None, "eight")],
    )
    assert_rows_equal(
        join_tables(numeric_df, string_df, ["k"], "right").filter("b IS NULL"),
        [("sete", None, "word")],
    )
    assert_rows_equal(join_tables(numeric_df, string_df, ["k"], "semi"), [(7, "seven")])


def test_hot_key_and_split_counts_scale_with_shuffle_partitions(spark):
    with scoped_settings(
        spark, {HOT_KEY_ROWS_SETTING: "20", "spark.sql.shuffle.partitions": "2000"}
    ):
        hot_keys = find_hot_keys(
            spark.range(1_500 * 40).selectExpr("id % 1500 AS key"), ["key"]
        )
        assert len(hot_keys) == 1_500 and min(key.pieces for key in hot_keys) > 1
        (hot_key,) = find_hot_keys(make_skewed_df(spark, 7), ["key"])
        assert hot_key.rows / hot_key.pieces <= NUM_ROWS / 2_000 / 7
