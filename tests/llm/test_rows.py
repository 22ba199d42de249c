"""Tests for deduplication and bucketing by id, and for globally ordered running totals and row numbers."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.llm.lines import remove_repeated_lines
from forecourt.llm.rows import (
    add_row_numbers,
    deduplicate_by_id,
    add_running_total,
    write_bucketed_by_id,
    exclude_ids,
)
from forecourt.llm.secret_scan import find_secrets
from forecourt.llm.suffix_dedup import remove_repeated_passages
from forecourt.session import scoped_settings
from forecourt.storage import job_scratch
from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    assert_rows_equal(
        deduplicate_by_id(make_df(spark, rows, "doc_id long, text string, n int")),
        [(1, "b", 2), (2, None, 4)],
    )


def test_unique_ids_are_not_shuffled(spark):
    docs = make_df(spark, [(1, "a"), (2, "a")], "doc_id long, text string")
    assert "Exchange" not in get_physical_plan(deduplicate_by_id(docs))


def without_the_first(docs):
    return exclude_ids(docs, make_df(docs.sparkSession, [(0,)], "doc_id long"))


@pytest.mark.parametrize(
    "operator",
    [without_the_first, remove_repeated_lines, remove_repeated_passages, find_secrets],
)
def test_bucketing_by_id_avoids_shuffling_text_in_joins(spark, as_if_large, operator):
    def shuffles_text(df):
        return bool(
            re.search(r"Exchange\nInput .*\b(text|content|row)#", get_physical_plan(df))
        )

    docs = make_df(
        spark,
        enumerate([None, "", *["a token line\n" * 9] * 3]),
        "doc_id long, text string",
    )
    tables_before = spark.catalog.listTables()
    with job_scratch(spark) as scratch:
        unbucketed = operator(scratch.materialize(docs))
        bucketed = operator(write_bucketed_by_id(docs, scratch))
        assert shuffles_text(unbucketed) and not shuffles_text(bucketed)
        assert (
            sorted(bucketed.collect()) == sorted(unbucketed.collect())
            and spark.catalog.listTables() == tables_before
        )


def test_running_totals_carry_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None] * 3 + list("abc")), key, rng.randint(0, 9))
        for key in range(400)
    ]
    df = make_df(spark, rows, "group string, key int, amount int")
    expected_total = F.sum("amount").over(
        Window.partitionBy("group").orderBy("key")
    ) - col("amount")
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        totals = add_running_total(
            df, [col("key")], col("amount"), "ahead", within=col("group")
        )
        assert_rows_equal(
            totals, collect_sorted_rows(df.withColumn("ahead", expected_total))
        )


def test_row_numbers_are_contiguous_and_duplicate_keys_span_partitions(spark):
    df = spark.range(0, 3_000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS key")
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        numbered, count = add_row_numbers(df, [col("key")], "n")
    assert count == 3_000 and collect_sorted_rows(numbered) == [
        (key, n) for n, (key,) in enumerate(collect_sorted_rows(df))
    ]
    assert len(numbered.inputFiles()) > 10
