"""Tests for the Feistel permutation and the shard assignment built on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forecourt.llm import queries
from forecourt.llm.recipe import read_table
from forecourt.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.helpers import data_dir, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_empty_documents,
    generate_text,
    make_dirty_documents,
)


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    assert sorted(assignments) == sorted(
        (position % num_shards, position // num_shards)
        for position in range(len(assignments))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1_000])
def test_feistel_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted = spark.range(size).select(
        "id", permutation.forward(col("id")).alias("to")
    )
    ids, positions, restored_ids = zip(
        *collect_sorted_rows(
            permuted.withColumn("back", permutation.inverse(col("to")))
        ),
        strict=True,
    )
    assert sorted(positions) == list(range(size)) and restored_ids == ids


def test_feistel_permutation_is_uncorrelated_and_invertible_for_a_trillion_rows(spark):
    size = 10**12 + 1
    permutation_a = FeistelPermutation(size, seed=1)
    permutation_b = FeistelPermutation(size, seed=2)
    last_rows = spark.range(size - 2_000, size)
    permuted = last_rows.select(
        "id",
        permutation_a.forward(col("id")).alias("to"),
        permutation_b.forward(col("id")),
    )
    columns = np.array(
        collect_sorted_rows(
            permuted.withColumn("back", permutation_a.inverse(col("to")))
        )
    ).T
    assert columns.max() < size and (columns[0] == columns[3]).all()
    assert np.abs(np.corrcoef(columns[:3]) - np.eye(3)).max() < 0.1


def test_shard_assignment_covers_all_rows_and_is_independent_of_partitioning(spark):
    docs, _ = make_dirty_documents(
        spark,
        [generate_text(n, 3) for n in range(40)] + [generate_text("long", 100_000)],
    )
    assigned = assign_shards(docs, 5)
    rows = collect_sorted_rows(assigned.select("doc_id", "text", "shard", "slot"))
    assert Counter(row[:2] for row in rows) == Counter(
        collect_sorted_rows(docs.select("doc_id", "text"))
    )
    assert_shards_balanced_and_contiguous([row[2:] for row in rows], 5)
    assert rows == collect_sorted_rows(
        assign_shards(docs.repartition(7), 5).select("doc_id", "text", "shard", "slot")
    )
    assert set(assigned.columns) == set(
        docs.columns
    ) and "Python" not in get_physical_plan(assigned)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).selectExpr("id AS doc_id", "'x' AS text"), 3),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(33))


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(make_empty_documents(spark), 3).isEmpty()


def test_shuffled_shards_query_balances_shards_and_reports_sizes_and_checksums(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_by_id(queries.shuffled_shards(spark, input_dir))
    assert_shards_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in rows.values()], 24
    )
    for doc_id, text in collect_sorted_rows(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ):
        assert (rows[doc_id]["size"], rows[doc_id]["text_crc32"]) == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
        )
