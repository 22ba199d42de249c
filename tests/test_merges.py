"""Tests for the write scope and failure recovery of upserts, merges and incremental refreshes."""

import uuid
from contextlib import suppress
from decimal import Decimal

import pytest

from forecourt import new_key
from forecourt.lake import BASE_SUFFIX, RECENT_SUFFIX, Lake
from forecourt.network import CUSTOMERS_SCHEMA, SALES_SCHEMA, TABLES
from forecourt.operators.history import diff_snapshots
from forecourt.operators.protect import decrypt_columns, encrypt_columns
from forecourt.plans import current_sales, customers, keyed
from forecourt.plans.bronze import rotate_key
from tests.helpers import (
    assert_rows_equal,
    parse_utc,
    data_files,
    make_df,
    get_physical_plan,
)

JANUARY, FEBRUARY, MARCH, LATER = (
    parse_utc(f"2025-{month:02d}-15") for month in (1, 2, 3, 7)
)


def sale(sale_id, customer_id, amount, sold, updated_at=MARCH):
    return (
        sale_id,
        1,
        1,
        1,
        customer_id,
        amount and Decimal(amount),
        sold,
        MARCH,
        updated_at,
    )


def make_raw_sales_df(spark, sales):
    return make_df(
        spark,
        [[value and str(value) for value in row] for row in sales],
        TABLES["vendas"].text_schema,
    )


@pytest.fixture
def started(spark, lake):
    snapshot = [
        sale(1, 10, 100, JANUARY),
        sale(2, 20, 200, FEBRUARY),
        sale(3, 30, 300, MARCH),
        sale(4, 30, None, None),
    ]
    current_sales.init_current_sales(lake, make_df(spark, snapshot, SALES_SCHEMA))
    return lake.describe(current_sales.CURRENT_TABLE)["location"]


@pytest.mark.parametrize("large", [False, True])
def test_merge_rewrites_only_changed_partitions_and_clears_empty_ones(
    spark, lake, started, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    files_before = data_files(started)
    moved = sale(1, 10, 100, MARCH, LATER)
    stale = sale(2, 20, 1, FEBRUARY, JANUARY)
    new = sale(5, 50, 5, None)
    invalid_rows = [sale(None, 1, 1, MARCH), sale(3, "thirty", 1, MARCH, LATER)]
    extract_df = make_raw_sales_df(spark, [moved, stale, new, *invalid_rows])

    current_sales.merge_extracts(lake, extract_df, "monday")
    assert_rows_equal(
        current_sales.with_merge_outcome(lake).select(
            "id_vendas", "data_venda", "outcome"
        ),
        [
            (1, MARCH, "updated"),
            (2, FEBRUARY, "unchanged"),
            (3, MARCH, "unchanged"),
            (4, None, "unchanged"),
            (5, None, "inserted"),
        ],
    )
    files_after = data_files(started)
    assert {name.split("/")[0] for name in files_before & files_after} == {
        "sale_month=2025-02"
    }

    current_sales.merge_extracts(lake, extract_df, "monday")
    assert data_files(started) == files_after
    quarantined_df = lake.read(current_sales.QUARANTINE_TABLE).select(
        "id_vendas", "id_clientes", "failed_columns"
    )
    assert_rows_equal(quarantined_df, [(None, "1", ""), ("3", "thirty", "id_clientes")])


@pytest.mark.parametrize(
    "interrupted_at", [None, "replace", "overwrite_partitions", "write_partition"]
)
def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, lake, started, monkeypatch, interrupted_at
):
    current_sales.init_customer_metrics(lake)
    correction_df = make_df(spark, [sale(1, 20, 50, MARCH, LATER)], SALES_SCHEMA)
    with monkeypatch.context() as patch, suppress(ZeroDivisionError):
        if interrupted_at:
            patch.setattr(lake, interrupted_at, lambda *_: 1 / 0)
        current_sales.refresh_customer_metrics(lake, correction_df)

    metrics_df = current_sales.refresh_customer_metrics(lake, correction_df)
    assert_rows_equal(
        metrics_df,
        [
            (20, 2, 250.0, 125.0, FEBRUARY, MARCH, 1),
            (30, 2, 300.0, 300.0, MARCH, MARCH, 1),
        ],
    )
    assert_rows_equal(
        lake.read(current_sales.CURRENT_TABLE).select("id_vendas"),
        [(1,), (2,), (3,), (4,)],
    )


def test_customer_upsert_handles_duplicate_and_out_of_order_extracts(spark, lake):
    newer_rows = [(1, None, None, "new", None, None, MARCH), (None, None, "no id")]
    older_rows = [(1, "tax id", "name", "old", 4, None, JANUARY), (2, None, "other")]
    for batch, rows in [
        ("tuesday", newer_rows),
        ("monday", older_rows),
        ("tuesday", newer_rows),
    ]:
        current_df = customers.apply_customer_extract(
            lake, make_df(spark, rows, CUSTOMERS_SCHEMA), batch
        )
    assert_rows_equal(
        current_df.select("id_clientes", "cliente", "endereco"),
        [(1, None, "new"), (2, "other", None)],
    )
    assert_rows_equal(
        lake.read(customers.UNIDENTIFIED_TABLE).select("cliente", "batch"),
        [("no id", "tuesday")],
    )


def customer_rows(spark, ids, name, updated_at):
    return make_df(
        spark,
        [
            (customer_id, None, name, None, None, None, updated_at)
            for customer_id in ids
        ],
        CUSTOMERS_SCHEMA,
    )


def test_small_upsert_skips_base_rewrite_and_recovers_in_new_catalog(spark, lake):
    table = customers.CURRENT_TABLE
    customers.apply_customer_extract(
        lake, customer_rows(spark, range(5_000), "old", JANUARY), "snapshot"
    )
    base_files = lake.read(table + BASE_SUFFIX).inputFiles()
    current_df = customers.apply_customer_extract(
        lake, customer_rows(spark, [1, 2, -3], "new", MARCH), "extract"
    )
    assert (
        lake.read(table + BASE_SUFFIX).inputFiles() == base_files
        and lake.read(table + RECENT_SUFFIX).count() == 3
    )
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(
        current_df
    ) and "SortMergeJoin" not in get_physical_plan(current_df)

    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{uuid.uuid4().hex}_")
    assert table in restarted_lake.recover()
    current_df = customers.apply_customer_extract(
        restarted_lake, customer_rows(spark, [2], "newer", LATER), "later"
    )
    assert_rows_equal(
        current_df.groupBy("cliente").count(),
        [("old", 4_998), ("new", 2), ("newer", 1)],
    )


def test_growing_table_is_compacted_into_buckets_and_avoids_shuffle(
    spark, lake, as_if_large, monkeypatch
):
    table = customers.CURRENT_TABLE
    monkeypatch.setattr(keyed, "_NEGLIGIBLE_BYTES", 0)
    for num_buckets, ids in [(None, range(10)), (3, range(100)), (5, range(2_000))]:
        monkeypatch.setattr(
            keyed,
            "bucket_count",
            lambda _spark, _size, num_buckets=num_buckets: num_buckets,
        )
        customers.apply_customer_extract(
            lake, customer_rows(spark, ids, "old", JANUARY), "growth"
        )
        keyed.compact(lake, table)
        assert lake.describe(table + BASE_SUFFIX).get("num_buckets") == num_buckets

    current_df = customers.apply_customer_extract(
        lake, customer_rows(spark, range(400, 9_000), "new", MARCH), "extract"
    )
    assert (
        lake.read(table + RECENT_SUFFIX).isEmpty()
        and len(lake.read(table + BASE_SUFFIX).inputFiles()) == 5
    )
    assert (
        "Exchange"
        not in get_physical_plan(current_df)
        .partition("LeftAnti")[2]
        .partition("Scan parquet")[0]
    )
    assert_rows_equal(
        current_df.groupBy("cliente").count(), [("old", 400), ("new", 8_600)]
    )


def test_keyed_table_supports_encryption_key_rotation(spark, lake):
    original_key, rotated_key = new_key(), new_key()
    for ids, name, updated_at in [([1, 2], "old", JANUARY), ([2], "new", MARCH)]:
        extract_df = encrypt_columns(
            customer_rows(spark, ids, name, updated_at), ["cliente"], original_key
        )
        customers.apply_customer_extract(lake, extract_df, name)
    rotated_df = rotate_key(
        lake, customers.CURRENT_TABLE, "cliente", original_key, rotated_key
    )
    assert_rows_equal(
        decrypt_columns(rotated_df, ["cliente"], rotated_key).select(
            "id_clientes", "cliente"
        ),
        [(1, "old"), (2, "new")],
    )


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    schema = "id int, a string, b string, ignored int"
    old_df = make_df(
        spark,
        [(1, None, None), (2, "x", None, 1), (3, "x", None), (4, "x", "y")],
        schema,
    )
    new_df = make_df(
        spark,
        [(5, None, None), (2, "x", None, 2), (3, "X", ""), (4, "x", None)],
        schema,
    )
    expected = [
        (1, "delete", None),
        (5, "insert", None),
        (3, "update", "a,b"),
        (4, "update", "b"),
    ]
    assert_rows_equal(diff_snapshots(old_df, new_df, "id", ["a", "b"]), expected)
