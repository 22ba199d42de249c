"""Tests that streams write every row exactly once, even when a micro-batch is replayed."""

import os
import uuid
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import Lake, new_key
from forecourt.network import TABLES
from forecourt.operators.protect import decrypt_columns
from forecourt.plans.bronze import rotate_key
from forecourt.queries import streams, streams_sql
from forecourt.sources.export import export_snapshot, get_landing_path
from forecourt.streaming import customers, runner, sales
from forecourt.streaming.ingest import ingest_new_files
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    data_files,
    make_df,
    write_files,
)

RUN_DATE = date(2025, 7, 4)
SELLERS_SCHEMA = TABLES["vendedores"].text_schema

EXPECTED_SQL = {
    streams.stream_sales_dedup: streams_sql.DISTINCT_EXTRACT_ROWS,
    streams.stream_sales_quarantine: streams_sql.OUTCOMES_PER_DELIVERY,
    streams.stream_sales_enrichment: streams_sql.ENRICHED_SALES,
    streams.stream_dealership_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.stream_customer_sales_summary: streams_sql.CUSTOMER_METRICS,
    streams.stream_customers_upsert: streams_sql.TRACKED_CUSTOMERS,
    streams.stream_new_customer_sales: streams_sql.EARLY_PURCHASES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, awkward_dir, monkeypatch, query
):
    crashed_batch_ids = set()

    def drain_with_crash(lake, stream, table, store, **options):
        def store_then_crash(batch_df, batch_id):
            store(batch_df, batch_id)
            if batch_id < 2 and batch_id not in crashed_batch_ids:
                crashed_batch_ids.add(batch_id)
                raise RuntimeError("made to fail")

        try:
            runner.drain(lake, stream, table, store_then_crash, **options)
        except StreamingQueryException:
            runner.drain(lake, stream, table, store_then_crash, **options)

    for module in (sales, customers):
        monkeypatch.setattr(module, "drain", drain_with_crash)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED_SQL[query])
    assert crashed_batch_ids == {0, 1} and not spark.streams.active


@pytest.mark.parametrize("order", [("clientes", "vendas"), ("vendas", "clientes")])
def test_stream_join_matches_regardless_of_arrival_order(spark, lake, tmp_path, order):
    registered_at = parse_utc("2024-01-10")
    last_eligible_time = registered_at + timedelta(days=30, microseconds=-1)
    rows = {
        "clientes": {"id_clientes": 1, "data_inclusao": registered_at},
        "vendas": {"id_vendas": 5, "id_clientes": 1, "data_venda": last_eligible_time},
    }
    folders = {
        table: write_files(tmp_path / table, {"_placeholder": ""}) for table in rows
    }
    input_streams = [
        spark.readStream.schema(TABLES[table].schema).parquet(folder)
        for table, folder in folders.items()
    ]
    for table in [*order, order[0]]:
        make_df(spark, [rows[table]], TABLES[table].schema).write.parquet(
            folders[table], mode="append"
        )
        customers.match_early_purchases(lake, *input_streams)
    assert_rows_equal(
        lake.read(customers.EARLY_PURCHASES_TABLE),
        [(1, registered_at, 5, last_eligible_time, 1)],
    )


def test_files_are_encrypted_and_ingested_once_regardless_of_age(lake, tmp_path):
    def ingest(run_date):
        return ingest_new_files(
            lake,
            str(tmp_path / "in"),
            "t",
            SELLERS_SCHEMA,
            run_date,
            encrypt=["nome"],
            key=new_key(),
        )

    write_files(tmp_path, {"in/new.csv": "id,nome\n1,Zor Vel\n"})
    ingest(RUN_DATE)
    write_files(tmp_path, {"in/old.csv": "id,nome\n1,Zor Vel\n"})
    os.utime(tmp_path / "in/old.csv", (10**9, 10**9))
    ingest(date(2025, 7, 5))
    stored_df = ingest(date(2025, 7, 6))
    assert_rows_equal(
        stored_df.select("caminho", "dt_ingest"),
        [("in/new.csv", RUN_DATE), ("in/old.csv", date(2025, 7, 5))],
    )
    assert "Zor Vel" not in str(stored_df.collect())
    assert sorted(path.name for path in Path(tmp_path, "in").iterdir()) == [
        "new.csv",
        "old.csv",
    ]


def test_streaming_table_resumes_in_new_catalog_and_rejects_key_rotation(
    spark, lake, tmp_path
):
    key = new_key()
    folder = write_files(tmp_path, {"a.csv": "id,nome\n1,Zor\n"})
    ingest_new_files(
        lake, folder, "t", SELLERS_SCHEMA, RUN_DATE, encrypt=["nome"], key=key
    )
    with pytest.raises(ValueError, match="stream"):
        rotate_key(lake, "bronze.t", ["nome"], key, new_key())

    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{uuid.uuid4().hex}_")
    restarted_lake.recover()
    write_files(tmp_path, {"b.csv": "id,nome\n2,Vel\n"})
    stored_df = ingest_new_files(
        restarted_lake, folder, "t", SELLERS_SCHEMA, RUN_DATE, encrypt=["nome"], key=key
    )
    assert_rows_equal(
        decrypt_columns(stored_df, ["nome"], key).select("nome"), [("Zor",), ("Vel",)]
    )


def test_discards_only_requested_batches_from_ingested_folder(spark, lake):
    df = make_df(spark, [("1",)], SELLERS_SCHEMA)
    folder = get_landing_path(lake, "t")
    retained_batch, discarded_batch = (
        export_snapshot(lake, df, "t", parse_utc(day))
        for day in ("2025-07-03", "2025-07-04")
    )
    unrelated_batch = export_snapshot(lake, df, "other", parse_utc("2025-07-04"))
    with pytest.raises(ValueError, match="may not be discarded"):
        ingest_new_files(
            lake, folder, "t", SELLERS_SCHEMA, RUN_DATE, discard=[unrelated_batch]
        )
    assert (
        ingest_new_files(
            lake, folder, "t", SELLERS_SCHEMA, RUN_DATE, discard=[discarded_batch]
        ).count()
        == 2
    )
    assert [
        bool(data_files(batch.path))
        for batch in (retained_batch, discarded_batch, unrelated_batch)
    ] == [True, False, True]


def test_file_arriving_after_listing_is_retained_for_next_run(spark, lake, monkeypatch):
    batch = export_snapshot(
        lake, make_df(spark, [("1",)], SELLERS_SCHEMA), "t", parse_utc("2025-07-04")
    )
    folder = get_landing_path(lake, "t")

    def write_late_file_then_remove(original_remove=batch.remove):
        write_files(
            Path(batch.path.removeprefix("file:")), {"part-late.csv": "id\n2\n"}
        )
        original_remove()

    monkeypatch.setattr(batch, "remove", write_late_file_then_remove)
    ingest_new_files(lake, folder, "t", SELLERS_SCHEMA, RUN_DATE, discard=[batch])
    assert data_files(batch.path) == {"part-late.csv"}
    assert_rows_equal(
        ingest_new_files(lake, folder, "t", SELLERS_SCHEMA, RUN_DATE).select(
            "id_vendedores"
        ),
        [("1",), ("2",)],
    )


def test_micro_batch_prunes_unrelated_period_partitions(spark, lake, tmp_path):
    folders = {
        table: write_files(tmp_path / table, {"_placeholder": ""})
        for table in ("clientes", "vendas")
    }
    input_streams = [
        spark.readStream.schema(TABLES[table].schema).parquet(folder)
        for table, folder in folders.items()
    ]

    def ingest_sales(*sale_dates):
        rows = [
            {"id_vendas": 1, "id_clientes": 1, "data_venda": parse_utc(day)}
            for day in sale_dates
        ]
        make_df(spark, rows, TABLES["vendas"].schema).write.parquet(
            folders["vendas"], mode="append"
        )
        customers.match_early_purchases(lake, *input_streams)

    ingest_sales("2023-06-01")
    # Corrupt this partition's file so that the stream fails if it is read.
    (partition_file,) = Path(lake.root.removeprefix("file:")).rglob("period=*/part-*")
    partition_file.write_bytes(bytes(partition_file.stat().st_size))
    ingest_sales("2022-01-01", "2025-01-01")
