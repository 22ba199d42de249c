"""Tests for the daily pipeline and the CLI. All names and tax ids are synthetic."""

import csv
import gzip
import json
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from forecourt import Lake, new_key, run_daily
from forecourt.cli import main
from forecourt.network import TABLES
from forecourt.operators.protect import decrypt_columns
from forecourt.plans import daily
from forecourt.plans.bronze import rotate_key
from forecourt.sources.export import export_snapshot
from tests.helpers import (
    assert_rows_equal,
    parse_utc,
    data_dir,
    data_files,
    fail_on_read,
    make_df,
    write_files,
)

RUN_DATE = date(2025, 7, 4)
TAX_ID = "123.456.789-00"
EARLY = parse_utc("2024-01-01 00:00:00.000001")
LATE = parse_utc("2024-12-31 23:00")
SOURCE_ROWS = {
    "clientes": [
        (1, TAX_ID, 'Zor "Vel"', "Rua Kel,\r\n1", 4),
        (2, None, "", None, None),
    ],
    "vendedores": [(7, "Tri"), (7, "Tri"), (None, "Dov")],
    "vendas": [
        (10, 1, 4, 7, 1, Decimal("0.10"), LATE),
        (11, 1, 4, 99, 1, Decimal("0.20"), EARLY),
        (None, 1, 4, 7, 1, None, None),
    ],
}
EXPECTED_SUMMARY = [
    ("1", 'Zor "Vel"', TAX_ID, "Rua Kel,\r\n1", "4", 2, 0.3, 0.15, EARLY, LATE, 2),
    ("2", None, None, None, None, 0, None, None, None, None, 0),
]


@pytest.fixture
def sources(spark):
    return {
        table: make_df(spark, rows, TABLES[table].schema)
        for table, rows in SOURCE_ROWS.items()
    }


@pytest.mark.parametrize("stop_after", [None, *daily.STAGES])
def test_rerun_is_idempotent_after_stopping_at_any_stage(lake, sources, stop_after):
    key = new_key()
    run_daily(lake, sources, RUN_DATE, key, stop_after=stop_after)
    assert bool(data_files(lake.folder("raw"))) == bool(stop_after)
    assert_rows_equal(
        decrypt_columns(run_daily(lake, sources, RUN_DATE, key), ["cpf_cnpj"], key),
        EXPECTED_SUMMARY,
    )
    assert not data_files(lake.folder("raw"))


def test_raw_batches_and_bronze_tables_are_compressed(lake, sources):
    run_daily(lake, sources, RUN_DATE, new_key(), stop_after="bronze")
    for table, rows in SOURCE_ROWS.items():
        raw_dir = lake.folder("raw", table)
        raw_row_count = 0
        for name in data_files(raw_dir):
            with gzip.open(
                Path(raw_dir.removeprefix("file:"), name), "rt", newline=""
            ) as file:
                header, *records = csv.reader(file)
            assert name.endswith(".csv.gz") and header == sources[table].columns
            raw_row_count += len(records)
        assert raw_row_count == len(rows)
        bronze_files = data_files(lake.folder("bronze", table))
        assert bronze_files and all(
            name.endswith(".zstd.parquet") for name in bronze_files
        )


def test_layers_have_expected_layout_and_no_plaintext_tax_id(lake, sources):
    run_daily(lake, sources, RUN_DATE, new_key())
    external_tables = [*(f"bronze.{table}" for table in sources), "silver.clientes"]
    for table in [
        *external_tables,
        "silver.vendedores",
        "gold.analise_vendas_clientes",
    ]:
        layout = lake.describe(table)
        assert layout["type"] == ("EXTERNAL" if table in external_tables else "MANAGED")
        assert layout.get("partition_columns") == (
            None if table.startswith("gold") else ["dt_ingest"]
        )
        assert TAX_ID not in str(lake.read(table).collect())
    assert {
        dtype for _, dtype in lake.read("bronze.vendas").drop("dt_ingest").dtypes
    } == {"string"}
    assert_rows_equal(
        lake.read("silver.vendedores").select("nome", "ativo"),
        [("Tri", True), ("Tri", True), ("Dov", False)],
    )


def test_run_succeeds_after_key_rotation_in_all_layers(lake, sources):
    old_key, rotated_key = new_key(), new_key()
    run_daily(lake, sources, RUN_DATE, old_key)
    for table in ("bronze.clientes", "silver.clientes", "gold.analise_vendas_clientes"):
        rotated_df = rotate_key(lake, table, ["cpf_cnpj"], old_key, rotated_key)
        assert_rows_equal(
            decrypt_columns(rotated_df, ["cpf_cnpj"], rotated_key).select("cpf_cnpj"),
            [(TAX_ID,), (None,)],
        )
    assert_rows_equal(
        decrypt_columns(
            run_daily(lake, sources, RUN_DATE, rotated_key), ["cpf_cnpj"], rotated_key
        ),
        EXPECTED_SUMMARY,
    )


def test_unrelated_batches_are_logged_but_not_ingested_or_deleted(
    lake, sources, caplog
):
    for table in ("vendas", "veiculos"):
        export_snapshot(lake, sources["vendas"], table, parse_utc("2025-07-03 02:00"))
    existing_files = data_files(lake.folder("raw"))
    run_daily(lake, sources, RUN_DATE, new_key())
    assert lake.read("bronze.vendas").count() == 3
    assert data_files(lake.folder("raw")) == existing_files
    assert f"remain in {lake.folder('raw', 'vendas')}\n" in caplog.text


def test_failed_step_aborts_run_and_preserves_raw_files(lake, sources):
    with pytest.raises(Exception, match="made to fail"):
        run_daily(
            lake,
            sources | {"vendas": fail_on_read(sources["vendas"])},
            RUN_DATE,
            new_key(),
        )
    assert data_files(lake.folder("raw", "clientes")) and not lake.exists(
        "bronze.clientes"
    )
    with pytest.raises(AnalysisException):
        daily.publish_customer_summary(lake)


def test_truncated_raw_file_aborts_run(lake, sources, monkeypatch):
    def export_with_truncated_file(*args):
        batch = export_snapshot(*args)
        write_files(
            Path(batch.path.removeprefix("file:")), {"part-cut.csv": "header\n1,cut o"}
        )
        return batch

    monkeypatch.setattr(daily, "export_snapshot", export_with_truncated_file)
    with pytest.raises(Exception, match="is damaged"):
        run_daily(lake, sources, RUN_DATE, new_key())


def test_cli_jobs_share_state_only_through_storage(spark, tmp_path, capsys):
    old_key = new_key()
    rotated_key = new_key()
    root = str(tmp_path / "lake")
    source_json = json.dumps(SOURCE_ROWS, default=str)
    files = {"old": old_key.hex() + "\n", "new": rotated_key.hex()}
    files |= {"loads/a.json": source_json, "extra/a.csv": "id;n\n1;2\n1;3\n2;4\n"}
    write_files(
        tmp_path,
        files
        | {
            "sum.json": '{"action": "aggregate", "group_by": "id", "measures": "n:sum"}'
        },
    )

    def run_cli(*args):
        # A unique prefix gives each call an empty catalog, simulating a new process.
        main(["--root", root, "--prefix", f"cli_{uuid.uuid4().hex}_", *map(str, args)])

    run_cli("load", tmp_path / "loads")
    for _ in range(2):
        run_cli("daily", "--date", RUN_DATE, "--key", tmp_path / "old")
    key_args = ["--old-key", tmp_path / "old", "--new-key", tmp_path / "new"]
    run_cli("rotate-key", "gold.analise_vendas_clientes", "cpf_cnpj", *key_args)
    run_cli("daily", "--date", RUN_DATE, "--key", tmp_path / "new")
    run_cli("bronze", tmp_path / "extra", "extra")
    run_cli("silver", "extra", '{"action": "filter", "column": "id", "value": "1"}')
    run_cli("gold", "extra", f"@{tmp_path / 'sum.json'}", "--source", "extra")
    run_cli("sql", "SELECT concat('total ', sum_n) FROM {gold}.extra")
    run_cli("queries")
    run_cli("query", "approx_heavy_keys", data_dir("sf0.001"))

    stdout = capsys.readouterr().out
    assert (
        "total 5.0" in stdout
        and "approx_rows" in stdout
        and "orphan_keys: Every" in stdout
    )
    lake = Lake(spark, root, prefix="cli_reader_")
    lake.recover()
    assert_rows_equal(
        decrypt_columns(
            lake.read("gold.analise_vendas_clientes"), ["cpf_cnpj"], rotated_key
        ),
        EXPECTED_SUMMARY,
    )


def test_cli_loads_exports_and_ingests_declared_table(spark, tmp_path, capsys):
    key = new_key()
    root = str(tmp_path / "lake")
    prefix = f"cli_{uuid.uuid4().hex}_"
    metadata = {
        "tabelas": {
            "parts": {"id": "INTEGER", "name": "VARCHAR(4)"},
            "unused": {"id": "INTEGER"},
        }
    }
    files = {"key": key.hex(), "metadata.json": json.dumps(metadata)}
    write_files(
        tmp_path,
        files
        | {"loads/parts/a.jsonl": '[1, "bolt"]\n\n[2, "too long"]\n[3] junk\n[4]\n'},
    )

    def run_cli(*args):
        main(["--root", root, "--prefix", prefix, *map(str, args)])

    table_args = [
        "--tables",
        "parts",
        "--settings",
        '{"parts": {"partition_by": null, "encrypt": "name"}}',
    ]
    run_cli(
        "declared",
        tmp_path / "metadata.json",
        tmp_path / "loads",
        *table_args,
        "--key",
        tmp_path / "key",
        "--date",
        RUN_DATE,
    )
    run_cli("export", "parts")
    for _ in range(2):
        run_cli("ingest-new", f"{root}/raw/parts", "streamed", "--columns", "id,name")
    run_cli("landed", "parts,absent")

    lake = Lake(spark, root, prefix=prefix)
    assert_rows_equal(
        decrypt_columns(lake.read("bronze.parts"), ["name"], key),
        [("1", "bolt", RUN_DATE), ("4", None, RUN_DATE)],
    )
    assert (
        "partition_columns" not in lake.describe("bronze.parts")
        and "|parts " in capsys.readouterr().out
    )
    assert_rows_equal(
        lake.read("quarantine.source_load").select("reason"),
        [("too_long",), ("bad_document",)],
    )
    assert_rows_equal(
        lake.read("bronze.streamed").select("id", "name"), [("1", "bolt"), ("4", None)]
    )
