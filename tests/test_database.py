"""Tests for JDBC snapshots, using a Derby database embedded in the Spark process."""

import json
import uuid
from decimal import Decimal

import pytest

from forecourt import new_key
from forecourt.cli import main
from forecourt.network import DAILY_TABLES
from forecourt.operators.protect import decrypt_columns
from forecourt.queries.daily_sql import DAILY_SUMMARY
from forecourt.sources.dataset import load_all
from tests.helpers import assert_matches_sql, parse_utc, data_dir, make_df, write_files

SCHEMA = "id bigint, paid decimal(10,2), sold timestamp"
ROWS = [
    (None, Decimal("0.01"), None),
    (-(2**40), None, parse_utc("2024-02-29 23:59:59.999999")),
    *[(7, Decimal("99999999.99"), parse_utc("2025-01-01"))] * 2,
    (2**62, Decimal(-5), parse_utc("2023-06-01 00:00:00.000001")),
]


@pytest.fixture(scope="module")
def connection(spark):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    options = {"url": f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"}
    for table, rows in {"sales": ROWS, "no_ids": ROWS[:1]}.items():
        make_df(spark, rows, SCHEMA).write.format("jdbc").options(
            **options, dbtable=table
        ).save()
    return options


def test_daily_run_from_jdbc_matches_file_based_result(spark, connection, tmp_path):
    input_dir, key = data_dir("sf0.001"), new_key()
    for table, df in load_all(spark, input_dir, *DAILY_TABLES).items():
        df.write.format("jdbc").options(**connection, dbtable=table).save()
    write_files(tmp_path, {"jdbc.json": json.dumps(connection), "key": key.hex()})
    lake_args = ["--root", str(tmp_path / "lake"), "--prefix", "from_database_"]
    main(
        [
            *lake_args,
            "daily",
            "--key",
            str(tmp_path / "key"),
            "--connection",
            str(tmp_path / "jdbc.json"),
        ]
    )
    summary = spark.table("from_database_gold.analise_vendas_clientes")
    assert_matches_sql(
        decrypt_columns(summary, ["cpf_cnpj"], key), input_dir, DAILY_SUMMARY
    )
