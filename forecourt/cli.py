"""Command-line interface for schedulers. Each invocation runs one job and exits with an error if it fails."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from forecourt import queries
from forecourt.functions.columns import parse_name_list
from forecourt.functions.crypto import new_key
from forecourt.lake import INGEST_DATE, SAVE_MODES, Lake
from forecourt.metadata import parse_table_specs
from forecourt.network import DAILY_TABLES, TABLES
from forecourt.plans.bronze import REPLACE_DAY, rotate_key, run_bronze
from forecourt.plans.daily import STAGES, run_daily
from forecourt.plans.declared import run_declared
from forecourt.plans.layers import run_gold, run_silver
from forecourt.session import build_session
from forecourt.sources.database import read_snapshot
from forecourt.sources.dataset import table_path
from forecourt.sources.documents import load_documents, load_lines, read_documents
from forecourt.sources.export import export_snapshot
from forecourt.sources.landing import list_landed_files
from forecourt.storage import list_subfolders
from forecourt.streaming.ingest import ingest_new_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    job = options.pop("job")
    master = options.pop("master")
    spark_conf = dict(options.pop("conf"))
    if job is _list_queries:
        _list_queries()
        return
    spark = SparkSession.getActiveSession() or build_session(master, spark_conf)
    lake = Lake(
        spark,
        options.pop("root"),
        prefix=options.pop("prefix"),
        catalog=options.pop("catalog"),
    )
    if lake.root and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        lake.recover()
    job(lake, **options)


def _load(
    lake: Lake, folder: str, metadata: dict | None, overwrite: bool, lines: bool
) -> None:
    table_specs = parse_table_specs(metadata) if metadata else TABLES
    if lines:
        landed_specs = {
            name: table_specs[name]
            for name in list_subfolders(lake.spark, folder)
            if name in table_specs
        }
        load_lines(lake, folder, landed_specs or table_specs, overwrite=overwrite)
    else:
        load_documents(
            lake, read_documents(lake.spark, folder), table_specs, overwrite=overwrite
        )


def _daily(
    lake: Lake,
    also: str,
    run_date: date,
    key: bytes,
    stop_after: str | None,
    **origin: object,
) -> None:
    run_daily(
        lake,
        _read_sources(lake, [*DAILY_TABLES, *parse_name_list(also)], **origin),
        run_date,
        key,
        stop_after=stop_after,
    )


def _export(lake: Lake, tables: str, stamp: datetime, **origin: object) -> None:
    for table, df in _read_sources(lake, parse_name_list(tables), **origin).items():
        print(export_snapshot(lake, df, table, stamp).path)


def _read_sources(
    lake: Lake,
    tables: Sequence[str],
    data_dir: str | None,
    connection: dict | None,
    slices: int,
) -> dict[str, DataFrame]:
    if connection:
        return {
            table: read_snapshot(lake.spark, connection, table, f"id_{table}", slices)
            for table in tables
        }
    if data_dir:
        return {
            table: lake.spark.read.parquet(table_path(data_dir, table))
            for table in tables
        }
    return {table: lake.read(f"source.{table}") for table in tables}


def _ingest_new(
    lake: Lake, table: str, columns: str, encrypt: str, **options: object
) -> None:
    if not columns and table not in TABLES:
        raise ValueError(
            f"{table} is no table of the network, so its --columns must be named"
        )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in parse_name_list(columns) or TABLES[table].schema.names
        ]
    )
    ingest_new_files(
        lake, table=table, schema=schema, encrypt=parse_name_list(encrypt), **options
    )


def _landed(lake: Lake, tables: str) -> None:
    files_df = list_landed_files(
        lake.spark, lake.folder("raw"), parse_name_list(tables)
    )
    files_df.groupBy("folder").agg({"path": "count", "bytes": "sum"}).show(
        len(parse_name_list(tables)), truncate=False
    )


def _show(lake: Lake, query: str, rows: int) -> None:
    lake.sql(query).show(rows, truncate=False)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in :mod:`forecourt.queries` with the signature ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _list_queries() -> None:
    for name, function in sorted(_discover_queries().items()):
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _query(lake: Lake, name: str, data_dir: str, rows: int) -> None:
    available_queries = _discover_queries()
    if name not in available_queries:
        raise ValueError(f"Unknown query {name!r}; the queries command lists them")
    available_queries[name](lake.spark, data_dir).show(rows)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _json_file(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _json_or_file(text: str) -> object:
    return (
        _json_file(text.removeprefix("@")) if text.startswith("@") else json.loads(text)
    )


def _key_file(path: str) -> bytes:
    """Read a hex-encoded key from a file, since CLI arguments are exposed in process lists and scheduler logs."""
    return bytes.fromhex(Path(path).read_text(encoding="ascii"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Layered data jobs on Apache Spark."
    )
    parser.add_argument(
        "--root", help="storage root of the lake: any Hadoop-compatible path"
    )
    parser.add_argument(
        "--prefix", default="", help="text before each layer's database name"
    )
    parser.add_argument("--catalog", help="catalog that holds the layers")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        return subparser

    key_kwargs = {
        "type": _key_file,
        "metavar": "FILE",
        "help": "file that holds the key in hexadecimal",
    }
    run_date_kwargs = {
        "dest": "run_date",
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
    }
    actions_kwargs = {
        "type": _json_or_file,
        "help": "one action or a list of them, as JSON or as @FILE",
    }
    name_list_kwargs = {"default": (), "metavar": "A,B"}

    load = add_command(
        "load", _load, "create the source tables and bulk-load JSON documents into them"
    )
    load.add_argument("folder")
    load.add_argument(
        "--metadata",
        type=_json_file,
        metavar="FILE",
        help="JSON of {table: {column: SQL type}}",
    )
    load.add_argument(
        "--lines",
        action="store_true",
        help="FOLDER/<table> holds files of one JSON array per line",
    )
    load.add_argument("--overwrite", action="store_true")

    declared = add_command(
        "declared",
        run_declared,
        "take declared tables from files of one row per line to bronze",
    )
    declared.add_argument("metadata", type=_json_file, metavar="METADATA_FILE")
    declared.add_argument("folder")
    declared.add_argument(
        "--tables", **name_list_kwargs, help="without it, all that are declared"
    )
    declared.add_argument(
        "--settings",
        type=_json_or_file,
        help="{table: {partition_by, encrypt, external}} or @FILE",
    )
    declared.add_argument("--date", **run_date_kwargs)
    declared.add_argument("--key", **key_kwargs)

    def add_source_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--connection",
            type=_json_file,
            metavar="FILE",
            help="JSON of Spark's JDBC options",
        )
        source_group.add_argument(
            "--data-dir",
            help="folder of Parquet tables; without either, the lake's source tables",
        )
        subparser.add_argument(
            "--slices", type=int, default=8, help="parallel reads per database table"
        )
        return subparser

    export = add_source_args(
        add_command(
            "export", _export, "land a CSV snapshot of each table and print its folder"
        )
    )
    export.add_argument("tables", metavar="A,B")
    export.add_argument(
        "--stamp",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="names the batch",
    )

    landed = add_command(
        "landed",
        _landed,
        "count the files and bytes that remain in the tables' landing folders",
    )
    landed.add_argument("tables", metavar="A,B")

    ingest = add_command(
        "ingest-new",
        _ingest_new,
        "append the exported CSV files that no earlier run took to bronze",
    )
    ingest.add_argument("folder")
    ingest.add_argument("table")
    ingest.add_argument(
        "--columns",
        **name_list_kwargs,
        help="needed unless the table is one of the network's",
    )
    ingest.add_argument("--encrypt", **name_list_kwargs)
    ingest.add_argument("--key", **key_kwargs)
    ingest.add_argument("--date", **run_date_kwargs)

    daily = add_source_args(
        add_command(
            "daily",
            _daily,
            "export the source tables and build bronze, silver and gold",
        )
    )
    daily.add_argument(
        "--also", **name_list_kwargs, help="further tables to keep in bronze"
    )
    daily.add_argument("--date", **run_date_kwargs)
    daily.add_argument("--key", required=True, **key_kwargs)
    daily.add_argument("--stop-after", choices=STAGES)

    bronze = add_command("bronze", run_bronze, "ingest a landing folder")
    bronze.add_argument("folder")
    bronze.add_argument("table")
    bronze.add_argument(
        "--schema", help="column names and types, like 'id bigint, valor decimal(10,2)'"
    )
    bronze.add_argument("--row-tag", help="the XML element that holds one record")
    bronze.add_argument(
        "--partition-by",
        default=INGEST_DATE,
        metavar="A,B",
        help="empty for no partitions",
    )
    bronze.add_argument("--encrypt", **name_list_kwargs)
    encryption_group = bronze.add_mutually_exclusive_group()
    encryption_group.add_argument("--key", **key_kwargs)
    encryption_group.add_argument(
        "--mask",
        dest="key",
        action="store_const",
        const=new_key(),
        help="throw the key away",
    )
    bronze.add_argument("--date", **run_date_kwargs)
    bronze.add_argument(
        "--mode", choices=[*SAVE_MODES, REPLACE_DAY], default="overwrite"
    )
    bronze.add_argument("--external", action="store_true")

    silver = add_command("silver", run_silver, "reshape a bronze table")
    silver.add_argument("table")
    silver.add_argument("actions", **actions_kwargs)
    silver.add_argument("--mode", choices=SAVE_MODES, default="overwrite")
    silver.add_argument("--partition-by", **name_list_kwargs)
    silver.add_argument("--external", action="store_true")

    gold = add_command("gold", run_gold, "build a mart")
    gold.add_argument("table")
    gold.add_argument("actions", **actions_kwargs)
    gold.add_argument("--source", help="the silver table that the first action reads")
    gold.add_argument("--keep", **name_list_kwargs)
    gold.add_argument("--partition-by", **name_list_kwargs)

    rotate = add_command(
        "rotate-key", rotate_key, "re-encrypt columns of a stored table"
    )
    rotate.add_argument("table", help="as layer.name")
    rotate.add_argument("columns", metavar="A,B")
    rotate.add_argument("--old-key", required=True, **key_kwargs)
    rotate.add_argument("--new-key", required=True, **key_kwargs)

    sql = add_command("sql", _show, "print the first rows of a SQL query over the lake")
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20)

    add_command(
        "queries", _list_queries, "list the ready-made queries and what each returns"
    )
    query = add_command(
        "query",
        _query,
        "run a ready-made query over a folder of Parquet tables and print its first rows",
    )
    query.add_argument("name", help="like sales_fact_enriched")
    query.add_argument("data_dir")
    query.add_argument("--rows", type=int, default=20)
    return parser
