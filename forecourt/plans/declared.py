"""Metadata-driven ingestion from input files through the landing zone to bronze."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from forecourt.functions.columns import parse_name_list
from forecourt.functions.crypto import validate_key
from forecourt.lake import Lake
from forecourt.metadata import parse_table_specs
from forecourt.plans.bronze import ingest_export
from forecourt.plans.daily import SCHEDULED_TIME
from forecourt.session import run_concurrently
from forecourt.sources.documents import load_lines
from forecourt.sources.export import export_snapshot


def run_declared(
    lake: Lake,
    metadata: Mapping[str, Mapping],
    folder: str,
    run_date: date,
    *,
    tables: str | Sequence[str] = (),
    settings: Mapping[str, Mapping[str, object]] | None = None,
    key: bytes | None = None,
) -> dict[str, DataFrame]:
    """Create, load, export and ingest ``tables`` (default: all in ``metadata``) and return their bronze tables.

    ``<folder>/<table>`` holds a table's input files, one JSON array per line. ``settings`` provides per-table
    ``partition_by``, ``encrypt`` and ``external`` options; see :func:`~forecourt.plans.bronze.write_bronze`.
    Every step overwrites its output, so the job is safe to rerun. Each batch lands as gzipped CSV and is
    deleted after ingestion.
    """
    table_specs, settings = parse_table_specs(metadata), settings or {}
    table_names = parse_name_list(tables) or list(table_specs)
    if unknown_tables := [
        name for name in [*table_names, *settings] if name not in table_specs
    ]:
        raise ValueError(f"The metadata does not declare {', '.join(unknown_tables)}")
    if any(settings.get(name, {}).get("encrypt") for name in table_names):
        validate_key(key)

    run_timestamp = datetime.combine(run_date, SCHEDULED_TIME)
    sources = load_lines(
        lake,
        folder,
        {name: table_specs[name] for name in table_names},
        load_time=run_timestamp,
        overwrite=True,
    )

    def export_and_ingest(table: str) -> DataFrame:
        batch = export_snapshot(
            lake, sources[table], table, run_timestamp, compressed=True
        )
        write_options = {"key": key, "run_date": run_date, **settings.get(table, {})}
        bronze_df = ingest_export(
            lake, batch.path, table, sources[table].columns, **write_options
        )
        batch.remove()
        return bronze_df

    return dict(
        zip(
            sources,
            run_concurrently(
                lake.spark, [partial(export_and_ingest, table) for table in sources]
            ),
            strict=True,
        )
    )
