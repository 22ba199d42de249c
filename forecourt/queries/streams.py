"""Streaming queries that replay the stored tables in batches. Each job stops after a batch and resumes for the next."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt.functions.crypto import new_key
from forecourt.functions.parsing import parse_as
from forecourt.lake import Lake
from forecourt.network import CREATED_AT, DELIVERY_DATE, SALES_SCHEMA, TABLES, TAX_ID
from forecourt.operators.protect import decrypt_columns
from forecourt.plans.marts import total
from forecourt.queries.sandbox import RUN_DATE, load_archived_objects
from forecourt.sources.dataset import load, load_all
from forecourt.sources.export import get_landing_path
from forecourt.sources.objects import restore_objects
from forecourt.storage import make_folder
from forecourt.streaming import customers, sales
from forecourt.streaming.ingest import ingest_new_files
from forecourt.streaming.replay import replay, build_batch_filters
from forecourt.streaming.runner import BATCH_ID_COLUMN


def _replay_table(
    lake: Lake, data_dir: str, table: str, order_by: str
) -> Iterator[DataFrame]:
    return replay(lake, table, load(lake.spark, data_dir, table), order_by)


def stream_bronze_consume_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer files as they land, each exactly once, and return bronze with the tax id decrypted."""
    lake = Lake.sandbox(spark)
    key = new_key()
    objects = load_archived_objects(spark, data_dir, "clientes")
    folder = get_landing_path(lake, "clientes")
    schema = TABLES["clientes"].text_schema
    make_folder(spark, folder)
    ingest = partial(
        ingest_new_files,
        lake,
        folder,
        "clientes",
        schema,
        RUN_DATE,
        encrypt=[TAX_ID],
        key=key,
    )
    for batch_filter in build_batch_filters(objects, "modificado_em", waves=2):
        restore_objects(
            objects.filter(batch_filter).select("caminho", "conteudo"),
            lake.folder("raw"),
        )
        ingest()
    return decrypt_columns(ingest(), [TAX_ID], key)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales extracts, dropping resent rows no matter how late they arrive."""
    lake = Lake.sandbox(spark)
    for extracts in _replay_table(lake, data_dir, "vendas_lotes", DELIVERY_DATE):
        sales.deduplicate_stream(lake, extracts.drop(DELIVERY_DATE))
    return lake.read(sales.DISTINCT_TABLE).drop(BATCH_ID_COLUMN)


def stream_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the sales extracts to silver or quarantine, and aggregate both tables by delivery date and outcome."""
    lake = Lake.sandbox(spark)
    for extracts in _replay_table(lake, data_dir, "vendas_lotes", DELIVERY_DATE):
        sales.route_by_quality(lake, extracts)
    accepted = lake.read(sales.ACCEPTED_TABLE).select(
        DELIVERY_DATE, lit("accepted").alias("outcome"), "valor_pago"
    )
    parsed_amount = parse_as(col("valor_pago"), SALES_SCHEMA["valor_pago"].dataType)
    rejected = lake.read(sales.REJECTED_TABLE).select(
        DELIVERY_DATE, "reason", parsed_amount
    )
    outcomes = accepted.union(rejected).groupBy(DELIVERY_DATE, "outcome")
    return outcomes.agg(
        count("*").alias("row_count"), total("valor_pago").alias("amount")
    )


def stream_sales_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sales stream with vehicle, seller, dealership and discount."""
    lake = Lake.sandbox(spark)
    tables = load_all(spark, data_dir, "veiculos", "vendedores", "concessionarias")
    for sales_stream in _replay_table(lake, data_dir, "vendas", CREATED_AT):
        sales.enrich_sales(lake, sales_stream, tables)
    return lake.read(sales.ENRICHED_TABLE).drop(BATCH_ID_COLUMN)


def stream_dealership_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per dealership, counting late-arriving sales under their sale date."""
    lake = Lake.sandbox(spark)
    for sales_stream in _replay_table(lake, data_dir, "vendas", CREATED_AT):
        sales.track_daily_revenue(lake, sales_stream)
    return lake.read(sales.DAILY_REVENUE_TABLE)


def stream_customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's sales metrics incrementally as sales arrive."""
    lake = Lake.sandbox(spark)
    for sales_stream in _replay_table(lake, data_dir, "vendas", CREATED_AT):
        sales.track_customer_metrics(lake, sales_stream)
    return lake.read(sales.METRICS_TABLE).drop(*sales.INTERNAL_COLUMNS)


def stream_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order changes and return the current state of each customer."""
    lake = Lake.sandbox(spark)
    for changes in _replay_table(lake, data_dir, "clientes_lotes", DELIVERY_DATE):
        customers.track_customers(lake, changes)
    return lake.read(customers.TRACKED_TABLE)


def stream_new_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases within 30 days of signup with a stream-stream join of registrations and sales."""
    lake = Lake.sandbox(spark)
    replays = (
        _replay_table(lake, data_dir, table, CREATED_AT)
        for table in ("clientes", "vendas")
    )
    for registrations, sales_stream in zip(*replays, strict=True):
        customers.match_early_purchases(lake, registrations, sales_stream)
    return lake.read(customers.EARLY_PURCHASES_TABLE).drop(BATCH_ID_COLUMN)
