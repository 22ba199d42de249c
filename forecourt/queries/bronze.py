"""Landing zone audits and bronze ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from forecourt.functions.crypto import new_key
from forecourt.lake import INGEST_DATE, Lake
from forecourt.network import DAILY_TABLES, SALES_SCHEMA, TAX_ID
from forecourt.operators.evolve import field_paths
from forecourt.operators.protect import decrypt_columns
from forecourt.plans.bronze import run_bronze
from forecourt.queries.sandbox import RUN_DATE, load_archived_objects
from forecourt.sources.csv_files import audit_dialects
from forecourt.sources.dataset import load
from forecourt.sources.export import get_landing_path
from forecourt.sources.json_files import CORRUPT_RECORD
from forecourt.sources.landed_files import is_data_file
from forecourt.sources.landing import list_landed_files, summarize_folders
from forecourt.sources.objects import restore_objects

# Field paths and types across all historical versions of the JSON sales schema.
_JSON_FIELDS = {
    name: "bigint" if name.startswith("id_") else "string"
    for name in SALES_SCHEMA.names
}
_JSON_FIELDS |= {
    "canal": "string",
    "pagamento.forma": "string",
    "pagamento.parcelas": "bigint",
}


def _restore_landing_folder(lake: Lake, data_dir: str, folder: str) -> str:
    restore_objects(
        load_archived_objects(lake.spark, data_dir, folder).select(
            "caminho", "conteudo"
        ),
        lake.folder("raw"),
    )
    return get_landing_path(lake, folder)


def landing_format_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing folder's file counts, size and formats, and whether it can be ingested."""
    objects_df = load(spark, data_dir, "arquivos_raw")
    return summarize_folders(
        objects_df.select(
            col("caminho").alias("path"), octet_length("conteudo").alias("bytes")
        )
    )


def landing_dialect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter and header of each landed CSV file, and count its total and ragged records."""
    path = col("caminho")
    csv_files_df = load(spark, data_dir, "arquivos_raw").filter(
        is_data_file(path) & path.rlike(r"(?i)\.csv\z")
    )
    return audit_dialects(csv_files_df.select("caminho", "conteudo"), "conteudo")


def landing_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan storage for unencrypted data files remaining in the daily tables' landing folders."""
    lake = Lake.sandbox(spark)
    restore_objects(
        load(spark, data_dir, "arquivos_raw").select("caminho", "conteudo"),
        lake.folder("raw"),
    )
    return list_landed_files(spark, lake.folder("raw"), DAILY_TABLES)


def bronze_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed customer files with the tax id encrypted, and return the decrypted table."""
    lake = Lake.sandbox(spark)
    encryption_key = new_key()
    landing_path = _restore_landing_folder(lake, data_dir, "clientes")
    bronze_df = run_bronze(
        lake,
        landing_path,
        "clientes",
        encrypt=[TAX_ID],
        key=encryption_key,
        external=True,
        run_date=RUN_DATE,
    )
    return decrypt_columns(bronze_df, [TAX_ID], encryption_key)


def bronze_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed sales files as string columns, using the run date as the ingestion date."""
    lake = Lake.sandbox(spark)
    return run_bronze(
        lake,
        _restore_landing_folder(lake, data_dir, "vendas"),
        "vendas",
        external=True,
        run_date=RUN_DATE,
    )


def bronze_ingest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed seller files on two consecutive days. Each run overwrites the whole table."""
    lake = Lake.sandbox(spark)
    landing_path = _restore_landing_folder(lake, data_dir, "vendedores")
    run_bronze(lake, landing_path, "vendedores", external=True, run_date=RUN_DATE)
    return run_bronze(
        lake,
        landing_path,
        "vendedores",
        external=True,
        run_date=RUN_DATE + timedelta(days=1),
    )


def bronze_ingest_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branches' mixed-dialect CSV files using the sales schema, adding a ``malformed`` flag."""
    lake = Lake.sandbox(spark)
    landing_path = _restore_landing_folder(lake, data_dir, "vendas_filiais")
    return run_bronze(
        lake, landing_path, "vendas_filiais", schema=SALES_SCHEMA, run_date=RUN_DATE
    )


def bronze_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the plain text notes from the miscellaneous (``avulsos``) folder, one row per line."""
    lake = Lake.sandbox(spark)
    notes_df = load_archived_objects(spark, data_dir, "avulsos").filter(
        col("caminho").endswith(".txt")
    )
    restore_objects(notes_df.select("caminho", "conteudo"), lake.folder("raw"))
    return run_bronze(
        lake, get_landing_path(lake, "avulsos"), "notas", run_date=RUN_DATE
    )


def bronze_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines sales with an inferred schema, keeping corrupt records, and return them flattened."""
    lake = Lake.sandbox(spark)
    bronze_df = run_bronze(
        lake,
        _restore_landing_folder(lake, data_dir, "vendas_json"),
        "vendas_json",
        run_date=RUN_DATE,
    )
    existing_fields = set(field_paths(bronze_df.schema))
    flattened_columns = [
        (col(path) if path in existing_fields else lit(None))
        .try_cast(type_name)
        .alias(path.replace(".", "_"))
        for path, type_name in _JSON_FIELDS.items()
    ]
    return bronze_df.select(*flattened_columns, CORRUPT_RECORD, INGEST_DATE)
