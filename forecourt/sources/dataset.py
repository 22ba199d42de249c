"""Read the dealership network's tables from a folder of ``<table>.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from forecourt.network import DELIVERY_DATE, TABLES
from forecourt.storage import join_path


def _with_delivery_date(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(DELIVERY_DATE, DateType())])


# The source tables, plus daily extracts, landed objects and blocks, bulk-load documents and API responses.
SCHEMAS: dict[str, StructType | str] = {
    **{name: table.schema for name, table in TABLES.items()},
    "clientes_lotes": _with_delivery_date(TABLES["clientes"].schema),
    "vendas_lotes": _with_delivery_date(TABLES["vendas"].text_schema),
    "arquivos_raw": "caminho string, modificado_em timestamp, conteudo string",
    "cargas_json": "id_carga bigint, documento string",
    "blocos_raw": "id_bloco bigint, conteudo string",
    "respostas_api": "id_resposta bigint, coletado_em timestamp, status_http int, corpo string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` in ``data_dir``."""
    return join_path(str(data_dir), f"{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {table: load(spark, data_dir, table) for table in tables}
