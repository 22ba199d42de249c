"""Schemas and shared conventions for the dealership network's source tables.

A table's first column is its primary key, and any other ``id_x`` is a foreign key to table ``x``. The source
enforces no constraints: any column may be null, ids and rows may be duplicated, and foreign keys may be orphaned.
"""

from pyspark.sql import Column, DataFrame

from forecourt.metadata import TABLES_KEY, parse_table_specs
from forecourt.operators.dedup import get_latest_per_key

CREATED_AT = "data_inclusao"
UPDATED_AT = "data_atualizacao"
DELIVERY_DATE = "dt_lote"
TAX_ID = "cpf_cnpj"

_ID_TYPE = "BIGINT"
_NAME_TYPE = "VARCHAR(255)"
_AMOUNT_TYPE = "NUMERIC(10,2)"
_TIMESTAMP_TYPE = "TIMESTAMPTZ DEFAULT CURRENT_TIMESTAMP"
_AUDIT_COLUMNS = {CREATED_AT: _TIMESTAMP_TYPE, UPDATED_AT: _TIMESTAMP_TYPE}

# Columns of the source database: sales, customers, sellers, vehicle models, dealerships, cities and states.
METADATA = {
    TABLES_KEY: {
        "vendas": {
            "id_vendas": _ID_TYPE,
            "id_veiculos": _ID_TYPE,
            "id_concessionarias": _ID_TYPE,
            "id_vendedores": _ID_TYPE,
            "id_clientes": _ID_TYPE,
            "valor_pago": _AMOUNT_TYPE,
            "data_venda": _TIMESTAMP_TYPE,
            **_AUDIT_COLUMNS,
        },
        "clientes": {
            "id_clientes": _ID_TYPE,
            TAX_ID: _NAME_TYPE,
            "cliente": _NAME_TYPE,
            "endereco": _NAME_TYPE,
            "id_concessionarias": _ID_TYPE,
            **_AUDIT_COLUMNS,
        },
        "vendedores": {
            "id_vendedores": _ID_TYPE,
            "nome": _NAME_TYPE,
            "id_concessionarias": _ID_TYPE,
            **_AUDIT_COLUMNS,
        },
        "veiculos": {
            "id_veiculos": _ID_TYPE,
            "nome": _NAME_TYPE,
            "tipo": "VARCHAR(100)",
            "valor": _AMOUNT_TYPE,
            **_AUDIT_COLUMNS,
        },
        "concessionarias": {
            "id_concessionarias": _ID_TYPE,
            "concessionaria": _NAME_TYPE,
            "id_cidades": _ID_TYPE,
            **_AUDIT_COLUMNS,
        },
        "cidades": {
            "id_cidades": _ID_TYPE,
            "cidade": _NAME_TYPE,
            "id_estados": _ID_TYPE,
            **_AUDIT_COLUMNS,
        },
        "estados": {
            "id_estados": _ID_TYPE,
            "estado": _NAME_TYPE,
            "sigla": "VARCHAR(2)",
            **_AUDIT_COLUMNS,
        },
    }
}
TABLES = parse_table_specs(METADATA)

SALES_SCHEMA = TABLES["vendas"].schema
CUSTOMERS_SCHEMA = TABLES["clientes"].schema

# Tables that the daily pipeline processes through the medallion layers.
DAILY_TABLES = ("clientes", "vendedores", "vendas")

# (child table, column, parent table) for every foreign key.
FOREIGN_KEYS = tuple(
    (table.name, column.name, column.name.removeprefix("id_"))
    for table in TABLES.values()
    for column in table.columns[1:]
    if column.name.startswith("id_")
)


def current_rows(table: DataFrame, **measures: Column) -> DataFrame:
    """Return the most recently updated row per non-null id, with any ``measures`` aggregated over that id's rows."""
    return get_latest_per_key(table, table.columns[:1], [UPDATED_AT], measures=measures)
