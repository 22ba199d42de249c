"""DuckDB reference SQL defining the expected results for :mod:`forecourt.queries.silver`."""

from forecourt.queries.terms_sql import ALL_CUSTOMER_ROWS, RUN_DATE_SQL

RENAMED_CUSTOMERS = f"SELECT * RENAME (cliente AS nome_cliente), {RUN_DATE_SQL} AS dt_ingest FROM clientes"

FLAGGED_SELLERS = f"SELECT *, {RUN_DATE_SQL} AS dt_ingest, id_vendedores IS NOT NULL AS ativo FROM vendedores"

ONE_DAY_OF_SALES = "SELECT * RENAME (dt_lote AS dt_ingest) FROM vendas_lotes WHERE dt_lote = DATE '2025-07-08'"

CUSTOMERS_WITHOUT_PII = f"SELECT id_concessionarias, id_clientes, data_inclusao, {RUN_DATE_SQL} AS dt_ingest FROM clientes"

TAGGED_SALES = (
    f"SELECT *, {RUN_DATE_SQL} AS dt_ingest, '0042' AS source_code FROM vendas"
)

ONE_DAY_OF_CUSTOMERS = """
    SELECT id_clientes, cliente AS nome_cliente, 'removed' AS cpf_cnpj, dt_lote AS dt_ingest
    FROM clientes_lotes WHERE dt_lote = DATE '2025-07-06'
"""

_EXPECTED_ROWS_BY_MODE = {
    "overwrite": "clientes_lotes",
    "append": ALL_CUSTOMER_ROWS,
    "ignore": "clientes",
    "error": "clientes",
}

ROWS_PER_SAVE_MODE = " UNION ALL ".join(f"""
    SELECT '{mode}' AS save_mode, unnest([false, true]) AS is_external, {mode == "error"} AS write_refused,
           count(*) AS row_count, count(DISTINCT id_clientes) AS distinct_ids
    FROM {relation}
    """ for mode, relation in _EXPECTED_ROWS_BY_MODE.items())
