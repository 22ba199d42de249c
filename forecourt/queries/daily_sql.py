"""DuckDB reference SQL defining the expected results of :mod:`forecourt.queries.daily`."""

from forecourt.network import DAILY_TABLES
from forecourt.queries.source_sql import loaded_rows
from forecourt.queries.terms_sql import summary

_STRING_CASTS = """
    id_clientes::VARCHAR AS id_clientes, nullif(nome_cliente, '') AS nome_cliente, nullif(cpf_cnpj, '') AS cpf_cnpj,
    nullif(endereco, '') AS endereco, id_concessionarias::VARCHAR AS id_concessionarias
"""

DAILY_SUMMARY = (
    f"SELECT * REPLACE ({_STRING_CASTS}) FROM ({summary('clientes', 'vendas')})"
)

SUMMARY_OF_LOADED_ROWS = f"""
    SELECT * REPLACE ({_STRING_CASTS}) FROM ({summary(f"({loaded_rows('clientes')})", f"({loaded_rows('vendas')})")})
"""

_LAYER_TABLES = [
    *(("bronze", table) for table in DAILY_TABLES),
    ("silver", "clientes"),
    ("silver", "vendedores"),
]

ROWS_PER_LAYER = " UNION ALL ".join(
    [
        """
        SELECT 'gold' AS layer, 'analise_vendas_clientes' AS table_name, count(*) AS row_count,
               count(DISTINCT id_clientes) AS distinct_ids,
               (SELECT count(id_vendas) FROM vendas JOIN clientes USING (id_clientes)) AS sale_count
        FROM clientes
        """,
        *(f"SELECT 'raw', '{table}', 0, 0, NULL" for table in DAILY_TABLES),
        *(
            f"SELECT '{layer}', '{table}', count(*), count(DISTINCT id_{table}), NULL FROM {table}"
            for layer, table in _LAYER_TABLES
        ),
    ]
)
