"""DuckDB reference SQL defining the expected results for :mod:`forecourt.queries.history`."""

from forecourt.network import SALES_SCHEMA
from forecourt.queries.terms_sql import (
    ALL_CUSTOMER_ROWS,
    SALE_COLUMNS,
    day,
    figures,
    select_latest_records,
    typed_sales,
)


def _customer_versions(relation: str) -> str:
    return f"""(
        FROM {relation} WHERE id_clientes IS NOT NULL AND data_atualizacao IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id_clientes, data_atualizacao
            ORDER BY cpf_cnpj DESC NULLS LAST, cliente DESC NULLS LAST, endereco DESC NULLS LAST,
                     id_concessionarias DESC NULLS LAST) = 1
    )"""


def _merged_sales(predicate: str) -> str:
    return select_latest_records(
        "vendas",
        f"(FROM vendas UNION ALL SELECT {SALE_COLUMNS} FROM {typed_sales()} WHERE {predicate})",
    )


CURRENT_CUSTOMERS = f"FROM {select_latest_records('clientes', ALL_CUSTOMER_ROWS)}"

MERGED_SALES = f"""
    SELECT merged.*,
           CASE WHEN earlier.id_vendas IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"merged.{name} IS DISTINCT FROM earlier.{name}" for name in SALES_SCHEMA.names)}
                THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM {_merged_sales("failed_columns = ''")} merged
    LEFT JOIN {select_latest_records("vendas")} earlier ON earlier.id_vendas = merged.id_vendas
"""

REFRESHED_METRICS = f"FROM {figures(_merged_sales('true'))}"

CUSTOMER_HISTORY = f"""
    WITH changes AS (
        FROM {_customer_versions(ALL_CUSTOMER_ROWS)}
        WINDOW customer AS (PARTITION BY id_clientes ORDER BY data_atualizacao)
        QUALIFY row_number() OVER customer = 1 OR endereco IS DISTINCT FROM lag(endereco) OVER customer
             OR id_concessionarias IS DISTINCT FROM lag(id_concessionarias) OVER customer
    )
    SELECT id_clientes, (row_number() OVER customer)::INTEGER AS version_number, endereco, id_concessionarias,
           data_atualizacao AS valid_from, lead(data_atualizacao) OVER customer AS valid_to,
           lead(data_atualizacao) OVER customer IS NULL AS is_current
    FROM changes
    WINDOW customer AS (PARTITION BY id_clientes ORDER BY data_atualizacao)
"""

CUSTOMER_AT_SALE = f"""
    SELECT id_vendas, s.id_clientes, data_venda, endereco, c.id_concessionarias AS home_dealership,
           c.data_atualizacao AS version_time
    FROM vendas s ASOF LEFT JOIN {_customer_versions("clientes")} c
      ON s.id_clientes = c.id_clientes AND s.data_venda >= c.data_atualizacao
"""

PURCHASE_SEQUENCE = f"""
    SELECT id_vendas, id_clientes, data_venda, row_number() OVER customer AS purchase_number,
           ({day("data_venda")} - {day("lag(data_venda) OVER customer")})::INTEGER AS days_since_previous,
           (sum(coalesce(valor_pago, 0)) OVER customer)::DECIMAL(20, 2) AS running_spend
    FROM {select_latest_records("vendas")} WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL
    WINDOW customer AS (PARTITION BY id_clientes ORDER BY data_venda, id_vendas)
"""
