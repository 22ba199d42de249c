"""DuckDB reference SQL defining the expected results for :mod:`forecourt.queries.quality`."""

from forecourt.network import DAILY_TABLES, FOREIGN_KEYS, TABLES
from forecourt.queries.terms_sql import (
    SALE_COLUMNS,
    day,
    concat_matching_labels,
    select_latest_records,
    month,
    parse_sale_column,
    total,
    typed_sales,
    is_unparseable,
)


def _is_orphan_key(column: str, parent: str) -> str:
    return f"NOT EXISTS (FROM {parent} parent WHERE parent.{column} = child.{column})"


TYPED_EXTRACTS = f"FROM {typed_sales()}"

DISTINCT_SALES = "SELECT *, count(*) AS copies FROM vendas GROUP BY ALL"

LATEST_SALES = f"""
    FROM {select_latest_records("vendas")} JOIN (SELECT id_vendas, count(*) AS row_count FROM vendas GROUP BY 1) USING (id_vendas)
"""

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {child} child WHERE {column} IS NOT NULL AND {_is_orphan_key(column, parent)} GROUP BY {column}
    """ for child, column, parent in FOREIGN_KEYS)

_SALES_RULES = {
    "missing_id": "id_vendas IS NULL",
    "bad_amount": "coalesce(valor_pago, 0) <= 0",
    "missing_date": "data_venda IS NULL",
    "sold_after_entry": "data_venda > data_inclusao",
    "unknown_customer": _is_orphan_key("id_clientes", "clientes"),
    "unknown_seller": _is_orphan_key("id_vendedores", "vendedores"),
}

SALES_VALIDATION_RESULTS = f"""
    SELECT {SALE_COLUMNS}, failed_rules = '' AS is_valid, failed_rules
    FROM (SELECT *, {concat_matching_labels(_SALES_RULES)} AS failed_rules FROM vendas child)
"""

CLEANSED_DAILY_SALES = f"""
    SELECT id_concessionarias, {day("data_venda")} AS sale_date, count(*) AS sale_count,
           {total("valor_pago")} AS revenue, count(DISTINCT id_clientes) AS customer_count
    FROM {select_latest_records("vendas", typed_sales())} SEMI JOIN concessionarias USING (id_concessionarias)
    WHERE valor_pago > 0 AND data_venda IS NOT NULL
    GROUP BY 1, 2
"""


def _source_rules(table: str) -> dict[str, str]:
    return {
        "missing_id": f"id_{table} IS NULL",
        "repeated_id": f"id_{table} IN (SELECT id_{table} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
        "conflicting_id": f"id_{table} IN (SELECT id_{table} FROM {table} t GROUP BY 1 HAVING count(DISTINCT t) > 1)",
        "unknown_dealership": f"id_concessionarias IS NOT NULL AND {_is_orphan_key('id_concessionarias', 'concessionarias')}",
        "bad_audit_times": "data_inclusao IS NULL OR data_atualizacao IS NULL OR data_atualizacao < data_inclusao",
    }


SOURCE_QUALITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (fails) AS failed_rows, failed_rows / nullif(checked_rows, 0) AS failure_rate
    FROM (SELECT {condition} AS fails FROM {table} child)
    """ for table in DAILY_TABLES for rule, condition in _source_rules(table).items())

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count({column.name}) AS null_count, count(DISTINCT {column.name}) AS distinct_count,
           coalesce((SELECT max(n) FROM (SELECT count({column.name}) AS n FROM {table} GROUP BY {column.name})), 0)
               AS top_count,
           {f"max(length({column.name}))" if column.max_length else "NULL"}::INTEGER AS max_length
    FROM {table}
    """ for table in DAILY_TABLES for column in TABLES[table].columns)

DELIVERY_MONITOR = f"""
    WITH daily AS (
        SELECT dt_lote, count(*) AS row_count, count(*) FILTER (dt_lote > first_day) AS resent_rows,
               count(*) FILTER ({day("updated")} < dt_lote - 1) AS late_rows,
               count(*) FILTER ({is_unparseable("valor_pago")}) AS bad_amounts, max(updated) AS newest_update
        FROM (
            SELECT *, min(dt_lote) OVER (PARTITION BY {SALE_COLUMNS}) AS first_day,
                   {parse_sale_column("data_atualizacao")} AS updated
            FROM vendas_lotes
        )
        GROUP BY dt_lote
    )
    SELECT today.dt_lote, today.row_count, today.row_count / earlier.row_count AS volume_ratio,
           today.* EXCLUDE (dt_lote, row_count)
    FROM daily today LEFT JOIN daily earlier ON earlier.dt_lote = today.dt_lote - 1
"""

MONTHLY_RECONCILIATION = f"""
    SELECT {month("data_venda")} AS sale_month, count(*) FILTER (layer = 'bronze') AS bronze_rows,
           count(*) FILTER (id_vendas IS NULL) AS no_id_rows,
           bronze_rows - no_id_rows - count(*) FILTER (layer = 'distinct') AS copy_rows,
           count(*) FILTER (layer = 'distinct') - count(*) FILTER (layer = 'silver') AS superseded_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows,
           {total("CASE WHEN layer = 'bronze' THEN coalesce(valor_pago, 0) ELSE 0 END")} AS bronze_amount,
           {total("CASE WHEN layer = 'silver' THEN coalesce(valor_pago, 0) ELSE 0 END")} AS silver_amount
    FROM (
        SELECT *, 'bronze' AS layer FROM vendas
        UNION ALL SELECT DISTINCT *, 'distinct' FROM vendas WHERE id_vendas IS NOT NULL
        UNION ALL SELECT *, 'silver' FROM {select_latest_records("vendas")}
    )
    GROUP BY 1
"""
