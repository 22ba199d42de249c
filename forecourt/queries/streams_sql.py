"""Expected results for the queries in :mod:`forecourt.queries.streams`, in DuckDB SQL over the full tables."""

from forecourt.queries.terms_sql import (
    CUSTOMER_COLUMNS,
    RUN_DATE_SQL,
    SALE_COLUMNS,
    day,
    exported_records,
    figures,
    select_latest_records,
    total,
    typed_sales,
)

CUSTOMER_FILE_RECORDS = (
    f"SELECT *, {RUN_DATE_SQL} AS dt_ingest FROM {exported_records('clientes')}"
)

DISTINCT_EXTRACT_ROWS = f"SELECT DISTINCT {SALE_COLUMNS} FROM vendas_lotes"

OUTCOMES_PER_DELIVERY = f"""
    SELECT dt_lote,
           CASE WHEN id_vendas IS NULL THEN 'bad_id' WHEN coalesce(valor_pago, 0) <= 0 THEN 'bad_amount'
                WHEN data_venda IS NULL THEN 'bad_date' ELSE 'accepted' END AS outcome,
           count(*) AS row_count, {total("valor_pago")} AS amount
    FROM {typed_sales()} GROUP BY 1, 2
"""

ENRICHED_SALES = f"""
    SELECT id_vendas, data_venda, valor_pago, vehicle.nome AS nome_veiculo, seller.nome AS nome_vendedor,
           concessionaria, (valor - valor_pago)::DECIMAL(11, 2) AS discount
    FROM vendas
    LEFT JOIN {select_latest_records("concessionarias")} USING (id_concessionarias)
    LEFT JOIN {select_latest_records("veiculos")} vehicle USING (id_veiculos)
    LEFT JOIN {select_latest_records("vendedores")} seller USING (id_vendedores)
"""

DAILY_REVENUE = f"""
    SELECT id_concessionarias, {day("data_venda")} AS sale_date, count(*) AS sale_count,
           {total("valor_pago")} AS revenue, max(valor_pago) AS max_paid
    FROM vendas WHERE data_venda IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_METRICS = f"FROM {figures('vendas')}"

TRACKED_CUSTOMERS = f"""
    SELECT {CUSTOMER_COLUMNS}, first_seen, last_seen
    FROM {select_latest_records("clientes", "clientes_lotes")} JOIN (
        SELECT id_clientes, min(dt_lote) AS first_seen, max(dt_lote) AS last_seen FROM clientes_lotes GROUP BY 1
    ) USING (id_clientes)
"""

EARLY_PURCHASES = """
    SELECT DISTINCT id_clientes, c.data_inclusao AS registered_at, id_vendas, data_venda
    FROM clientes c JOIN vendas USING (id_clientes)
    WHERE id_vendas IS NOT NULL AND data_venda >= c.data_inclusao AND data_venda < c.data_inclusao + INTERVAL 720 HOUR
"""
