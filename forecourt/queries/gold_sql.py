"""DuckDB reference SQL defining the expected results for :mod:`forecourt.queries.gold`."""

from forecourt.queries.terms_sql import (
    RUN_DATE_SQL,
    day,
    select_latest_records,
    month,
    summary,
    total,
)

CUSTOMER_SALES_SUMMARY = summary("clientes", "vendas")

SALES_PER_DEALERSHIP_AND_VEHICLE = f"""
    SELECT id_concessionarias, id_veiculos, {total("valor_pago")} AS sum_valor_pago,
           sum(valor_pago)::DOUBLE / nullif(count(valor_pago), 0) AS avg_valor_pago,
           count(id_vendas) AS count_id_vendas, min(data_venda) AS min_data_venda, max(data_venda) AS max_data_venda,
           count(DISTINCT id_clientes) AS count_distinct_id_clientes
    FROM vendas GROUP BY id_concessionarias, id_veiculos
"""

SALES_WITH_HOME_SELLERS = f"""
    SELECT s.*, {RUN_DATE_SQL} AS dt_ingest, nome, v.data_inclusao AS data_inclusao_b,
           v.data_atualizacao AS data_atualizacao_b, {RUN_DATE_SQL} AS dt_ingest_b
    FROM vendas s JOIN vendedores v USING (id_vendedores, id_concessionarias)
"""

CUSTOMER_SALE_LINES = f"""
    SELECT id_clientes, cliente AS nome_cliente, id_vendas, data_venda, valor_pago, id_vendedores, nome AS nome_vendedor
    FROM {select_latest_records("clientes")}
    LEFT JOIN vendas USING (id_clientes)
    LEFT JOIN {select_latest_records("vendedores")} USING (id_vendedores)
"""

METRICS_PER_JOIN_TYPE = " UNION ALL ".join(f"""
    SELECT '{how}' AS join_type, count(*) AS row_count, count(DISTINCT id_clientes) AS distinct_keys,
           {total("valor_pago")} AS revenue,
           count({"NULL" if how in ("semi", "anti") else "c.data_inclusao"}) AS customer_rows
    FROM vendas {how} JOIN clientes c USING (id_clientes)
    """ for how in ("inner", "left", "right", "full", "semi", "anti"))

SALES_WITH_VEHICLES = """
    SELECT id_vendas, id_veiculos, nome, tipo, valor, valor_pago, s.data_inclusao, s.data_atualizacao
    FROM vendas s LEFT JOIN veiculos USING (id_veiculos)
"""

REPLACED_MONTHLY_MART = f"""
    SELECT year({day("data_venda")})::INTEGER AS sale_year, month({day("data_venda")})::INTEGER AS sale_month,
           id_concessionarias, count(*) AS sale_count, NULL::DECIMAL(10, 2) AS max_paid,
           {total("valor_pago")} AS revenue
    FROM vendas WHERE {day("data_venda")} >= DATE '2024-01-01' GROUP BY 1, 2, 3
"""

SALES_FACT = f"""
    SELECT s.* EXCLUDE (data_inclusao, data_atualizacao), cliente AS nome_cliente, seller.nome AS nome_vendedor,
           vehicle.nome AS nome_veiculo, tipo, valor, concessionaria, cidade, estado, sigla
    FROM {select_latest_records("vendas")} s
    LEFT JOIN {select_latest_records("clientes")} customer USING (id_clientes)
    LEFT JOIN {select_latest_records("vendedores")} seller USING (id_vendedores)
    LEFT JOIN {select_latest_records("veiculos")} vehicle USING (id_veiculos)
    LEFT JOIN {select_latest_records("concessionarias")} dealership ON dealership.id_concessionarias = s.id_concessionarias
    LEFT JOIN {select_latest_records("cidades")} city USING (id_cidades)
    LEFT JOIN {select_latest_records("estados")} state USING (id_estados)
"""

SELLER_SALES_SUMMARY = f"""
    SELECT v.id_vendedores, nome, v.id_concessionarias, count(s.id_vendedores) AS sale_count,
           {total("valor_pago")} AS revenue, sum(valor_pago)::DOUBLE / nullif(count(valor_pago), 0) AS average_ticket,
           count(DISTINCT id_clientes) AS customer_count, max(data_venda) AS last_sale,
           count(*) FILTER (s.id_concessionarias != v.id_concessionarias) AS away_sales
    FROM {select_latest_records("vendedores")} v LEFT JOIN vendas s ON s.id_vendedores = v.id_vendedores
    GROUP BY 1, 2, 3
"""

VEHICLE_DISCOUNTS = f"""
    SELECT tipo, {month("data_venda")} AS sale_month, count(*) AS sale_count, {total("valor_pago")} AS revenue,
           {total("valor")} AS list_total, sum(valor - valor_pago)::DOUBLE / sum(valor)::DOUBLE AS discount_rate,
           count(*) FILTER (valor_pago > valor) AS above_list
    FROM vendas JOIN {select_latest_records("veiculos")} USING (id_veiculos)
    WHERE data_venda IS NOT NULL AND valor_pago > 0 AND valor > 0
    GROUP BY 1, 2
"""
