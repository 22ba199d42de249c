"""DuckDB reference SQL defining the expected results for :mod:`forecourt.queries.reports`."""

from forecourt.queries.terms_sql import day, select_latest_records, month, total

MONTHLY_TREND = f"""
    WITH monthly AS (
        SELECT id_concessionarias, {month("data_venda")} AS sale_month, {total("valor_pago")} AS revenue
        FROM vendas WHERE id_concessionarias IS NOT NULL AND data_venda IS NOT NULL AND valor_pago IS NOT NULL
        GROUP BY 1, 2
    ), paired AS (
        SELECT this.*, other.revenue AS earlier, date_diff('month', other.sale_month, this.sale_month) AS ago
        FROM monthly this JOIN monthly other USING (id_concessionarias) WHERE other.sale_month <= this.sale_month
    )
    SELECT id_concessionarias, sale_month, revenue, {total("earlier")} AS running_revenue,
           {total("CASE WHEN ago <= 2 THEN earlier END")} AS three_month_revenue,
           {total("CASE WHEN ago = 1 THEN revenue - earlier END")} AS revenue_change
    FROM paired GROUP BY 1, 2, 3
"""

TOP_SELLERS = f"""
    WITH yearly AS (
        SELECT id_concessionarias, year({day("data_venda")})::INTEGER AS sale_year, id_vendedores,
               {total("valor_pago")} AS revenue, count(*) AS sale_count
        FROM vendas
        WHERE id_concessionarias IS NOT NULL AND id_vendedores IS NOT NULL
          AND data_venda IS NOT NULL AND valor_pago IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT y.id_concessionarias, sale_year,
           row_number() OVER (PARTITION BY y.id_concessionarias, sale_year
                              ORDER BY revenue DESC, id_vendedores)::INTEGER AS seller_rank,
           id_vendedores, nome, revenue, sale_count
    FROM yearly y LEFT JOIN {select_latest_records("vendedores")} USING (id_vendedores)
    QUALIFY seller_rank <= 3
"""

CUSTOMER_RETENTION = f"""
    WITH earlier AS (SELECT id_clientes FROM vendas WHERE year({day("data_venda")}) = 2023),
         later AS (SELECT id_clientes FROM vendas WHERE year({day("data_venda")}) = 2024),
         known AS (SELECT id_clientes FROM clientes WHERE id_clientes IS NOT NULL)
    SELECT *, id_clientes IN (FROM known) AS registered
    FROM (
        SELECT *, 'retained' AS status FROM (FROM earlier INTERSECT FROM later)
        UNION ALL SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)
        UNION ALL SELECT *, 'gained' FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT *, 'idle' FROM (FROM known EXCEPT FROM earlier EXCEPT FROM later)
    )
    WHERE id_clientes IS NOT NULL
"""

GEOGRAPHY_SUBTOTALS = f"""
    SELECT CASE grouping(id_estados, id_cidades, id_concessionarias)
               WHEN 0 THEN 'dealership' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS geo_level,
           id_estados, id_cidades, id_concessionarias, count(*) AS sale_count, {total("valor_pago")} AS revenue,
           count(DISTINCT id_clientes) AS customer_count
    FROM vendas
    LEFT JOIN {select_latest_records("concessionarias")} USING (id_concessionarias)
    LEFT JOIN {select_latest_records("cidades")} USING (id_cidades)
    GROUP BY ROLLUP (id_estados, id_cidades, id_concessionarias)
    HAVING count(*) > 0
"""

UNDERPRICED_SALES = """
    SELECT id_vendas, id_veiculos, id_vendedores, valor_pago,
           (sum(valor_pago) OVER vehicle)::DOUBLE / count(*) OVER vehicle AS vehicle_average
    FROM vendas WHERE id_veiculos IS NOT NULL AND valor_pago > 0
    WINDOW vehicle AS (PARTITION BY id_veiculos)
    QUALIFY valor_pago::DECIMAL(38, 2) * 100 * count(*) OVER vehicle < 95 * sum(valor_pago) OVER vehicle
"""
