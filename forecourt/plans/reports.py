"""Spark SQL for the gold job's ``query`` action. ``:name`` marks a named parameter."""

# Monthly revenue per dealership. Window frames range over calendar months, so months without sales
# still count toward the frame.
DEALERSHIP_MONTHLY_TREND = """
WITH monthly AS (
    SELECT id_concessionarias, trunc(data_venda, 'MONTH') AS sale_month, sum(valor_pago) AS revenue
    FROM {silver}.vendas
    WHERE id_concessionarias IS NOT NULL AND data_venda IS NOT NULL AND valor_pago IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, year(sale_month) * 12 + month(sale_month) AS month_number FROM monthly
)
SELECT id_concessionarias, sale_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY id_concessionarias ORDER BY month_number)
            AS DECIMAL(20, 2)) AS running_revenue,
       CAST(sum(revenue) OVER (PARTITION BY id_concessionarias ORDER BY month_number RANGE 2 PRECEDING)
            AS DECIMAL(20, 2)) AS three_month_revenue,
       CAST(revenue - sum(revenue) OVER (PARTITION BY id_concessionarias ORDER BY month_number
                                         RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
            AS DECIMAL(20, 2)) AS revenue_change
FROM numbered
"""

# The :top sellers per dealership and year. Spark keeps only :top rows per group in each task before
# the ranking shuffle.
TOP_SELLERS = """
WITH yearly AS (
    SELECT id_concessionarias, year(data_venda) AS sale_year, id_vendedores,
           sum(valor_pago) AS revenue, count(*) AS sale_count
    FROM {silver}.vendas
    WHERE id_concessionarias IS NOT NULL AND id_vendedores IS NOT NULL
      AND data_venda IS NOT NULL AND valor_pago IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_concessionarias, sale_year
                                 ORDER BY revenue DESC, id_vendedores) AS seller_rank
    FROM yearly
), names AS (
    SELECT id_vendedores, max(struct(data_atualizacao, nome)).nome AS nome
    FROM {silver}.vendedores
    GROUP BY id_vendedores
)
SELECT id_concessionarias, sale_year, seller_rank, id_vendedores, nome, revenue, sale_count
FROM ranked LEFT JOIN names USING (id_vendedores)
WHERE seller_rank <= :top
"""

# Classify customers by whether they bought in :first_year, :second_year, both or neither. A single
# aggregation replaces an INTERSECT and two EXCEPTs.
CUSTOMER_RETENTION = """
WITH sightings AS (
    SELECT id_clientes, year(data_venda) = :first_year AS in_first, year(data_venda) = :second_year AS in_second,
           false AS registered
    FROM {silver}.vendas
    WHERE data_venda >= make_timestamp(least(:first_year, :second_year), 1, 1, 0, 0, 0)
      AND data_venda < make_timestamp(greatest(:first_year, :second_year) + 1, 1, 1, 0, 0, 0)
      AND year(data_venda) IN (:first_year, :second_year)
    UNION ALL
    SELECT id_clientes, false, false, true FROM {silver}.clientes
)
SELECT id_clientes,
       CASE WHEN bool_or(in_first) AND bool_or(in_second) THEN 'retained'
            WHEN bool_or(in_first) THEN 'lost'
            WHEN bool_or(in_second) THEN 'gained'
            ELSE 'idle' END AS status,
       bool_or(registered) AS registered
FROM sightings
WHERE id_clientes IS NOT NULL
GROUP BY id_clientes
"""

# Subtotals by dealership, city and state. Sales are pre-aggregated to one row per dealership and
# customer before ROLLUP replicates them for each grouping level.
GEOGRAPHY_ROLLUP = """
WITH dealerships AS (
    SELECT id_concessionarias, max(struct(data_atualizacao, concessionaria, id_cidades)).id_cidades AS id_cidades
    FROM {silver}.concessionarias
    GROUP BY id_concessionarias
), cities AS (
    SELECT id_cidades, max(struct(data_atualizacao, cidade, id_estados)).id_estados AS id_estados
    FROM {silver}.cidades
    GROUP BY id_cidades
), purchases AS (
    SELECT id_concessionarias, id_clientes, count(*) AS sales, sum(valor_pago) AS paid
    FROM {silver}.vendas
    GROUP BY ALL
), placed AS (
    SELECT * FROM purchases LEFT JOIN dealerships USING (id_concessionarias) LEFT JOIN cities USING (id_cidades)
)
SELECT CASE grouping_id() WHEN 0 THEN 'dealership' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS geo_level,
       id_estados, id_cidades, id_concessionarias,
       sum(sales) AS sale_count,
       CAST(sum(paid) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT id_clientes) AS customer_count
FROM placed
GROUP BY ROLLUP (id_estados, id_cidades, id_concessionarias)
"""

# Revenue per vehicle. Materialized as a mart first so its size is known when UNDERPRICED_SALES joins
# it: Spark broadcasts it if it is small, and otherwise splits partitions skewed by a hot vehicle key.
VEHICLE_REVENUE = """
SELECT id_veiculos, count(*) AS sale_count, sum(valor_pago) AS revenue
FROM {silver}.vendas
WHERE id_veiculos IS NOT NULL AND valor_pago > 0
GROUP BY id_veiculos
"""

# Sales priced below :threshold times the vehicle's average sale price. Cross-multiplying keeps the
# comparison exact.
UNDERPRICED_SALES = """
SELECT id_vendas, id_veiculos, id_vendedores, valor_pago, CAST(revenue AS DOUBLE) / sale_count AS vehicle_average
FROM {silver}.vendas JOIN {gold}.receita_veiculos USING (id_veiculos)
WHERE valor_pago > 0 AND valor_pago * sale_count < revenue * :threshold
"""
