"""Gold data marts. Each filters or pre-aggregates sales as much as possible before joining."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnotnull,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from forecourt.functions.dates import utc_date, utc_month
from forecourt.functions.parsing import as_decimal
from forecourt.network import CREATED_AT, UPDATED_AT, current_rows
from forecourt.operators.joins import enrich
from forecourt.storage import materialize

TOTAL_TYPE = DecimalType(20, 2)

_CUSTOMER_COLUMNS = (
    "id_clientes",
    "nome_cliente",
    "cpf_cnpj",
    "endereco",
    "id_concessionarias",
)


def total(amount: Column | str) -> Column:
    """Sum a monetary column and cast the result to a fixed-precision decimal."""
    return F.sum(amount).cast(TOTAL_TYPE)


def _cast_sales_column(
    sales_df: DataFrame, column: str, parser: Callable[[Column], Column]
) -> Column:
    """Apply ``parser`` to ``column`` if it is a string column.

    Bronze stores sales as strings, but amounts must sum exactly and times must compare as timestamps.
    """
    return (
        parser(F.col(column))
        if isinstance(sales_df.schema[column].dataType, StringType)
        else F.col(column)
    )


def aggregate_by_customer_seller(sales_df: DataFrame) -> DataFrame:
    """Pre-aggregate sales to one row per customer and seller.

    This reduces skew by spreading a high-volume customer across their sellers, while keeping the
    results of :func:`compute_customer_metrics` exact.
    """
    typed_df = sales_df.filter(isnotnull("id_clientes")).withColumns(
        {
            "valor_pago": _cast_sales_column(
                sales_df, "valor_pago", lambda col: as_decimal(col, 2)
            ),
            "data_venda": _cast_sales_column(
                sales_df, "data_venda", lambda col: col.try_cast("timestamp")
            ),
        }
    )
    return typed_df.groupBy("id_clientes", "id_vendedores").agg(
        count("id_vendas").alias("sales"),
        count("valor_pago").alias("priced_sales"),
        F.sum("valor_pago").alias("spent"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
    )


def compute_customer_metrics(totals_df: DataFrame) -> DataFrame:
    """Compute each customer's sale count, spend, average ticket, first and last purchase, and distinct seller count."""
    total_spend = F.sum("spent").cast("double")
    return totals_df.groupBy("id_clientes").agg(
        F.sum("sales").alias("qtd_vendas"),
        total_spend.alias("valor_total_gasto"),
        try_divide(total_spend, F.sum("priced_sales")).alias("ticket_medio"),
        F.min("first_sale").alias("primeira_compra"),
        F.max("last_sale").alias("ultima_compra"),
        count("id_vendedores").alias("qtd_vendedores_diferentes"),
    )


def summarize_customer_sales(customers_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Enrich every customer row with the output of :func:`compute_customer_metrics`.

    Customers without sales get 0 for counts and null for the other metrics.
    """
    metrics_df = compute_customer_metrics(aggregate_by_customer_seller(sales_df))
    summary_df = enrich(customers_df.select(*_CUSTOMER_COLUMNS), [metrics_df])
    return summary_df.fillna(0, ["qtd_vendas", "qtd_vendedores_diferentes"])


def summarize_seller_sales(sellers_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Summarize sales and customers for each known seller, including a count of sales at other dealerships."""
    current_sellers_df = current_rows(sellers_df).select(
        "id_vendedores", "nome", "id_concessionarias"
    )
    sales_df = sales_df.filter(isnotnull("id_vendedores"))
    dealership_totals_df = sales_df.groupBy(
        "id_vendedores", F.col("id_concessionarias").alias("sold_at")
    ).agg(
        count("*").alias("sales"),
        count("valor_pago").alias("priced_sales"),
        F.sum("valor_pago").alias("revenue"),
        F.max("data_venda").alias("last_sale"),
    )
    customer_counts_df = sales_df.groupBy("id_vendedores").agg(
        count_distinct("id_clientes").alias("customer_count")
    )
    is_other_dealership = F.col("sold_at") != F.col("id_concessionarias")
    summary_df = (
        current_sellers_df.join(customer_counts_df, "id_vendedores", "left")
        .join(dealership_totals_df, "id_vendedores", "left")
        .groupBy(*current_sellers_df.columns)
        .agg(
            F.sum("sales").alias("sale_count"),
            total("revenue").alias("revenue"),
            try_divide(F.sum("revenue").cast("double"), F.sum("priced_sales")).alias(
                "average_ticket"
            ),
            F.max("customer_count").alias("customer_count"),
            F.max("last_sale").alias("last_sale"),
            F.sum(when(is_other_dealership, F.col("sales"))).alias("away_sales"),
        )
    )
    return summary_df.fillna(0, ["sale_count", "customer_count", "away_sales"])


def get_list_prices(vehicles_df: DataFrame) -> DataFrame:
    """Return the body type and list price of each vehicle whose current list price is positive."""
    return (
        current_rows(vehicles_df)
        .filter("valor > 0")
        .select("id_veiculos", "tipo", "valor")
    )


def priced_sales(sales_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Join sales that have a date and a positive amount to :func:`get_list_prices`, dropping unmatched sales."""
    paid_df = sales_df.filter("valor_pago > 0 AND data_venda IS NOT NULL")
    return enrich(paid_df, [get_list_prices(vehicles_df)]).filter(isnotnull("valor"))


def compute_vehicle_discounts(sales_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Compare revenue with list price per body type and month. A negative ``discount_rate`` is a premium."""
    monthly_df = (
        priced_sales(sales_df, vehicles_df)
        .groupBy("tipo", utc_month("data_venda").alias("sale_month"))
        .agg(
            count("*").alias("sale_count"),
            total("valor_pago").alias("revenue"),
            total("valor").alias("list_total"),
            count_if(F.col("valor_pago") > F.col("valor")).alias("above_list"),
        )
    )
    discount_rate = (F.col("list_total") - F.col("revenue")).cast("double") / F.col(
        "list_total"
    ).cast("double")
    return monthly_df.select(
        *monthly_df.columns[:-1], discount_rate.alias("discount_rate"), "above_list"
    )


def aggregate_dealership_daily_sales(sales_df: DataFrame) -> DataFrame:
    """Compute the sale count, revenue and distinct customer count per dealership and day."""
    return sales_df.groupBy(
        "id_concessionarias", utc_date("data_venda").alias("sale_date")
    ).agg(
        count("*").alias("sale_count"),
        total("valor_pago").alias("revenue"),
        count_distinct("id_clientes").alias("customer_count"),
    )


def build_dimension(df: DataFrame, *attributes: str, **aliases: str) -> DataFrame:
    """Select the id and ``attributes`` from a table's current rows. ``aliases`` maps new names to source columns."""
    aliased_columns = (F.col(column).alias(name) for name, column in aliases.items())
    return current_rows(df).select(df.columns[0], *aliased_columns, *attributes)


def build_sales_fact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the current version of each sale to its customer, seller, vehicle, dealership, city and state.

    A null or unmatched foreign key yields nulls for all attributes that depend on it.
    """
    locations_df = enrich(
        build_dimension(tables["concessionarias"], "concessionaria", "id_cidades"),
        [build_dimension(tables["cidades"], "cidade", "id_estados")],
    )
    locations_df = enrich(
        locations_df, [build_dimension(tables["estados"], "estado", "sigla")]
    ).drop("id_cidades", "id_estados")
    dimensions = [
        build_dimension(tables["clientes"], nome_cliente="cliente"),
        build_dimension(tables["vendedores"], nome_vendedor="nome"),
        build_dimension(tables["veiculos"], "tipo", "valor", nome_veiculo="nome"),
        # Materialize to get accurate size statistics; the optimizer assumes any join result is very large.
        materialize(locations_df),
    ]
    sales_df = current_rows(tables["vendas"]).drop(CREATED_AT, UPDATED_AT)
    return enrich(sales_df, dimensions, sample_from=tables["vendas"])
