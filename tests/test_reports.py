"""Tests for boundary cases in the SQL reports, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from forecourt.queries import reports
from tests.awkward import write_tables
from tests.helpers import assert_rows_equal, parse_utc


def sale(amount, vehicle=1, seller=1, sold="2024-06-01"):
    return (1, vehicle, 1, seller, 1, Decimal(amount), parse_utc(sold))


def test_sale_at_exact_threshold_is_not_underpriced(spark, tmp_path):
    sales = [
        sale("95"),
        sale("105"),
        sale("94.99", vehicle=2),
        sale("105.01", vehicle=2),
    ]
    underpriced_df = reports.sql_underpriced_sales(
        spark, write_tables(tmp_path, {"vendas": sales})
    )
    assert_rows_equal(
        underpriced_df.select("id_veiculos", "valor_pago", "vehicle_average"),
        [(2, Decimal("94.99"), 100.0)],
    )


def test_tied_sellers_rank_by_id(spark, tmp_path):
    sales = [sale("5", seller=seller) for seller in (9, 4, 7)] + [sale("6", seller=8)]
    top_sellers_df = reports.sql_top_sellers(
        spark, write_tables(tmp_path, {"vendas": sales})
    )
    assert_rows_equal(
        top_sellers_df.select("seller_rank", "id_vendedores"), [(1, 8), (2, 4), (3, 7)]
    )


def test_monthly_trend_treats_month_without_sales_as_gap(spark, tmp_path):
    sales = [
        sale("1", sold="2023-12-31 23:59"),
        sale("10", sold="2024-01-01"),
        sale("100", sold="2024-03-01"),
    ]
    trend_df = reports.sql_dealership_monthly_trend(
        spark, write_tables(tmp_path, {"vendas": sales})
    )
    expected = [
        (date(2023, 12, 1), 1, 1, None),
        (date(2024, 1, 1), 11, 11, 9),
        (date(2024, 3, 1), 111, 110, None),
    ]
    assert_rows_equal(trend_df.drop("id_concessionarias", "revenue"), expected)
