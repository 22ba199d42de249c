"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from forecourt.operators.sketches import in_sample
from forecourt.plans.customers import write_sample
from forecourt.queries import customers, estimates
from forecourt.sources.dataset import load
from tests.helpers import data_dir, collect_sorted_rows


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request):
    return (
        data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def collect_sales_columns(spark, folder, *columns):
    return collect_sorted_rows(load(spark, folder, "vendas").select(*columns))


def test_approx_distinct_customers_within_tolerance_at_every_grouping_level(
    spark, folder
):
    customer_ids = defaultdict(list)
    for row in collect_sales_columns(
        spark, folder, "id_concessionarias", "data_venda", "id_clientes"
    ):
        if None not in row:
            for dealership in (row[0], None):
                for month in (row[1].date().replace(day=1), None):
                    customer_ids[dealership, month].append(row[2])
    result = collect_sorted_rows(estimates.approx_distinct_customers(spark, folder))
    assert Counter(row[:2] for row in result) == Counter(customer_ids.keys())
    for dealership, month, row_count, estimate in result:
        exact_count = len(set(customer_ids[dealership, month]))
        assert row_count == len(customer_ids[dealership, month]) and abs(
            estimate - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(spark, folder):
    amounts = defaultdict(list)
    for dealership, amount in collect_sales_columns(
        spark, folder, "id_concessionarias", "valor_pago"
    ):
        if amount is not None:
            amounts[dealership].append(amount)
    result = collect_sorted_rows(estimates.approx_ticket_quantiles(spark, folder))
    assert {row[:2] for row in result} == {
        (key, rank) for key in amounts for rank in (25, 50, 75, 95)
    }
    for dealership, percentile, count, amount in result:
        values = amounts[dealership]
        assert count == len(values) and amount in values
        assert 100 * sum(value < amount for value in values) <= (percentile + 1) * count
        assert (
            100 * sum(value <= amount for value in values) >= (percentile - 1) * count
        )


def test_approx_heavy_keys_includes_all_heavy_hitters_and_no_rare_keys(spark, folder):
    columns = ["id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes"]
    rows = collect_sales_columns(spark, folder, *columns)
    exact_counts = Counter(
        key
        for row in rows
        for key in zip(columns, row, strict=True)
        if key[1] is not None
    )
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_keys(spark, folder))
    }
    assert result.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for key, (estimate, total) in result.items():
        assert (
            total == len(rows)
            and exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )


def test_samples_ten_percent_of_customers_with_all_their_rows(spark, folder):
    customer_counts = Counter(
        row[0]
        for row in collect_sorted_rows(
            load(spark, folder, "clientes").select("id_clientes").dropna()
        )
    )
    sale_counts = Counter(
        row[0] for row in collect_sales_columns(spark, folder, "id_clientes")
    )
    result = collect_sorted_rows(customers.consistent_customer_sample(spark, folder))
    assert abs(len(result) - 0.1 * len(customer_counts)) <= 1 + 1.5 * math.sqrt(
        len(customer_counts)
    )
    assert result == [
        (customer_id, customer_counts[customer_id], sale_counts[customer_id])
        for customer_id, *_ in result
    ]


def test_sample_is_masked_and_preserves_referential_integrity(spark, lake):
    customers_df, sales_df = (
        load(spark, data_dir("sf0.01"), table) for table in ("clientes", "vendas")
    )
    sampled_customers_df, sampled_sales_df = write_sample(
        lake, customers_df, sales_df, fraction=0.5, seed=1
    )
    assert sampled_sales_df.join(sampled_customers_df, "id_clientes", "anti").isEmpty()
    assert sampled_customers_df.join(customers_df, "cpf_cnpj", "semi").isEmpty()


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_rows(row_count, num_partitions, seed):
        return set(
            collect_sorted_rows(
                spark.range(0, row_count, 1, num_partitions).filter(
                    in_sample(col("id"), 0.1, seed)
                )
            )
        )

    assert (
        sample_rows(1000, 1, 42)
        == {row for row in sample_rows(5000, 7, 42) if row[0] < 1000}
        != sample_rows(1000, 1, 43)
    )
