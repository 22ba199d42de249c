"""Tests for model accuracy on held-out data and for data leakage across the training cutoff."""

import random
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, sign

from forecourt.models import anomalies, forecast, price
from forecourt.network import SALES_SCHEMA
from forecourt.operators.conform import conform_types
from forecourt.plans.marts import priced_sales
from forecourt.queries import learned
from forecourt.session import run_concurrently
from forecourt.sources.dataset import load
from tests.awkward import write_tables
from tests.helpers import (
    assert_rows_equal,
    parse_utc,
    data_dir,
    make_df,
    collect_sorted_rows,
)

CUTOFF = parse_utc("2025-01-01")
SAMPLE_SALE = (1, 1, 1, 1, 1, Decimal(90), parse_utc("2024-03-01"))
MODEL_OUTPUT_COLUMNS = {
    learned.sale_price_model: "predicted_price",
    learned.repeat_purchase_model: "score",
    learned.dealership_sales_forecast: "forecast_sales",
    learned.customer_segments: "segment",
    learned.sales_anomaly_alerts: "score",
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "flooded"])
def folder(request, spark, tmp_path_factory):
    """Return a dataset directory. In "flooded", a third of the sales duplicate one row with a misscaled amount."""
    if request.param != "flooded":
        return data_dir(request.param)
    tables = {
        table: collect_sorted_rows(load(spark, data_dir("sf0.01"), table))
        for table in ("vendas", "veiculos")
    }
    tables["vendas"] += [SAMPLE_SALE] * (len(tables["vendas"]) // 2) + [
        (*SAMPLE_SALE[:6], parse_utc("2022-01-15"))
    ]
    return write_tables(tmp_path_factory.mktemp("flooded"), tables)


def test_price_model_beats_median_discount_baseline(spark, folder):
    sales_df = priced_sales(
        load(spark, folder, "vendas"), load(spark, folder, "veiculos")
    )
    is_train = col("data_venda") < CUTOFF
    median_ratio = (
        sales_df.where(is_train)
        .agg(median(col("valor_pago") / col("valor")))
        .first()[0]
    )
    result = learned.sale_price_model(spark, folder).toPandas()
    paid = result.valor_pago.astype(float)
    list_price = result.list_price.astype(float)
    assert len(result) == sales_df.where(~is_train).count()
    assert np.median(abs(result.predicted_price - paid) / paid) <= 0.7 * np.median(
        abs(list_price * median_ratio - paid) / paid
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, folder):
    result = learned.repeat_purchase_model(spark, folder).toPandas()
    num_positive = result.bought_again.sum()
    num_negative = (~result.bought_again).sum()
    rank_sum = result.score.rank()[result.bought_again].sum()
    assert result.score.between(0, 1).all()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.68


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    result = learned.dealership_sales_forecast(spark, folder).toPandas()
    assert set(result.groupby("id_concessionarias").size()) == {6}
    errors = (
        result[["forecast_sales", "last_year_sales"]]
        .sub(result.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 0.9 * errors.last_year_sales


def test_segments_have_low_within_cluster_variance(spark, folder):
    result = learned.customer_segments(spark, folder).toPandas()
    features = np.log1p(result[["recency_days", "frequency", "spend"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_spend_outlier_does_not_cause_empty_segments(spark, tmp_path):
    sales = [
        (*SAMPLE_SALE[:4], customer_id, Decimal(100_000 + customer_id), SAMPLE_SALE[6])
        for customer_id in range(120)
    ]
    folder = write_tables(
        tmp_path,
        {
            "vendas": [
                *sales,
                (*SAMPLE_SALE[:4], -1, Decimal(99_999_999), SAMPLE_SALE[6]),
            ]
        },
    )
    assert (
        learned.customer_segments(spark, folder).select("segment").distinct().count()
        == 5
    )


@pytest.mark.parametrize("query", list(MODEL_OUTPUT_COLUMNS)[:3])
def test_holdout_sales_do_not_leak_into_predictions(spark, tmp_path, query):
    folder = data_dir("sf0.001")
    sales_df = load(spark, folder, "vendas")
    is_holdout = col("data_venda") >= CUTOFF
    holdout_df = sales_df.where(is_holdout).withColumn(
        "valor_pago", sign("valor_pago").cast("decimal(10,2)")
    )
    altered_tables = {
        "vendas": collect_sorted_rows(sales_df.where(~is_holdout))
        + 2 * collect_sorted_rows(holdout_df),
        "veiculos": collect_sorted_rows(load(spark, folder, "veiculos")),
    }
    original, altered = (
        query(spark, path).toPandas()[MODEL_OUTPUT_COLUMNS[query]]
        for path in (folder, write_tables(tmp_path, altered_tables))
    )
    assert np.sort(np.repeat(original, len(altered) // len(original))) == pytest.approx(
        np.sort(altered), rel=1e-9
    )


SPARSE_SALES_CASES = {
    "none": [],
    "copies of one": [SAMPLE_SALE] * 3,
    "only later ones": [(*SAMPLE_SALE[:6], CUTOFF)],
    "ancient": [
        (*SAMPLE_SALE[:6], parse_utc("1990-01-01")),
        (*SAMPLE_SALE[:6], CUTOFF),
    ],
}


@pytest.mark.parametrize("sales", [*SPARSE_SALES_CASES, "awkward"])
def test_outputs_are_finite_for_sparse_and_edge_case_sales(
    spark, tmp_path, awkward_dir, sales
):
    tables = {
        "vendas": SPARSE_SALES_CASES.get(sales),
        "veiculos": [(1, "Kel", "Hatch", Decimal(100))],
    }
    folder = awkward_dir if sales == "awkward" else write_tables(tmp_path, tables)
    results = run_concurrently(
        spark, [partial(query, spark, folder) for query in MODEL_OUTPUT_COLUMNS]
    )
    for (query, output_column), result_df in zip(
        MODEL_OUTPUT_COLUMNS.items(), results, strict=True
    ):
        values = np.array(
            [row[0] for row in collect_sorted_rows(result_df.select(output_column))],
            float,
        )
        assert np.isfinite(values).all() and (values >= 0).all(), query.__name__
        if (query, sales) == (learned.sale_price_model, "only later ones"):
            assert values.tolist() == [100.0]


def test_features_and_labels_split_exactly_at_cutoff(spark, tmp_path):
    before_cutoff = CUTOFF - timedelta(microseconds=1)
    horizon_end = parse_utc("2025-07-01")
    sale_times = {
        1: [before_cutoff, before_cutoff, CUTOFF],
        2: [parse_utc("2024-01-01"), horizon_end, None],
        3: [CUTOFF],
    }
    sales = [
        (1, 1, 9, 1, customer_id, Decimal(5), time)
        for customer_id, history in sale_times.items()
        for time in history
    ]
    folder = write_tables(tmp_path, {"vendas": sales})
    histories_df = learned.repeat_purchase_model(spark, folder).drop("score")
    assert_rows_equal(
        histories_df,
        [(1, 2, before_cutoff, True), (2, 1, parse_utc("2024-01-01"), False)],
    )
    monthly_df = learned.dealership_sales_forecast(spark, folder).drop("forecast_sales")
    assert_rows_equal(
        monthly_df,
        [
            (9, date(2025, 1, 1), 2, 1),
            *((9, date(2025, month, 1), 0, 0) for month in range(2, 7)),
        ],
    )
    rfm_df = learned.customer_segments(spark, folder).drop("segment")
    assert_rows_equal(
        rfm_df,
        [(1, 184, 3, Decimal(15)), (2, 3, 2, Decimal(10)), (3, 184, 1, Decimal(5))],
    )


def forecast_sales(series, horizon):
    return forecast.project_sales(dict(enumerate(series)), len(series), horizon).sales


def test_forecast_extrapolates_trend_and_seasonality():
    assert forecast_sales([100 + 2 * month for month in range(24)], 2) == pytest.approx(
        [148, 150]
    )
    assert forecast_sales([5, 20, *[10] * 10] * 2, 3) == pytest.approx([5, 20, 10])
    assert forecast_sales([4, 6, 5], 2) == [5, 5]


def test_forecast_keeps_seasonal_peak_and_ignores_one_off_spike():
    flat_year = [1_000] * 12
    peak_year = [1_000, 1_000, 4_000, *[1_000] * 9]
    assert forecast_sales(peak_year * 3, 3) == pytest.approx(peak_year[:3])
    assert forecast_sales(flat_year * 3 + peak_year, 3) == pytest.approx(
        flat_year[:3], rel=0.05
    )


def test_forecast_handles_stale_history(spark):
    monthly_rows = [
        (7, date(year, month, 1), 50)
        for year in range(2018, 2022)
        for month in range(1, 13)
    ]
    history_df = make_df(
        spark, monthly_rows, "id_concessionarias long, sale_month date, sales long"
    )
    result_df = forecast.forecast(history_df, CUTOFF.date())
    assert [row.forecast_sales for row in result_df.collect()] == pytest.approx(
        [50] * 6
    )


def test_price_model_fits_high_cardinality_customer_effects(spark):
    sales_df = spark.range(1_500 * 40).selectExpr(
        "id % 1500 AS id_clientes",
        "1 AS id_veiculos",
        "1 AS id_concessionarias",
        "'Hatch' AS tipo",
        "100 AS valor",
    )
    sales_df = sales_df.withColumns(
        {"data_venda": lit(CUTOFF), "valor_pago": 80 + col("id_clientes") % 20}
    )
    errors_df = price.predict(price.train(sales_df), sales_df).select(
        F.abs(col("predicted_price") / col("valor_pago") - 1)
    )
    assert max(collect_sorted_rows(errors_df))[0] < 0.02


def test_single_batch_is_scored_against_previous_batches(spark, lake):
    folder = data_dir("sf0.01")
    anomalies.fit_baselines(
        lake, load(spark, folder, "vendas"), load(spark, folder, "veiculos")
    )
    batches_df = lake.write(
        conform_types(load(spark, folder, "vendas_lotes"), SALES_SCHEMA),
        "silver.deliveries",
    )
    anomalies.detect_anomalies(lake, batches_df.where("dt_lote < '2025-07-10'"))

    def get_alert_types(batch_df):
        return {
            kind
            for (kind,) in collect_sorted_rows(
                anomalies.detect_anomalies(lake, batch_df)
                .select("alert_type")
                .distinct()
            )
        }

    assert get_alert_types(batches_df.where("dt_lote = '2025-07-10'")) & {
        "format_drift",
        "price_drift",
    } == {"format_drift"}
    next_day_df = batches_df.where("dt_lote = '2025-07-11'")
    assert "price_drift" in get_alert_types(
        next_day_df.withColumn("valor_pago", col("valor_pago") / 10)
    )
    late_unknown_vehicle = {
        "id_veiculos": lit(-1),
        "data_venda": lit(parse_utc("2020-01-01")),
    }
    assert "unusual_entry_delay" in get_alert_types(
        next_day_df.withColumns(late_unknown_vehicle)
    )


def test_detects_injected_anomalies_without_false_positives(spark, tmp_path):
    rng = random.Random(1)
    sold_at = parse_utc("2025-07-01")
    days = [date(2025, 7, day) for day in range(5, 15)]

    def make_sale(sale_id, factor=1.0, delay_days=0):
        amount = Decimal(f"{rng.gauss(930, 10) * factor:.2f}")
        return (
            sale_id,
            1,
            1,
            1,
            1,
            amount,
            sold_at,
            sold_at + timedelta(days=delay_days),
            sold_at,
        )

    def to_extract_row(day, row):
        return (*map(str, row), day)

    extracts = [
        to_extract_row(day, make_sale(sale_id))
        for day in days
        for sale_id in range(100 if day != days[1] else 400)
    ]
    extracts += [
        to_extract_row(days[0], make_sale(-1, factor=0.1)),
        to_extract_row(days[0], make_sale(-2, delay_days=200)),
    ]
    # Inject synthetic amounts with decimal commas to simulate format drift.
    extracts = [
        (
            (*row[:5], "930,00", *row[6:])
            if row[-1] == days[2] and int(row[0]) < 30
            else row
        )
        for row in extracts
    ]
    tables = {
        "vendas": [make_sale(sale_id) for sale_id in range(500)],
        "veiculos": [(1, "Kel", "Hatch", Decimal(1000))],
    }

    alerts_df = learned.sales_anomaly_alerts(
        spark, write_tables(tmp_path, tables | {"vendas_lotes": extracts})
    )
    assert_rows_equal(
        alerts_df.select("dt_lote", "alert_type", "id_vendas"),
        [
            (days[0], "unusual_price", -1),
            (days[0], "unusual_entry_delay", -2),
            (days[1], "unusual_volume", None),
            (days[2], "format_drift", None),
        ],
    )
