"""Tests that compare every query expressible in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.queries import (
    bronze,
    bronze_sql,
    customers,
    customers_sql,
    daily,
    daily_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
    source,
    source_sql,
    streams,
    streams_sql,
)
from forecourt.session import scoped_settings
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql, data_dir

EXPECTED_SQL = {
    daily.daily_elt_run: daily_sql.DAILY_SUMMARY,
    daily.daily_elt_restart: daily_sql.ROWS_PER_LAYER,
    daily.elt_run_from_load_documents: daily_sql.SUMMARY_OF_LOADED_ROWS,
    source.source_tables_load: source_sql.LOADED_SALES,
    source.source_load_rejects: source_sql.LOAD_REJECTS,
    source.source_export_to_raw: source_sql.EXPORTED_CUSTOMERS,
    source.source_incremental_export: source_sql.EXPORTED_INCREMENTS,
    source.api_roster_messages: source_sql.ROSTER_MESSAGES,
    bronze.landing_format_discovery: bronze_sql.FOLDER_FORMATS,
    bronze.landing_leftovers: bronze_sql.LEFTOVER_FILES,
    bronze.landing_dialect_audit: bronze_sql.FILE_DIALECTS,
    bronze.bronze_ingest_customers: bronze_sql.LANDED_CUSTOMERS,
    bronze.bronze_ingest_sales: bronze_sql.LANDED_SALES,
    bronze.bronze_ingest_sellers: bronze_sql.LANDED_SELLERS,
    bronze.bronze_ingest_declared_schema: bronze_sql.BRANCH_SALES,
    bronze.bronze_ingest_text: bronze_sql.TEXT_LINES,
    bronze.bronze_ingest_json: bronze_sql.JSON_SALES,
    silver.silver_customers_rename: silver_sql.RENAMED_CUSTOMERS,
    silver.silver_sellers_active_flag: silver_sql.FLAGGED_SELLERS,
    silver.silver_filter_equals: silver_sql.ONE_DAY_OF_SALES,
    silver.silver_select_columns: silver_sql.CUSTOMERS_WITHOUT_PII,
    silver.silver_add_constant: silver_sql.TAGGED_SALES,
    silver.silver_chained_actions: silver_sql.ONE_DAY_OF_CUSTOMERS,
    silver.silver_save_modes: silver_sql.ROWS_PER_SAVE_MODE,
    gold.gold_customer_sales_summary: gold_sql.CUSTOMER_SALES_SUMMARY,
    gold.gold_aggregate: gold_sql.SALES_PER_DEALERSHIP_AND_VEHICLE,
    gold.gold_join_two_keys: gold_sql.SALES_WITH_HOME_SELLERS,
    gold.gold_customer_sale_lines: gold_sql.CUSTOMER_SALE_LINES,
    gold.gold_join_types: gold_sql.METRICS_PER_JOIN_TYPE,
    gold.gold_query_duplicate_columns: gold_sql.SALES_WITH_VEHICLES,
    gold.gold_partitioned_overwrite: gold_sql.REPLACED_MONTHLY_MART,
    gold.sales_fact_enriched: gold_sql.SALES_FACT,
    gold.seller_sales_summary: gold_sql.SELLER_SALES_SUMMARY,
    gold.vehicle_discount_mart: gold_sql.VEHICLE_DISCOUNTS,
    reports.sql_dealership_monthly_trend: reports_sql.MONTHLY_TREND,
    reports.sql_top_sellers: reports_sql.TOP_SELLERS,
    reports.sql_customer_retention_sets: reports_sql.CUSTOMER_RETENTION,
    reports.sql_geography_rollup: reports_sql.GEOGRAPHY_SUBTOTALS,
    reports.sql_underpriced_sales: reports_sql.UNDERPRICED_SALES,
    quality.conform_sales_types: quality_sql.TYPED_EXTRACTS,
    quality.dedup_exact_sales: quality_sql.DISTINCT_SALES,
    quality.dedup_latest_sales: quality_sql.LATEST_SALES,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.sales_quality_split: quality_sql.SALES_VALIDATION_RESULTS,
    quality.cleansed_batches_to_gold: quality_sql.CLEANSED_DAILY_SALES,
    quality.source_quality_report: quality_sql.SOURCE_QUALITY,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.daily_batch_monitor: quality_sql.DELIVERY_MONITOR,
    quality.layer_reconciliation: quality_sql.MONTHLY_RECONCILIATION,
    history.silver_customers_upsert: history_sql.CURRENT_CUSTOMERS,
    history.silver_sales_merge: history_sql.MERGED_SALES,
    history.gold_summary_incremental_refresh: history_sql.REFRESHED_METRICS,
    history.customer_history: history_sql.CUSTOMER_HISTORY,
    history.sales_customer_as_of: history_sql.CUSTOMER_AT_SALE,
    history.customer_purchase_sequence: history_sql.PURCHASE_SEQUENCE,
    customers.standardize_customers: customers_sql.STANDARDIZED_CUSTOMERS,
    customers.customer_identity_clusters: customers_sql.IDENTITY_CLUSTERS,
    customers.customer_near_duplicates: customers_sql.NEAR_DUPLICATES,
    streams.stream_bronze_consume_once: streams_sql.CUSTOMER_FILE_RECORDS,
    streams.stream_sales_dedup: streams_sql.DISTINCT_EXTRACT_ROWS,
    streams.stream_sales_quarantine: streams_sql.OUTCOMES_PER_DELIVERY,
    streams.stream_sales_enrichment: streams_sql.ENRICHED_SALES,
    streams.stream_dealership_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.stream_customer_sales_summary: streams_sql.CUSTOMER_METRICS,
    streams.stream_customers_upsert: streams_sql.TRACKED_CUSTOMERS,
    streams.stream_new_customer_sales: streams_sql.EARLY_PURCHASES,
}
QUERIES_WITHOUT_LANDING_FILES = [
    query for query in EXPECTED_SQL if not query.__name__.startswith("bronze_ingest")
]


def run_query_comparisons(request, spark, folder):
    """Compare each selected query with its reference SQL and return the completed futures, keyed by query.

    The comparisons share one Spark session, as concurrent jobs do.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in selected_tests]

    def compare(query):
        assert_matches_sql(query(spark, folder), folder, EXPECTED_SQL[query])

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.fixture(scope="module")
def on_network_tables(request, spark):
    return run_query_comparisons(request, spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        return run_query_comparisons(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_query_comparisons(request, spark, empty_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_matches_sql_on_sample_dataset(on_network_tables, query):
    on_network_tables[query].result()


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_matches_sql_on_edge_cases_with_large_data_settings(on_awkward_rows, query):
    on_awkward_rows[query].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_LANDING_FILES)
def test_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()
