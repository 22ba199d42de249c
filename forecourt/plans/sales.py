"""Sales jobs: data quality checks, cleansing of untyped extracts, and customer purchase sequences."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, isnull, lit

from forecourt.functions.dates import utc_date
from forecourt.lake import Lake
from forecourt.network import DELIVERY_DATE, SALES_SCHEMA, UPDATED_AT, current_rows
from forecourt.operators.conform import conform_types
from forecourt.operators.dedup import get_latest_per_key
from forecourt.operators.ordered import join_as_of, add_window_columns
from forecourt.operators.quality import (
    FAILED_RULES,
    ForeignKeyRule,
    Rule,
    apply_rules,
    count_rule_failures,
)
from forecourt.operators.reshape import union_by_name
from forecourt.plans.audits import ReconciliationError
from forecourt.plans.bronze import write_deliveries
from forecourt.plans.layers import publish
from forecourt.plans.marts import TOTAL_TYPE, aggregate_dealership_daily_sales
from forecourt.session import run_concurrently
from forecourt.storage import job_scratch

BASIC_RULES = (
    Rule("missing_id", "id_vendas IS NULL"),
    Rule("bad_amount", "valor_pago IS NULL OR valor_pago <= 0"),
    Rule("missing_date", "data_venda IS NULL"),
)


def build_sales_rules(
    customers_df: DataFrame, sellers_df: DataFrame
) -> list[Rule | ForeignKeyRule]:
    """Return the data quality rules a sale must pass before it is published."""
    return [
        *BASIC_RULES,
        Rule("sold_after_entry", "data_venda > data_inclusao"),
        ForeignKeyRule("unknown_customer", "id_clientes", customers_df),
        ForeignKeyRule("unknown_seller", "id_vendedores", sellers_df),
    ]


def split_by_quality(
    lake: Lake, df: DataFrame, table: str, rules: Sequence[Rule | ForeignKeyRule]
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``silver.<table>`` and rejected rows to ``quarantine.<table>``, and return both.

    Rejected rows include a ``failed_rules`` column. Failure counts per rule are written to
    ``control.<table>_rule_failures``.
    """
    with job_scratch(lake.spark) as scratch:
        checked_df = scratch.materialize(apply_rules(df, rules))
        valid_df, rejected_df = run_concurrently(
            lake.spark, _build_split_write_jobs(lake, checked_df, table)
        )
    lake.write(
        count_rule_failures(rejected_df, rules), f"control.{table}_rule_failures"
    )
    return valid_df, rejected_df


def _build_split_write_jobs(
    lake: Lake, checked_df: DataFrame, table: str
) -> list[partial]:
    is_valid = col(FAILED_RULES) == ""
    return [
        partial(
            lake.write,
            checked_df.filter(is_valid).drop(FAILED_RULES),
            f"silver.{table}",
        ),
        partial(lake.write, checked_df.filter(~is_valid), f"quarantine.{table}"),
    ]


def cleanse_extracts(
    lake: Lake, extracts_df: DataFrame, dealerships: DataFrame
) -> DataFrame:
    """Process string-typed sales extracts through bronze, silver and gold, and return the daily dealership mart.

    Only the latest version of a sale is validated, so a rejected sale never falls back to an older version.
    The mart is published only if the valid, quarantined and superseded row counts reconcile with bronze.
    """
    table = "vendas_lotes"
    bronze_df = write_deliveries(
        lake, conform_types(extracts_df, SALES_SCHEMA), table, DELIVERY_DATE
    ).select(*SALES_SCHEMA.names)
    latest_df = current_rows(bronze_df, superseded=count("*") - 1)
    candidates_df = latest_df.unionByName(
        bronze_df.filter(isnull("id_vendas")), allowMissingColumns=True
    )
    rules = [
        *BASIC_RULES,
        ForeignKeyRule("unknown_dealership", "id_concessionarias", dealerships),
    ]

    with job_scratch(lake.spark) as scratch:
        checked_df = scratch.materialize(
            apply_rules(candidates_df, rules, sample_from=bronze_df)
        )
        valid_df, rejected_df = run_concurrently(
            lake.spark,
            _build_split_write_jobs(lake, checked_df.drop("superseded"), table),
        )
        weighted_dfs = [
            (bronze_df, lit(1)),
            (valid_df, lit(-1)),
            (rejected_df, lit(-1)),
            (checked_df, -col("superseded")),
        ]
        reconciliation_df = union_by_name(
            [
                df.select(weight.cast("long").alias("rows"))
                for df, weight in weighted_dfs
            ]
        )
        if row_count_diff := reconciliation_df.agg(F.sum("rows")).first()[0]:
            raise ReconciliationError(
                f"Bronze is {row_count_diff} rows off the accepted, quarantined and superseded ones"
            )
    return publish(
        lake,
        aggregate_dealership_daily_sales(valid_df),
        "vendas_diarias_concessionarias",
    )


def compute_purchase_sequence(sales_df: DataFrame) -> DataFrame:
    """Number each customer's current sales chronologically, adding days since the previous sale and running spend."""
    purchases_df = current_rows(sales_df).select(
        "id_vendas", "id_clientes", "data_venda", "valor_pago"
    )
    sequenced_df = add_window_columns(
        purchases_df.dropna(subset=["id_clientes", "data_venda"]),
        "id_clientes",
        ["data_venda", "id_vendas"],
        totals={"purchase_number": lit(1), "spent": col("valor_pago")},
        previous={"previous_sale": col("data_venda")},
        sample_from=sales_df.filter(isnotnull("id_clientes")),
    )
    return sequenced_df.select(
        "id_vendas",
        "id_clientes",
        "data_venda",
        "purchase_number",
        datediff(utc_date("data_venda"), utc_date("previous_sale")).alias(
            "days_since_previous"
        ),
        coalesce("spent", lit(0)).cast(TOTAL_TYPE).alias("running_spend"),
    )


def with_customer_at_sale(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add the customer's address and home dealership at the time of each sale, using an as-of join."""
    versions_df = get_latest_per_key(
        customers_df, ["id_clientes", UPDATED_AT], []
    ).select(
        "id_clientes",
        "endereco",
        col("id_concessionarias").alias("home_dealership"),
        col(UPDATED_AT).alias("version_time"),
    )
    events_df = sales_df.select("id_vendas", "id_clientes", "data_venda")
    return join_as_of(
        events_df, versions_df, "id_clientes", "data_venda", "version_time"
    )
