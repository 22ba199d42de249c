"""Data quality and reconciliation reports for source tables, daily deliveries and lake layers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lit,
    try_divide,
    when,
)

from forecourt.functions.dates import utc_date, utc_month
from forecourt.functions.parsing import has_content, parse_as
from forecourt.lake import Lake
from forecourt.network import (
    CREATED_AT,
    DELIVERY_DATE,
    FOREIGN_KEYS,
    SALES_SCHEMA,
    UPDATED_AT,
)
from forecourt.operators.dedup import deduplicate_with_counts
from forecourt.operators.quality import find_orphan_keys
from forecourt.operators.reshape import union_by_name
from forecourt.plans.marts import TOTAL_TYPE
from forecourt.session import run_concurrently


class ReconciliationError(RuntimeError):
    """Raised when reconciling two layers finds missing or unexpected rows."""


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the number of rows referencing it."""
    return union_by_name(
        [
            find_orphan_keys(tables[child], tables[parent], [column]).select(
                lit(child).alias("child_table"),
                lit(column).alias("column_name"),
                col(column).alias("missing_id"),
                "row_count",
            )
            for child, column, parent in FOREIGN_KEYS
        ]
    )


def _count_rows_where(condition: Column, row_count: Column | str = "rows") -> Column:
    return coalesce(
        F.sum(
            when(condition, col(row_count) if isinstance(row_count, str) else row_count)
        ),
        lit(0),
    )


def quality_report(table: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Count the source rows that fail each of five quality rules on ids, dealerships and audit timestamps."""
    key = table.columns[0]
    has_invalid_timestamps = ~coalesce(col(UPDATED_AT) >= col(CREATED_AT), lit(False))
    versions_by_id = deduplicate_with_counts(table, "copies").groupBy(key)
    id_counts_df = versions_by_id.agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("versions"),
        _count_rows_where(has_invalid_timestamps, "copies").alias("bad_times"),
    )
    orphan_counts_df = find_orphan_keys(
        table, dealerships, ["id_concessionarias"]
    ).select(col("row_count").alias("strays"))
    has_id, all_rows = isnotnull(key), lit(True)
    failure_counts = {
        "missing_id": _count_rows_where(~has_id),
        "repeated_id": _count_rows_where(has_id & (col("rows") > 1)),
        "conflicting_id": _count_rows_where(has_id & (col("versions") > 1)),
        "unknown_dealership": _count_rows_where(all_rows, "strays"),
        "bad_audit_times": _count_rows_where(all_rows, "bad_times"),
    }
    totals_df = id_counts_df.unionByName(
        orphan_counts_df, allowMissingColumns=True
    ).agg(
        _count_rows_where(all_rows).alias("checked_rows"),
        *(count.alias(rule) for rule, count in failure_counts.items()),
    )
    return totals_df.unpivot(
        "checked_rows", list(failure_counts), "rule_name", "failed_rows"
    ).select(
        "rule_name",
        "checked_rows",
        "failed_rows",
        try_divide("failed_rows", "checked_rows").alias("failure_rate"),
    )


def monitor_deliveries(extracts: DataFrame) -> DataFrame:
    """Report day-over-day volume and resent, late and unparseable row counts for each raw sales delivery.

    A row is resent if the same raw values were delivered on an earlier day, and late if it was last
    updated more than a day before delivery.
    """
    # After deduplication, each raw record has at most one row per day, however often it was sent.
    first_delivery = F.min(DELIVERY_DATE).over(Window.partitionBy(*SALES_SCHEMA.names))
    deduplicated_df = deduplicate_with_counts(
        extracts.select(*SALES_SCHEMA.names, DELIVERY_DATE), "rows"
    ).withColumns(
        {
            "resent": col(DELIVERY_DATE) > first_delivery,
            "updated": parse_as(col(UPDATED_AT), SALES_SCHEMA[UPDATED_AT].dataType),
        }
    )
    amount = col("valor_pago")
    daily_df = deduplicated_df.groupBy(DELIVERY_DATE).agg(
        F.sum("rows").alias("row_count"),
        _count_rows_where(col("resent")).alias("resent_rows"),
        _count_rows_where(datediff(DELIVERY_DATE, utc_date("updated")) > 1).alias(
            "late_rows"
        ),
        _count_rows_where(
            has_content(amount)
            & parse_as(amount, SALES_SCHEMA["valor_pago"].dataType).isNull()
        ).alias("bad_amounts"),
        F.max("updated").alias("newest_update"),
    )
    previous_day_df = extracts.groupBy(
        date_add(DELIVERY_DATE, 1).alias(DELIVERY_DATE)
    ).count()
    return daily_df.join(previous_day_df, DELIVERY_DATE, "left").select(
        DELIVERY_DATE,
        "row_count",
        (col("row_count") / col("count")).alias("volume_ratio"),
        *daily_df.columns[2:],
    )


def reconcile_sales(lake: Lake, bronze_table: str, silver_table: str) -> DataFrame:
    """Reconcile sales by month, classifying bronze rows as missing an id, duplicate, superseded or in silver.

    The report is written to ``control.vendas_reconciliation`` and returned. Raises
    :class:`ReconciliationError` if any month does not balance or a sale has no version in silver.
    """
    combined_df = union_by_name(
        [
            lake.read(table).select(
                *SALES_SCHEMA.names, lit(table == bronze_table).alias("is_bronze")
            )
            for table in (bronze_table, silver_table)
        ]
    )
    layer_counts_df = combined_df.groupBy(*SALES_SCHEMA.names).agg(
        count_if("is_bronze").alias("in_bronze"),
        count_if(~col("is_bronze")).alias("in_silver"),
    )
    bronze_count = col("in_bronze")
    silver_count = col("in_silver")
    has_id = isnotnull("id_vendas")
    monthly_df = layer_counts_df.groupBy(
        utc_month("data_venda").alias("sale_month")
    ).agg(
        F.sum(bronze_count).alias("bronze_rows"),
        _count_rows_where(~has_id, bronze_count).alias("no_id_rows"),
        _count_rows_where(has_id & (bronze_count > 1), bronze_count - 1).alias(
            "copy_rows"
        ),
        count_if(has_id & (silver_count == 0)).alias("superseded_rows"),
        F.sum(silver_count).alias("silver_rows"),
        coalesce(F.sum(bronze_count * col("valor_pago")), lit(0))
        .cast(TOTAL_TYPE)
        .alias("bronze_amount"),
        coalesce(F.sum(silver_count * col("valor_pago")), lit(0))
        .cast(TOTAL_TYPE)
        .alias("silver_amount"),
    )
    missing_df = find_orphan_keys(
        lake.read(bronze_table), lake.read(silver_table), ["id_vendas"]
    )
    report_df, missing_count = run_concurrently(
        lake.spark,
        [
            partial(lake.write, monthly_df, "control.vendas_reconciliation"),
            missing_df.count,
        ],
    )
    if missing_count:
        raise ReconciliationError(
            f"{missing_count} sales of {bronze_table} have no version in {silver_table}"
        )
    if unbalanced := report_df.filter(
        "bronze_rows != no_id_rows + copy_rows + superseded_rows + silver_rows"
    ).first():
        raise ReconciliationError(
            f"{bronze_table} and {silver_table} do not balance: {unbalanced.asDict()}"
        )
    return report_df
