"""Maintain the latest version of each sale, partitioned by month, and the derived customer metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, substring, when

from forecourt.functions.dates import utc_month
from forecourt.lake import Lake
from forecourt.network import SALES_SCHEMA, UPDATED_AT, current_rows
from forecourt.operators.conform import FAILED_COLUMNS, conform_types
from forecourt.operators.merge import (
    CHANGE_COLUMN,
    UNCHANGED,
    WITHDRAWN,
    compute_upsert_changes,
)
from forecourt.operators.sizing import is_broadcastable
from forecourt.operators.skew import skew_safe_join
from forecourt.plans.keyed import replace_rows, write_keyed_table
from forecourt.plans.marts import compute_customer_metrics, aggregate_by_customer_seller
from forecourt.session import run_concurrently
from forecourt.storage import OwnedFolder

CURRENT_TABLE = "silver.vendas_atual"
CHANGES_TABLE = "control.vendas_last_merge"
QUARANTINE_TABLE = "quarantine.vendas_atual"
METRICS_TABLE = "gold.vendas_por_cliente"
MONTH_COLUMN = "sale_month"

_UNDATED = "undated"


def _with_month(sales: DataFrame) -> DataFrame:
    year_month = substring(utc_month("data_venda").cast("string"), 1, 7)
    return sales.withColumn(MONTH_COLUMN, coalesce(year_month, lit(_UNDATED)))


def init_current_sales(lake: Lake, sales: DataFrame) -> DataFrame:
    """Write the latest version of each sale from a full snapshot and return the table."""
    latest_df = _with_month(current_rows(sales)).hint("rebalance", MONTH_COLUMN)
    return lake.write(latest_df, CURRENT_TABLE, partition_by=[MONTH_COLUMN])


def init_customer_metrics(lake: Lake) -> DataFrame:
    """Build the customer metrics table from current sales and return it."""
    metrics_df = compute_customer_metrics(
        aggregate_by_customer_seller(lake.read(CURRENT_TABLE))
    )
    return write_keyed_table(lake, metrics_df, METRICS_TABLE, ["id_clientes"])


def merge_extracts(lake: Lake, extracts: DataFrame, batch_id: str) -> DataFrame:
    """Merge string-typed extracts into the current sales table and return it.

    Rows with a missing id or an unparseable value are quarantined in their raw form under
    ``batch_id``. Merging a batch is idempotent.
    """
    typed_df = conform_types(extracts, SALES_SCHEMA, original_as="original")
    is_invalid = isnull("id_vendas") | (col(FAILED_COLUMNS) != "")
    with OwnedFolder.fresh(lake.spark, "extracts") as scratch:
        typed_df = scratch.materialize(
            typed_df.withColumn("original", when(is_invalid, col("original")))
        )
        quarantine_df = typed_df.filter(is_invalid).select("original.*", FAILED_COLUMNS)
        (changes_df, merged_df), _ = run_concurrently(
            lake.spark,
            [
                partial(_plan_merge, lake, typed_df.filter(~is_invalid), scratch),
                partial(
                    lake.write_partition,
                    quarantine_df,
                    QUARANTINE_TABLE,
                    "batch",
                    batch_id,
                ),
            ],
        )
        return _apply_changes(lake, changes_df, merged_df)


def refresh_customer_metrics(lake: Lake, sales: DataFrame) -> DataFrame:
    """Upsert typed ``sales``, recompute metrics for the affected customers and return the metrics table.

    A correction that reassigns a sale affects both customers. Gold is updated before silver, so a retry
    after a failure between the two writes detects the same changes.
    """
    with OwnedFolder.fresh(lake.spark, "refresh") as scratch:
        changes_df, merged_df = _plan_merge(lake, sales, scratch)
        affected_ids_df = changes_df.select("id_clientes").dropna().distinct()
        affected_sales_df = skew_safe_join(
            merged_df, affected_ids_df, ["id_clientes"], "semi"
        )
        recomputed_df = compute_customer_metrics(
            aggregate_by_customer_seller(affected_sales_df)
        )
        metrics_df = replace_rows(
            lake,
            recomputed_df,
            METRICS_TABLE,
            ["id_clientes"],
            withdrawn=affected_ids_df,
        )
        _apply_changes(lake, changes_df, merged_df)
    return metrics_df


def with_merge_outcome(lake: Lake) -> DataFrame:
    """Return current sales with each row's outcome in the last merge: ``inserted``, ``updated`` or ``unchanged``."""
    upserts_df = (
        lake.read(CHANGES_TABLE)
        .filter(col(CHANGE_COLUMN) != WITHDRAWN)
        .select("id_vendas", CHANGE_COLUMN)
    )
    joined_df = lake.read(CURRENT_TABLE).join(upserts_df, "id_vendas", "left")
    return joined_df.select(
        *SALES_SCHEMA.names, coalesce(CHANGE_COLUMN, lit(UNCHANGED)).alias("outcome")
    )


def _plan_merge(
    lake: Lake, sales: DataFrame, scratch: OwnedFolder
) -> tuple[DataFrame, DataFrame]:
    """Write the change set and return it along with the post-merge rows, clustered by month."""
    target_df = lake.read(CURRENT_TABLE)
    source_df = sales.select(*SALES_SCHEMA.names)
    source_ids_df = source_df.select("id_vendas").distinct()
    is_changed = col(CHANGE_COLUMN) != UNCHANGED
    matched_df = target_df.join(source_ids_df, "id_vendas", "semi")

    def classify_changes(existing_df: DataFrame) -> DataFrame:
        return _with_month(
            compute_upsert_changes(existing_df, source_df, "id_vendas", [UPDATED_AT])
        )

    if is_broadcastable(source_ids_df):
        # Broadcast joins avoid shuffling the target table, so only the upserted rows need a shuffle.
        changes_df = lake.write(
            classify_changes(matched_df).filter(is_changed), CHANGES_TABLE
        )
        unchanged_df = target_df.join(
            changes_df.filter(col(CHANGE_COLUMN) == WITHDRAWN).select("id_vendas"),
            "id_vendas",
            "anti",
        )
        return changes_df, unchanged_df.unionByName(
            _drop_deleted_rows(changes_df).hint("rebalance", MONTH_COLUMN)
        )

    # Find the affected months by id only, then materialize their merge once for both the change set and the rewrite.
    is_affected_month = col(MONTH_COLUMN).isin(
        [
            row[MONTH_COLUMN]
            for row in matched_df.select(MONTH_COLUMN).distinct().collect()
        ]
    )
    classified_df = scratch.materialize(
        classify_changes(target_df.filter(is_affected_month)).hint(
            "rebalance", MONTH_COLUMN
        ),
        partition_by=[MONTH_COLUMN],
    )
    return lake.write(
        classified_df.filter(is_changed), CHANGES_TABLE
    ), target_df.filter(~is_affected_month).unionByName(
        _drop_deleted_rows(classified_df)
    )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(CHANGE_COLUMN) != WITHDRAWN).drop(CHANGE_COLUMN)


def _apply_changes(
    lake: Lake, changes_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Overwrite the month partitions that have changes, leaving all other partitions untouched."""
    has_upserts_by_month = dict(
        changes_df.groupBy(MONTH_COLUMN)
        .agg(bool_or(col(CHANGE_COLUMN) != WITHDRAWN))
        .collect()
    )
    if not has_upserts_by_month:
        return lake.read(CURRENT_TABLE)
    overwrite_df = merged_df.filter(col(MONTH_COLUMN).isin(list(has_upserts_by_month)))

    empty_months = {
        month for month, has_upserts in has_upserts_by_month.items() if not has_upserts
    }
    if empty_months:
        non_empty_months_df = (
            overwrite_df.filter(col(MONTH_COLUMN).isin(list(empty_months)))
            .select(MONTH_COLUMN)
            .distinct()
        )
        empty_months -= {row[MONTH_COLUMN] for row in non_empty_months_df.collect()}

    current_df = lake.overwrite_partitions(overwrite_df, CURRENT_TABLE)
    # Dynamic partition overwrite only replaces partitions that receive rows, so clear empty months explicitly.
    for month in empty_months:
        current_df = lake.write_partition(
            changes_df.drop(CHANGE_COLUMN).limit(0), CURRENT_TABLE, MONTH_COLUMN, month
        )
    return current_df
