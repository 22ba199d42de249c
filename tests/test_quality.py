"""Tests for data quality rules and for reconciliation audits, which must fail on row loss."""

from decimal import Decimal

import pytest

from forecourt.network import SALES_SCHEMA
from forecourt.operators.quality import ForeignKeyRule, Rule, apply_rules
from forecourt.plans import sales
from forecourt.plans.audits import ReconciliationError, reconcile_sales
from forecourt.sources.dataset import load_all
from tests.helpers import assert_rows_equal, parse_utc, make_df

OLD, NEW, OTHER = (
    (sale_id, 1, 1, 1, 1, Decimal(amount), parse_utc("2025-01-15"))
    for sale_id, amount in [(1, 5), (1, 6), (2, 7)]
)


def test_split_writes_valid_and_rejected_rows_and_counts_failures_per_rule(spark, lake):
    df = make_df(
        spark, [(1, 5), (1, 5), (2, -1), (None, None), (3, 1)], "parent int, n int"
    )
    parents_df = make_df(spark, [(1,), (1,), (None,), (3,)], "parent int")
    rules = [
        Rule("negative", "n < 0"),
        ForeignKeyRule("orphan", "parent", parents_df),
        Rule("huge", "n > 100"),
    ]
    valid_df, rejected_df = sales.split_by_quality(lake, df, "t", rules)
    assert_rows_equal(valid_df, [(1, 5), (1, 5), (3, 1)])
    assert_rows_equal(rejected_df, [(2, -1, "negative,orphan"), (None, None, "orphan")])
    assert_rows_equal(
        lake.read("control.t_rule_failures"),
        [("negative", 1), ("orphan", 2), ("huge", 0)],
    )


@pytest.mark.parametrize("names", [["same", "same"], ["a,b"], [""]])
def test_rejects_duplicate_or_invalid_rule_names(spark, names):
    with pytest.raises(ValueError, match="Rule names"):
        apply_rules(spark.range(1), [Rule(name, "true") for name in names])


@pytest.mark.parametrize(
    ("silver", "problem"),
    [
        ([NEW], "no version"),
        ([NEW, OTHER, OTHER], "do not balance"),
        ([NEW, (*OTHER[:5], Decimal(70), OTHER[6])], "do not balance"),
    ],
)
def test_reconciliation_detects_missing_duplicated_and_modified_rows(
    spark, lake, silver, problem
):
    lake.write(make_df(spark, [OLD, NEW, NEW, OTHER], SALES_SCHEMA), "bronze.vendas")
    lake.write(make_df(spark, silver, SALES_SCHEMA), "silver.vendas")
    with pytest.raises(ReconciliationError, match=problem):
        reconcile_sales(lake, "bronze.vendas", "silver.vendas")


def test_mart_is_not_published_when_a_layer_loses_rows(
    spark, lake, awkward_dir, monkeypatch
):
    original_write = lake.write

    def lossy_write(df, table, **options):
        return original_write(
            df.offset(1) if table.startswith("silver") else df, table, **options
        )

    monkeypatch.setattr(lake, "write", lossy_write)
    with pytest.raises(ReconciliationError, match="1 rows off"):
        sales.cleanse_extracts(
            lake,
            *load_all(spark, awkward_dir, "vendas_lotes", "concessionarias").values()
        )
    assert not lake.exists("gold.vendas_diarias_concessionarias")
