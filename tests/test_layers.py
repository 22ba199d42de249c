"""Tests for the silver and gold jobs and their actions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from forecourt import Lake, run_gold, run_silver
from forecourt.operators.aggregate import aggregate
from forecourt.operators.conform import conform_types
from forecourt.operators.reshape import drop_duplicate_columns, filter_equals
from forecourt.plans.layers import apply_actions
from forecourt.session import scoped_settings
from tests.helpers import assert_rows_equal, parse_utc, make_df, get_physical_plan

RUN_DATE = date(2025, 7, 8)
SALES = [
    (1, Decimal("1.50"), "0042", RUN_DATE),
    (1, Decimal(2), "42", RUN_DATE),
    (0, None, None, date(2025, 1, 1)),
]


@pytest.fixture(scope="module")
def lake(spark):
    """Create a lake shared across the module; no test modifies its ``sales`` tables."""
    lake = Lake.sandbox(spark)
    sales_df = make_df(
        spark, SALES, "id long, paid decimal(10,2), code string, day date"
    )
    for table in ("bronze.sales", "bronze.copy", "silver.sales"):
        lake.write(sales_df, table, partition_by=["day"])
    return lake


@pytest.mark.parametrize(
    ("column", "value", "matches"),
    [
        *[
            ("id", "01", 2),
            ("id", 0, 1),
            ("id", "abc", 0),
            ("id", "1.5", 0),
            ("id", None, 0),
        ],
        *[
            ("paid", "1.500", 1),
            ("paid", "1.504", 0),
            ("code", "42", 1),
            ("code", 42, 1),
        ],
        *[
            ("day", "2025-07-08", 2),
            ("day", RUN_DATE, 2),
            ("day", "2025", 0),
            ("day", "2025-07-08 soon", 0),
        ],
    ],
)
def test_filter_compares_using_column_type(lake, column, value, matches):
    assert filter_equals(lake.read("bronze.sales"), column, value).count() == matches


def test_filters_and_projections_are_pushed_down(lake):
    actions = [
        {"action": "rename", "column": "id", "new_name": "key"},
        {"action": "filter", "column": "key", "value": "1"},
        {"action": "filter", "column": "day", "value": "2025-07-08"},
        {"action": "select", "columns": "key"},
    ]
    plan = get_physical_plan(apply_actions(lake, "bronze.sales", actions))
    assert (
        "EqualTo(id,1)" in plan
        and "ReadSchema: struct<id:bigint>" in plan
        and "Exchange" not in plan
    )
    assert "= 2025-07-08)" in plan.partition("PartitionFilters")[2].splitlines()[0]


@pytest.mark.parametrize(
    "action",
    [
        {"action": "explode"},
        {"action": "filter", "column": "id", "value": ""},
        {"action": "rename", "column": "id"},
        {"action": "add_col", "value": "1"},
        {"action": "select", "columns": []},
        {"action": "select", "columns": ["id", "absent"]},
        {"action": "select", "columns": ["id"], "colums": "typo"},
        {"action": "query", "query": ""},
        {"action": "aggregate", "group_by": "id", "measures": "paid:median"},
        {"action": "aggregate", "group_by": "id", "measures": "paid"},
        {"action": "aggregate", "group_by": "absent", "measures": "paid:sum"},
        {"action": "join", "table": "sales", "keys": []},
        {"action": "join", "table": "sales", "keys": "id", "how": "cross"},
    ],
)
def test_invalid_action_fails_before_write(lake, action):
    with pytest.raises(ValueError):
        run_gold(
            lake,
            "never",
            [{"action": "add_col", "column": "x", "value": 1}, action],
            source="sales",
        )
    assert not lake.exists("gold.never")


def test_missing_tables_fail(lake):
    with pytest.raises(AnalysisException):
        run_silver(lake, "absent", {"action": "deduplicate"})
    with pytest.raises(AnalysisException):
        run_gold(
            lake,
            "never",
            {"action": "join", "table": "absent", "keys": "id"},
            source="sales",
        )
    with pytest.raises(ValueError, match="source table"):
        run_gold(lake, "never", {"action": "deduplicate"})


def test_sql_action_can_query_previous_action_output(lake):
    actions = [
        {"action": "flag_present", "column": "paid", "flag": "priced", "query": ""},
        {"action": "conform", "schema": "code int"},
        {
            "action": "QUERY",
            "query": "SELECT code + :more AS code, priced FROM {previous}",
            "args": {"more": 1},
        },
        {"action": "deduplicate"},
    ]
    assert_rows_equal(run_silver(lake, "copy", actions), [(43, True), (None, False)])


def test_join_supports_custom_suffix_and_masking(lake):
    actions = [
        {
            "action": "join",
            "table": "bronze.sales",
            "keys": "id, paid",
            "suffix": "_raw",
        },
        {"action": "mask", "columns": "code_raw"},
    ]
    gold_df = run_gold(lake, "masked", actions, source="sales", keep="code, code_raw")
    assert_rows_equal(
        gold_df.selectExpr("code", "length(code_raw) >= 40"),
        [("0042", True), ("42", True)],
    )


def test_gold_reports_all_missing_columns_case_sensitively(lake):
    with pytest.raises(ValueError, match="Missing columns: ID, absent"):
        run_gold(
            lake,
            "never",
            {"action": "query", "query": "FROM {silver}.sales"},
            keep="ID, paid, absent",
        )


def test_gold_supports_multiple_partition_columns(lake):
    action = {
        "action": "agregar",
        "group_by": "id, day",
        "measures": " paid : sum , paid:max",
    }
    gold_df = run_gold(lake, "totals", action, source="sales", partition_by="id,day")
    assert lake.describe("gold.totals")["partition_columns"] == ["id", "day"]
    assert_rows_equal(
        gold_df.select("id", "sum_paid", "max_paid"),
        [(1, Decimal("3.5"), Decimal(2)), (0, None, None)],
    )


def test_aggregates_numeric_strings_exactly_and_skips_non_numeric_values(spark):
    df = make_df(spark, [("0.1", 1), ("0.2", 2), ("junk", None)], "`a.b` string, n int")
    result_df = aggregate(
        df, [], [("a.b", "sum"), ("a.b", "avg"), ("a.b", "count"), ("n", "avg")]
    )
    assert result_df.columns == ["sum_a.b", "avg_a.b", "count_a.b", "avg_n"]
    assert_rows_equal(result_df, [(0.3, 0.15, 3, 1.5)])


@pytest.mark.parametrize(
    ("case_sensitive", "kept"), [("false", (1, 4)), ("true", (1, 3, 4))]
)
def test_drop_duplicate_columns_keeps_first_occurrence(spark, case_sensitive, kept):
    with scoped_settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert_rows_equal(
            drop_duplicate_columns(spark.sql("SELECT 1 AS a, 2 AS a, 3 AS A, 4 AS b")),
            [kept],
        )


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        ("bigint", {" 0042 ": 42, "-7": -7}, ["42.0", "+1", "1\n", "9" * 19, "٧"]),
        (
            "decimal(10,2)",
            {"12.5": Decimal("12.50")},
            ["12,50", "1.005", "1e3", "NaN", "123456789", ".5"],
        ),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2025-02-29", "2025-1-1"]),
        (
            "timestamp",
            {
                "2025-01-01 22:00:00.5-03": parse_utc("2025-01-02 01:00:00.5"),
                "2025-01-01 18:00:00+18:00": parse_utc("2025-01-01"),
            },
            [
                "2025-01-01 10:00:00",
                "2025-01-01 24:00:00+00",
                "2025-01-01 00:00:00+18:01",
                "0000-01-01 00:00:00+00",
            ],
        ),
    ],
)
def test_conform_types_casts_only_well_formed_strings(spark, type_name, good, bad):
    df = make_df(
        spark,
        [(text, text) for text in [*good, *bad, "", " ", None]],
        "text string, value string",
    )
    expected = [
        (text, value, "")
        for text, value in (good | dict.fromkeys(["", " ", None])).items()
    ]
    assert_rows_equal(
        conform_types(df, f"value {type_name}"),
        expected + [(text, None, "value") for text in bad],
    )


@pytest.mark.parametrize(
    ("value", "matches"),
    [
        *[
            ("2025-01-01 00:00:00", 1),
            ("2025-01-01T00:00:00Z", 1),
            ("2024-12-31 21:00:00-03", 1),
        ],
        *[(parse_utc("2025-01-01"), 1), ("2025", 0), ("2025-01-01 13:00:00", 0)],
    ],
)
def test_timestamp_filter_is_strict_and_uses_utc(spark, value, matches):
    assert (
        filter_equals(
            make_df(spark, [(parse_utc("2025-01-01"),)], "t timestamp"), "t", value
        ).count()
        == matches
    )


def test_rename_rejects_column_name_collision(lake):
    with pytest.raises(ValueError, match="name of another column"):
        apply_actions(
            lake,
            "bronze.sales",
            {"action": "rename", "column": "id", "new_name": "Code"},
        )


def test_sum_handles_large_numeric_strings_and_fails_on_overflow(spark, lake):
    def sum_strings(*values):
        lake.write(
            make_df(spark, [(value,) for value in values], "n string"), "bronze.numbers"
        )
        return apply_actions(
            lake,
            "bronze.numbers",
            {"action": "aggregate", "group_by": [], "measures": "n:sum"},
        )

    assert_rows_equal(
        sum_strings("2000000000000000000", "1024", "no number"), [(2e18 + 1024,)]
    )
    with pytest.raises(Exception, match="more than 28 digits"):
        sum_strings("1e30").collect()


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        (
            "SELECT id FROM {bronze}.sales INTERSECT SELECT id FROM {silver}.sales WHERE paid > 1",
            [1],
        ),
        (
            "SELECT id FROM {bronze}.sales EXCEPT SELECT id FROM {silver}.sales WHERE paid > 1",
            [0],
        ),
        (
            "SELECT id FROM {bronze}.sales s WHERE paid < (SELECT avg(paid) FROM {silver}.sales WHERE id = s.id)",
            [1],
        ),
    ],
)
def test_sql_actions_support_set_operations_and_correlated_subqueries(lake, query, ids):
    assert_rows_equal(
        apply_actions(lake, None, {"action": "query", "query": query}),
        [(sale_id,) for sale_id in ids],
    )
