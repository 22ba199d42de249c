"""Tests for CSV exports: round trips, batch overwrites and failure recovery for incremental exports."""

import csv
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forecourt.sources.csv_files import RAGGED, read_csv_folder
from forecourt.sources.export import (
    EXPORT_DIALECT,
    PROGRESS_TABLE,
    export_increment,
    export_snapshot,
    get_landing_path,
)
from tests.helpers import (
    assert_rows_equal,
    parse_utc,
    data_files,
    fail_on_read,
    make_df,
)

EXPORT_TIMESTAMP = parse_utc("2025-07-04 02:00")
EDGE_CASE_TEXT = st.none() | st.text(alphabet=",\"\\\n\r\t #'é🚗N\x01\x00", max_size=6)


def landed(lake, table, *columns):
    return read_csv_folder(
        lake.spark, get_landing_path(lake, table), columns, EXPORT_DIALECT
    ).drop(RAGGED)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40, max_size=80)
)
def test_export_round_trips_arbitrary_text(spark, lake, rows):
    export_snapshot(
        lake, make_df(spark, rows, "a string, b string"), "t", EXPORT_TIMESTAMP
    )
    assert_rows_equal(
        landed(lake, "t", "a", "b"), [(a or None, b or None) for a, b in rows]
    )


def test_writes_standard_csv_with_utc_timestamps(spark, lake):
    df = make_df(
        spark, [(' say "hi",\\\r\n', EXPORT_TIMESTAMP)], "text string, time timestamp"
    )
    batch = export_snapshot(
        lake, df, "t", datetime(2025, 7, 3, 23, tzinfo=timezone(timedelta(hours=-3)))
    )
    assert batch.path.endswith("/raw/t/20250704T020000")
    (file_name,) = data_files(batch.path)
    with Path(batch.path.removeprefix("file:"), file_name).open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["text", "time"],
            [' say "hi",\\\r\n', "2025-07-04 02:00:00.000000+00:00"],
        ]


def test_single_column_export_preserves_null_rows(spark, lake):
    export_snapshot(
        lake,
        make_df(spark, [(None,), ("",), ("x",)], "a string"),
        "t",
        EXPORT_TIMESTAMP,
    )
    assert_rows_equal(landed(lake, "t", "a"), [(None,), (None,), ("x",)])


def test_export_overwrites_only_batch_with_same_timestamp(spark, lake):
    for value, timestamp in [
        ("yesterday", EXPORT_TIMESTAMP - timedelta(days=1)),
        ("first try", EXPORT_TIMESTAMP),
        ("second try", EXPORT_TIMESTAMP),
    ]:
        export_snapshot(lake, make_df(spark, [(value,)], "a string"), "t", timestamp)
    assert_rows_equal(landed(lake, "t", "a"), [("yesterday",), ("second try",)])


def test_failed_read_exports_no_rows(spark, lake):
    df = make_df(spark, [("x",)], "a string")
    with pytest.raises(Exception, match="made to fail"):
        export_snapshot(lake, df.union(fail_on_read(df)), "t", EXPORT_TIMESTAMP)
    assert_rows_equal(landed(lake, "t", "a"), [])


def test_uncommitted_increment_is_reexported_without_duplicates(
    spark, lake, monkeypatch
):
    days = [parse_utc(f"2025-01-0{day}") for day in (1, 2, 3, 4)]
    df = make_df(
        spark,
        [("none", None), *((f"day {time.day}", time) for time in days)],
        "name string, time timestamp",
    )
    export_increment(lake, df, "t", "time", days[1])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake, "write", lambda *_, **__: 1 / 0)
        export_increment(lake, df, "t", "time", days[2])
    assert export_increment(lake, df, "t", "time", days[3]).run_number == 2
    export_increment(lake, df, "t", "time", days[0])
    export_increment(lake, df, "t", "time", days[3])

    assert_rows_equal(
        landed(lake, "t", "name"), [("none",), ("day 1",), ("day 2",), ("day 3",)]
    )
    assert export_increment(lake, df, "other", "time", days[0]).run_number == 1
    assert lake.read(PROGRESS_TABLE).count() == 5


def test_failed_export_preserves_existing_batch(spark, lake):
    df = make_df(spark, [("good",)], "a string")
    export_snapshot(lake, df, "t", EXPORT_TIMESTAMP)
    with pytest.raises(Exception, match="made to fail"):
        export_snapshot(lake, fail_on_read(df), "t", EXPORT_TIMESTAMP)
    assert_rows_equal(landed(lake, "t", "a"), [("good",)])
