"""Tests for table writes: save modes, locations, schema evolution, partition overwrites and recovery."""

import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt import Lake, storage
from forecourt.operators.sizing import is_broadcastable
from forecourt.session import run_concurrently, scoped_settings
from tests.helpers import (
    assert_rows_equal,
    parse_utc,
    data_files,
    fail_on_read,
    make_df,
    write_files,
)

MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)


@pytest.fixture
def two_days(spark):
    return make_df(spark, [(1, MONDAY), (2, TUESDAY)], "id int, day date")


@pytest.mark.parametrize("external", [False, True])
def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, lake, two_days, external
):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        lake.write(two_days, "silver.t", partition_by=["day"], external=external)
        written_df = lake.write(
            two_days.filter("id = 2"),
            "silver.t",
            partition_by=["day"],
            external=external,
        )
    table_info = lake.describe("silver.t")
    assert_rows_equal(written_df, [(2, TUESDAY)])
    assert table_info["type"] == ("EXTERNAL" if external else "MANAGED")
    assert {Path(name).parent.name for name in data_files(table_info["location"])} == {
        "day=2025-07-08"
    }
    assert bool(data_files(lake.folder("silver", "t"))) == external


def test_external_table_requires_storage_root(spark, two_days):
    lake_without_root = Lake(spark, prefix="rootless_")
    with pytest.raises(ValueError, match="storage root"):
        lake_without_root.write(two_days, "silver.t", external=True)
    assert lake_without_root.write(two_days, "silver.t").count() == 2


@pytest.mark.parametrize(
    "table", ["t", "platinum.t", "gold.../t", "gold._hidden", "gold."]
)
def test_rejects_invalid_table_names(lake, two_days, table):
    with pytest.raises(ValueError):
        lake.write(two_days, table)


def test_unknown_mode_and_missing_table_fail(lake, two_days):
    with pytest.raises(ValueError, match="save mode"):
        lake.write(two_days, "silver.t", mode="upsert")
    with pytest.raises(AnalysisException):
        lake.read("silver.t")


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, lake):
    lake.write(
        make_df(spark, [(1, "a", MONDAY)], "id long, v string, day date"),
        "bronze.t",
        partition_by=["day"],
    )
    files_before = data_files(lake.describe("bronze.t")["location"])
    batch_df = make_df(spark, [("new", 2, TUESDAY)], "`w x` string, ID int, day date")
    written_df = lake.write(batch_df, "bronze.t", mode="append", partition_by=["day"])
    assert written_df.columns == ["id", "v", "w x", "day"]
    assert_rows_equal(written_df, [(1, "a", None, MONDAY), (2, None, "new", TUESDAY)])
    assert files_before < data_files(lake.describe("bronze.t")["location"])


def test_overwrite_keeps_old_columns_in_gold_but_not_in_silver(spark, lake):
    first_df = make_df(spark, [("1", 2)], "id string, old int")
    second_df = make_df(spark, [(3, 4)], "id long, new int")
    for table in ("gold.t", "silver.t"):
        lake.write(first_df, table)
        lake.write(second_df, table)
    assert lake.read("gold.t").dtypes == [
        ("id", "bigint"),
        ("old", "int"),
        ("new", "int"),
    ]
    assert lake.read("silver.t").columns == ["id", "new"]


def test_append_rejects_new_nested_field(spark, lake):
    lake.write(make_df(spark, [({"a": 1},)], "s struct<a: int>"), "bronze.t")
    with pytest.raises(ValueError, match=r"s\.b"):
        lake.write(
            make_df(spark, [({"a": 1, "b": 2},)], "s struct<a: int, b: int>"),
            "bronze.t",
            mode="append",
        )


def test_write_partition_preserves_files_in_other_partitions(spark, lake, two_days):
    lake.write(two_days, "bronze.t", partition_by=["day"], external=True)
    monday_files = data_files(lake.folder("bronze", "t", "day=2025-07-07"))
    for _ in range(2):
        written_df = lake.write_partition(
            make_df(spark, [(3,), (3,)], "id int"), "bronze.t", "day", TUESDAY
        )
    assert_rows_equal(written_df, [(1, MONDAY), (3, TUESDAY), (3, TUESDAY)])
    assert_rows_equal(
        lake.write_partition(make_df(spark, [], "id int"), "bronze.t", "day", TUESDAY),
        [(1, MONDAY)],
    )
    assert data_files(lake.folder("bronze", "t", "day=2025-07-07")) == monday_files


def test_overwrite_partitions_can_read_from_target_table(lake, two_days):
    written_df = lake.write(two_days, "silver.t", partition_by=["day"])
    updated_df = written_df.filter("id = 2").withColumn("id", lit(20))
    assert_rows_equal(
        lake.overwrite_partitions(updated_df, "silver.t"), [(1, MONDAY), (20, TUESDAY)]
    )


def test_partitioned_table_size_statistics_stay_current_after_writes(
    spark, lake, two_days
):
    large_df = spark.range(20_000).select(
        F.hash("id").alias("id"), lit(TUESDAY).alias("day")
    )
    write_fns = [
        lambda: lake.write(large_df, "silver.t", mode="append", partition_by=["day"]),
        lambda: lake.write_partition(large_df, "silver.t", "day", TUESDAY),
        lambda: lake.overwrite_partitions(large_df, "silver.t"),
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for write_fn in write_fns:
            assert is_broadcastable(
                lake.write(two_days, "silver.t", partition_by=["day"])
            )
            assert not is_broadcastable(write_fn())


def test_failed_replace_preserves_previous_state(spark, lake):
    lake.replace(make_df(spark, [(1,)], "n int"), "silver.t")
    for expected in (2, 3, 4):
        with pytest.raises(Exception, match="made to fail"):
            lake.replace(fail_on_read(lake.read("silver.t")), "silver.t")
        assert_rows_equal(
            lake.replace(lake.read("silver.t").selectExpr("n + 1 AS n"), "silver.t"),
            [(expected,)],
        )


def test_recovery_registers_all_table_types_in_new_catalog(spark, lake, two_days):
    lake.write(two_days, "bronze.outside", partition_by=["day"], external=True)
    lake.write(two_days, "gold.inside")
    lake.replace(two_days, "silver.state")
    lake.replace(two_days.filter("id = 2"), "silver.state")

    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{uuid.uuid4().hex}_")
    with pytest.raises(FileExistsError):
        restarted_lake.write(
            two_days,
            "bronze.outside",
            mode="append",
            partition_by=["day"],
            external=True,
        )
    with pytest.raises(FileExistsError):
        restarted_lake.replace(two_days, "silver.state")

    assert restarted_lake.recover() == ["bronze.outside", "gold.inside", "silver.state"]
    assert_rows_equal(restarted_lake.read("silver.state"), [(2, TUESDAY)])
    assert (
        restarted_lake.write(
            two_days,
            "bronze.outside",
            mode="append",
            partition_by=["day"],
            external=True,
        ).count()
        == 4
    )
    assert_rows_equal(
        restarted_lake.write(two_days.filter("id = 1"), "gold.inside"), [(1, MONDAY)]
    )


def test_recovery_handles_empty_tables_and_date_like_batch_names(spark, lake, two_days):
    lake.write_partition(two_days.limit(0), "quarantine.empty", "batch", "2025-07-05")
    lake.write_partition(two_days, "quarantine.filled", "batch", "2025-07-05")
    lake.write(two_days, "silver.emptied", partition_by=["day"], external=True)
    lake.write(two_days.limit(0), "silver.emptied", partition_by=["day"])
    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{uuid.uuid4().hex}_")
    assert restarted_lake.recover() == ["quarantine.filled"]
    assert (
        restarted_lake.write_partition(
            two_days, "quarantine.empty", "batch", "2025-07-06"
        ).count()
        == 2
    )
    assert (
        restarted_lake.write_partition(
            two_days, "quarantine.filled", "batch", "2025-07-06"
        ).count()
        == 4
    )


def test_append_does_not_delete_untracked_files(lake, two_days):
    folder = write_files(
        Path(lake.folder("silver", "t").removeprefix("file:")), {"part-theirs": "x"}
    )
    with pytest.raises(FileExistsError):
        lake.write(two_days, "silver.t", mode="append", external=True)
    assert data_files(folder) == {"part-theirs"}


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_orphan_files_from_aborted_write_do_not_block_retry(lake, two_days, mode):
    folder = Path(lake.folder("managed", "gold", "t").removeprefix("file:"))
    write_files(folder, {"_temporary/0/part-0": "", "part-1": ""})
    assert lake.write(two_days, "gold.t", mode=mode).count() == 2


@pytest.mark.parametrize("external", [False, True])
def test_overwrite_can_read_from_target_table(lake, two_days, external):
    written_df = lake.write(
        two_days, "silver.t", partition_by=["day"], external=external
    )
    assert_rows_equal(
        lake.write(
            written_df.filter("id = 1"),
            "silver.t",
            partition_by=["day"],
            external=external,
        ),
        [(1, MONDAY)],
    )


def test_attached_files_are_read_only(lake, two_days, tmp_path):
    path = str(tmp_path / "given")
    two_days.write.parquet(path)
    lake.attach("silver.t", path, two_days.schema, ["id + 1 AS id"])
    assert_rows_equal(lake.read("silver.t"), [(2,), (3,)])
    with pytest.raises(AnalysisException):
        lake.write(two_days.select("id"), "silver.t", mode="append")
    assert data_files(path)


def test_sql_uses_utc_and_restores_session_time_zone(spark, lake):
    lake.write(
        make_df(spark, [(parse_utc("2024-12-31 23:00"),)], "t timestamp"), "silver.t"
    )
    result_df = lake.sql(
        "SELECT year(t) + :offset, '{other}' FROM {silver}.t", {"offset": 1}
    )
    assert_rows_equal(result_df, [(2025, "{other}")])
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"


def test_supports_explicit_catalog_orc_format_and_special_characters_in_root(
    spark, two_days, tmp_path
):
    lake = Lake(
        spark,
        str(tmp_path / "it's a root"),
        prefix="orc_",
        catalog="spark_catalog",
        table_format="orc",
    )
    for _ in range(3):
        assert lake.write(two_days, "gold.t").count() == 2
        assert (
            lake.replace(
                lake.read("silver.t") if lake.exists("silver.t") else two_days,
                "silver.t",
            ).count()
            == 2
        )
    lake.write(two_days, "bronze.t", partition_by=["day"])
    assert (
        lake.overwrite_partitions(two_days.withColumn("id", lit(9)), "bronze.t")
        .filter("id = 9")
        .count()
        == 2
    )
    assert {Path(name).suffix for name in data_files(lake.root)} == {".orc"}


def test_scratch_space_uses_shared_checkpoint_dir(spark, two_days, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with storage.OwnedFolder.fresh(spark, "job") as scratch:
                assert scratch.materialize(two_days).count() == 2
                assert data_files(str(tmp_path))
    assert tmp_path.exists() and not data_files(str(tmp_path))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)


def test_evolved_schema_is_preserved_after_recovery_and_overwrite(spark, lake):
    for day, column in [(MONDAY, "early"), (TUESDAY, "late")]:
        lake.write_partition(
            make_df(spark, [(1, column)], f"id int, {column} string"),
            "bronze.t",
            "day",
            day,
        )
    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{uuid.uuid4().hex}_")
    restarted_lake.recover()
    rewritten_df = restarted_lake.overwrite_partitions(
        restarted_lake.read("bronze.t"), "bronze.t"
    )
    assert_rows_equal(
        rewritten_df, [(1, "early", None, MONDAY), (1, None, "late", TUESDAY)]
    )


def test_job_scratch_cleans_up_data_materialized_by_other_threads(spark, two_days):
    with storage.job_scratch(spark) as scratch:
        (materialized_df,) = run_concurrently(
            spark, [lambda: storage.materialize(two_days)]
        )
        assert materialized_df.count() == 2 and data_files(scratch.path)
    assert not storage.exists(spark, scratch.path)
