"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.sizing import BUCKET_BYTES_SETTING
from forecourt.operators.skew import HOT_KEY_ROWS_SETTING
from forecourt.sources.dataset import SCHEMAS

# Force large-table plans on small inputs: disable broadcast joins and lower the hot-key and bucketing thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
    BUCKET_BYTES_SETTING: "500",
}


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(
    rows: Iterable[tuple | dict], schema: StructType | str
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing values with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing values with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` contains exactly the expected rows, in any order."""
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` matches the columns, types and rows of ``sql``, within floating-point tolerance."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    both_doubles = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_doubles else got == wanted


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files by relative path, byte for byte, and return the folder."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def data_files(location: str) -> set[str]:
    """Return the relative paths of the data files under a local folder or ``file:`` URI."""
    root = Path("/" + location.removeprefix("file:").lstrip("/"))
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def fail_on_read(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that reading any of its rows fails the task."""
    return df.repartition(1).where(
        assert_true(spark_partition_id() < 0, "made to fail").isNull()
    )
