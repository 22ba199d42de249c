"""Row helpers shared by the corpus operators: deduplication by id, bucketing by id, and global running totals."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from forecourt.functions.columns import named
from forecourt.operators.sizing import get_shuffle_partitions
from forecourt.storage import OwnedFolder, join_path, materialize

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def content_hash(df: DataFrame) -> Column:
    """Hash all of a row's columns, for use as a tiebreaker that is independent of row order."""
    unhashable = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    return xxhash64(
        *(
            to_json(named(name)) if name in unhashable else named(name)
            for name in df.columns
        )
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row with the greatest ``content_column`` is kept; nulls sort lowest. If ids
    are already unique the table is not shuffled, and the uniqueness check reads only the id column.
    """
    df = df.filter(named(id_column).isNotNull())
    if (
        df.select(named(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    sort_key = struct(named(content_column), content_hash(df))
    selected_row = max_by(struct(*map(named, df.columns)), sort_key).alias("winner")
    return df.groupBy(named(id_column).alias("id")).agg(selected_row).select("winner.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text``, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` to ``docs`` and drop rows whose ``doc_id`` is in ``excluded``."""
    return (
        deduplicate_by_id(docs)
        .join(excluded.select("doc_id"), "doc_id", "anti")
        .select(*map(named, docs.columns))
    )


def write_bucketed_by_id(docs: DataFrame, folder: OwnedFolder) -> DataFrame:
    """Write ``docs`` as Parquet bucketed by ``doc_id`` and read them back. Ids should be unique.

    Operators compute results from ids and hashes, then join them back to the texts. Once the results
    are too large to broadcast, each such join shuffles the whole corpus unless it is bucketed.
    The bucket count matches the shuffle partition count, so the output of such a join is not reshuffled.
    """
    spark = docs.sparkSession
    table = f"documents_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = docs.repartition(num_buckets, "doc_id").write.bucketBy(
        num_buckets, "doc_id"
    )
    # Spark only supports bucketed writes to tables. This table is external, so dropping it keeps the files.
    writer.saveAsTable(table, "parquet", path=join_path(folder.path, table))
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def add_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    amount: Column,
    output_column: str,
    within: Column | None = None,
) -> DataFrame:
    """Add ``output_column``, the sum of the integer ``amount`` over all preceding rows in the same ``within`` group.

    Rows are range-partitioned, sorted and materialized, so large groups are spread across tasks and
    row numbering is stable across task retries. Only the total of each partition's last group is
    carried over to later partitions: one row per shuffle partition, which is broadcast. The order of
    rows that tie on ``order_by`` is unspecified.
    """
    keyed = df.select(
        struct(*map(named, df.columns)).alias("row"),
        (lit(0) if within is None else within).alias("group"),
        struct(*order_by, spark_partition_id()).alias("key"),
        amount.cast("long").alias("amount"),
    )
    ordered = keyed.repartitionByRange("group", "key").sortWithinPartitions(
        "group", "key"
    )
    indexed = materialize(
        ordered.select(
            "row", "group", "amount", monotonically_increasing_id().alias("place")
        )
    )
    indexed = indexed.withColumn("part", shiftright("place", _ROW_OFFSET_BITS))

    totals = indexed.groupBy("part", "group").agg(F.sum("amount").alias("amount"))
    boundaries = totals.groupBy("part").agg(
        F.min(struct("group")).alias("first"),
        F.max(struct("group", "amount")).alias("last"),
    )
    # Offset each partition's first group by that group's total from earlier partitions.
    carry_out = boundaries.select(
        "part", "last.group", "last.amount", lit(True).alias("gives")
    )
    carry_in = boundaries.select(
        "part", "first.group", lit(0).alias("amount"), lit(False).alias("gives")
    )
    offsets = (
        carry_out.union(carry_in)
        .withColumn(
            "carry",
            F.sum("amount").over(Window.partitionBy("group").orderBy("part", "gives")),
        )
        .filter(~col("gives"))
        .select("part", col("group").alias("first_group"), "carry")
    )
    running_window = (
        Window.partitionBy("part", "group")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = when(col("group").eqNullSafe(col("first_group")), col("carry")).otherwise(
        0
    )
    total = F.sum("amount").over(running_window) - col("amount") + offset
    return _unpack_rows(
        indexed.join(broadcast(offsets), "part"), df.columns, output_column, total
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> tuple[DataFrame, int]:
    """Add ``output_column``, a consecutive 0-based global row number, and return the result with its row count.

    Like :func:`add_running_total` over ones, but with a single shuffle. Collects one count per shuffle partition.
    """
    keyed = df.select(
        struct(*map(named, df.columns)).alias("row"),
        struct(*order_by, spark_partition_id()).alias("key"),
    )
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key")
    indexed = materialize(
        ordered.select("row", monotonically_increasing_id().alias("place"))
    )
    indexed = indexed.withColumn("part", shiftright("place", _ROW_OFFSET_BITS))

    counts = indexed.groupBy("part").count().toArrow().sort_by("part")
    sizes = counts["count"].to_numpy()
    offsets = df.sparkSession.createDataFrame(
        pa.table({"part": counts["part"], "start": sizes.cumsum() - sizes})
    )
    row_number = col("start") + col("place") % (1 << _ROW_OFFSET_BITS)
    return _unpack_rows(
        indexed.join(broadcast(offsets), "part"), df.columns, output_column, row_number
    ), int(sizes.sum())


def _unpack_rows(
    packed: DataFrame, columns: Sequence[str], output_column: str, value: Column
) -> DataFrame:
    passthrough = [
        col("row")[column].alias(column)
        for column in columns
        if column.lower() != output_column.lower()
    ]
    return packed.select(*passthrough, value.alias(output_column))
