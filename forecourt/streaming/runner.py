"""Run streaming queries that process all available data and then stop."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.lake import Lake
from forecourt.session import scoped_settings

BATCH_ID_COLUMN = "batch_id"

# Keep state on executor disks rather than on the heap, and upload only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in state would cost one more lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def create_available_now_writer(
    lake: Lake, stream: DataFrame, table: str
) -> DataStreamWriter:
    """Return a writer that resumes from the checkpoint for ``table`` and stops after processing available data."""
    return stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", lake.folder("checkpoints", table)
    )


def drain(
    lake: Lake,
    stream: DataFrame,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    *,
    large_state: bool = False
) -> None:
    """Call ``write_batch`` with the new or updated rows and the batch ID of each pending micro-batch.

    After a failure Spark retries the batch with the same ID, so ``write_batch`` must be
    idempotent. Set ``large_state`` for aggregations whose keys will not fit in memory.
    """
    writer = (
        create_available_now_writer(lake, stream, table)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    state_settings = _ROCKSDB_STATE_SETTINGS if large_state else {}
    # A query copies the session's settings on startup, so start queries one at a time.
    with _query_start_lock, scoped_settings(
        lake.spark, _get_state_partition_settings(lake.spark) | state_settings
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one partition per core, unless a count is already set or dynamic allocation is enabled.

    Spark cannot coalesce state partitions, and commits every one of them in every micro-batch.
    """
    setting = "spark.sql.shuffle.partitions"
    if (
        spark.conf.get(setting, None)
        or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    ):
        return {}
    return {setting: str(spark.sparkContext.defaultParallelism)}


def append_once(lake: Lake, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a micro-batch idempotently by writing it to its own partition, which a retry overwrites."""
    return lake.write_partition(rows, table, BATCH_ID_COLUMN, batch_id)
