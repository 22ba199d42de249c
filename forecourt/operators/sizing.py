"""Partitioning, bucketing and broadcast decisions based on size estimates. None of them triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_MB = 2**20
_MIN_BYTES_PER_TASK = _MB // 2
# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * _MB
_MIN_BYTES_PER_FILE = 32 * _MB
_MAX_BUCKETS = 100_000

# Target bucket size. Override it per session with the config key below.
BUCKET_BYTES = 256 * _MB
BUCKET_BYTES_SETTING = "spark.forecourt.bucketBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def bucket_count(spark: SparkSession, size_bytes: int) -> int | None:
    """Return the number of buckets for a table of ``size_bytes``.

    Return ``None`` if there would be fewer buckets than cores, or if the size is implausibly large.
    """
    num_buckets = size_bytes // int(
        spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
    )
    # Estimates far above Spark's bucket limit are unreliable: a join is estimated as the product of its input sizes.
    is_in_range = (
        spark.sparkContext.defaultParallelism <= num_buckets <= 8 * _MAX_BUCKETS
    )
    return min(num_buckets, _MAX_BUCKETS) if is_in_range else None


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that Spark would read in fewer tasks than there are cores, before expensive per-row work.

    A table large enough to use every core is returned unchanged, so this shuffles at most a few MB per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def coalesce_small_files(df: DataFrame, input_bytes: int) -> DataFrame:
    """Coalesce ``df`` to the partition count needed for ``input_bytes`` or the core count, whichever is larger.

    Otherwise thousands of tiny input files turn into hundreds of tiny output files. Does not shuffle.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            input_bytes // _MIN_BYTES_PER_FILE,
        )
    )
