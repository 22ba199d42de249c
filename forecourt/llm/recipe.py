"""Corpus table reader and settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.dataset import table_path

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
NUM_SHARDS = 24
MAX_EPOCHS = 3
# Weights at the start and end of training, assigned to sources round-robin. They average 5, 2 and 1:
# the highest-weighted sources dominate early, and the others gain share as training progresses.
WEIGHT_SCHEDULES = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``embeddings`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))
