"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import recipe
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.language import filter_by_language_score, train_language_model
from forecourt.llm.mixing import Curriculum, plan_mix, build_training_stream
from forecourt.llm.rows import write_bucketed_by_id
from forecourt.llm.sharding import assign_shards, sort_by_shard
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.operators.sizing import bucket_count, estimate_size_bytes
from forecourt.storage import job_scratch, create_result_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and filter all documents by its confidence.

    Documents whose text is null or has no letters are dropped. If no document has a ``lang``, only those are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null ids are dropped and repeated ids are deduplicated."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` test item. Null and empty texts are kept."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, one row per sample, in curriculum order. Drop documents with no words."""
    plan = plan_mix(
        docs,
        Curriculum.in_turn(docs, recipe.WEIGHT_SCHEDULES),
        max_epochs=recipe.MAX_EPOCHS,
    )
    return build_training_stream(docs, plan, position_column=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row, including duplicates, and sort by them.

    Shuffling preserves the mix proportions but not the order, so skip this stage for curriculum training.
    """
    return sort_by_shard(assign_shards(docs, recipe.NUM_SHARDS))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    A stage's temporary files and intermediate input are deleted once its output is written. A large corpus
    stays bucketed by ``doc_id`` from deduplication through mixing, so the joins in those three stages
    share a single shuffle. Bucketing does not affect the results.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_folder = None
    bucketed_stages = (
        (near_dedup, decontaminate)
        if bucket_count(spark, estimate_size_bytes(docs))
        else ()
    )
    for name, stage in STAGES:
        folder = create_result_folder(spark, name)
        with job_scratch(spark):
            result_df = stage(spark, docs, sf_dir)
            docs = (
                write_bucketed_by_id(result_df, folder)
                if stage in bucketed_stages
                else folder.materialize(result_df)
            )
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
