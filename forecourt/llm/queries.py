"""Queries that take ``(spark, data_dir)`` and run a corpus operator over its full input table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    get,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from forecourt.llm import captures, recipe
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.language import identify_language, train_language_model
from forecourt.llm.lines import remove_repeated_lines
from forecourt.llm.mixing import Curriculum, plan_mix
from forecourt.llm.multi_index import find_nearest_neighbours
from forecourt.llm.recipe import read_table
from forecourt.llm.secret_scan import BASE_RULES, find_secrets
from forecourt.llm.sharding import assign_shards
from forecourt.llm.simhash import find_near_duplicate_components
from forecourt.llm.suffix_dedup import remove_repeated_passages
from forecourt.llm.warc import read_warc
from forecourt.storage import OwnedFolder


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        Curriculum.in_turn(docs, recipe.WEIGHT_SCHEDULES),
        max_epochs=recipe.MAX_EPOCHS,
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and summarize each page's capture."""
    with OwnedFolder.fresh(spark, "archives") as archives:
        captures.archive_pages(
            read_table(spark, data_dir, "pages"),
            archives.path,
            datetime(2025, 7, 4, tzinfo=UTC),
        )
        assembled = captures.assemble_captures(
            read_warc(spark, archives.path, payloads=False)
        )
    summaries = assembled.select(
        "capture_id",
        "target_uri",
        get("metadata", 0)["fields"][captures.PAGE_ID_FIELD]
        .cast("long")
        .alias("page_id"),
        get("requests", 0)["start_line"].alias("request_line"),
        col("response")
        .dropFields("record_id", "archive", "fields", "payload")
        .alias("response"),
    )
    return captures.resolve_revisits(summaries).select(
        "page_id",
        coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        col("response.warc_type").alias("record_type"),
        col("original.page_id").alias("refers_to"),
        "capture_id",
        "target_uri",
        "request_line",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_components(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size (text bytes plus an 8-byte id) and checksum.

    Shards are balanced by ``rows``. Changing the shard count reassigns all rows, so ``grown_shard`` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(manifest, recipe.NUM_SHARDS).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_lines=3,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of the base rule spans, and all spans.

    A span covers the rule's full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    span = struct(
        "match_start",
        "rule",
        concat_ws(":", "kind", "match_start", "end").alias("label"),
    )
    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())

    def filter_spans(rule_ids: range) -> Column:
        return F.filter(spans, lambda x: x["rule"].isin(*rule_ids))

    counts = {
        rule.kind: size(filter_spans(range(rule_id, rule_id + 1)))
        for rule_id, rule in enumerate(BASE_RULES)
    }
    return _left_join_to_doc_ids(docs, findings).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(array_join(filter_spans(range(len(BASE_RULES)))["label"], ","), 256).alias(
            "base_sha256"
        ),
        array_join(spans["label"], ",").alias("spans"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and highest-coverage item."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles"))
    )
    per_document = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return _left_join_to_doc_ids(docs, per_document).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull("best.coverage").alias("coverage"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.n_tiles").alias("n_tiles"),
    )


def _left_join_to_doc_ids(docs: DataFrame, findings: DataFrame) -> DataFrame:
    return (
        docs.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(findings, "doc_id", "left")
    )
