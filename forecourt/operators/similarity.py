"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Only strings that share a blocking key are compared, and any two within ``k`` edits are guaranteed to share one:

* Character signatures. The alphabet is partitioned into ``2k + n`` classes. An edit affects at most
  two, so similar strings are identical when restricted to some ``n`` classes. The number of signatures
  is independent of string length, and a common prefix or suffix does not cause collisions.
* Deletion variants. Similar strings share a variant with at most ``k`` characters deleted, and only
  similar strings do. Each string has many variants, so they are used only as a fallback.

Strings with a hot blocking key fall through to the next, more selective key type.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    xxhash64,
)

from forecourt.operators.reshape import union_by_name
from forecourt.operators.skew import skew_safe_join, join_many_to_one
from forecourt.storage import OwnedFolder, materialize

# Maximum number of strings per signature to compare pairwise.
HOT_KEY_THRESHOLD = 256

# Letters by descending frequency in Portuguese, then digits, so round-robin assignment gives balanced classes.
_ALPHABET = "aeosridmntculpvgqbfhzjxkwy0123456789"
_CLASSES_PER_SIGNATURE = (2, 4)


def find_near_duplicate_pairs(
    records: DataFrame, max_edits: int, *, crowded: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return all same-block pairs ``id_a < id_b`` whose texts are within ``max_edits``, with their ``edit_distance``.

    ``records`` must have the non-null columns ``id`` (unique), ``block`` and ``text``, and is scanned twice.
    ``crowded`` is the hot key threshold: the maximum number of strings per signature to compare pairwise.
    """
    with OwnedFolder.fresh(records.sparkSession, "similarity") as scratch:
        multi_record_blocks = (
            records.groupBy("block").count().filter("count > 1").select("block")
        )
        candidates = scratch.materialize(
            join_many_to_one(records, multi_record_blocks, ["block"], "semi")
        )
        text_counts = candidates.groupBy("block", "text").count()
        keyed_df = scratch.materialize(
            _build_blocking_keys(text_counts.drop("count"), max_edits, crowded, scratch)
        )
        exact_pairs = text_counts.filter("count > 1").selectExpr(
            "block", "text", "text AS other", "0 AS edit_distance"
        )
        text_pairs = scratch.materialize(
            _verify_candidate_pairs(keyed_df, max_edits).unionByName(exact_pairs)
        )
        return materialize(
            _expand_to_id_pairs(text_pairs, candidates.select("block", "text", "id"))
        )


def _expand_to_id_pairs(text_pairs: DataFrame, records: DataFrame) -> DataFrame:
    with_first_id = skew_safe_join(
        records.toDF("block", "text", "first"), text_pairs, ["block", "text"]
    )
    with_both_ids = skew_safe_join(
        with_first_id, records.toDF("block", "other", "second"), ["block", "other"]
    )
    return with_both_ids.filter("text != other OR first < second").select(
        least("first", "second").alias("id_a"),
        greatest("first", "second").alias("id_b"),
        "edit_distance",
    )


def _build_blocking_keys(
    texts: DataFrame, max_edits: int, hot_key_threshold: int, scratch: OwnedFolder
) -> DataFrame:
    """Return ``key``, ``block`` and ``text`` rows such that same-block texts within ``max_edits`` share a key."""
    keyed_dfs = []
    for classes_per_signature in _CLASSES_PER_SIGNATURE:
        shared_key_df = _drop_singleton_keys(
            _generate_signatures(texts, max_edits, classes_per_signature), scratch
        )
        keyed_dfs.append(shared_key_df.filter(col("count") <= hot_key_threshold))
        hot_key_df = shared_key_df.filter(col("count") > hot_key_threshold)
        if hot_key_df.isEmpty():
            break
        texts = hot_key_df.select("block", "text").distinct()
    else:
        keyed_dfs.append(
            _drop_singleton_keys(_generate_deletion_variants(texts, max_edits), scratch)
        )
    return union_by_name(keyed_dfs).drop("count")


def _drop_singleton_keys(df: DataFrame, scratch: OwnedFolder) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's ``count``. Nearly all keys occur only once."""
    df = scratch.materialize(df)
    return join_many_to_one(
        df,
        scratch.materialize(df.groupBy("key").count().filter("count > 1")),
        ["key"],
        "inner",
    )


def _repartition_for_explode(texts: DataFrame) -> DataFrame:
    """Repartition explicitly so that Spark does not coalesce small partitions that are about to be exploded."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(num_partitions, xxhash64("block", "text"))


def _generate_signatures(
    texts: DataFrame, max_edits: int, classes_per_signature: int
) -> DataFrame:
    class_count = 2 * max_edits + classes_per_signature
    char_classes = [_ALPHABET[start::class_count] for start in range(class_count)]
    strip_patterns = [
        f"[^{''.join(subset)}]+"
        for subset in combinations(char_classes, classes_per_signature)
    ]
    keys = [
        xxhash64(lit(pattern), "block", regexp_replace("text", pattern, ""))
        for pattern in strip_patterns
    ]
    return _repartition_for_explode(texts).select(
        explode(array(*keys)).alias("key"), "block", "text"
    )


def _generate_deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    variants = _repartition_for_explode(texts).withColumns(
        {"variant": col("text"), "cut": lit(1)}
    )
    for _ in range(max_edits):
        # Deletions proceed left to right; a position just past the end of the string is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence("cut", length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant",
            expr("concat(left(variant, cut - 1), substring(variant, cut + 1))"),
        )
    return variants.select(
        xxhash64("block", "variant").alias("key"), "block", "text"
    ).distinct()


def _verify_candidate_pairs(keyed_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct pairs of non-identical texts that share a blocking key and are within ``max_edits``."""
    return (
        keyed_df.join(keyed_df.withColumnRenamed("text", "other"), ["key", "block"])
        .filter("text < other")
        .select(
            "block",
            "text",
            "other",
            levenshtein("text", "other", max_edits).alias("edit_distance"),
        )
        .filter("edit_distance >= 0")
        .distinct()
    )
