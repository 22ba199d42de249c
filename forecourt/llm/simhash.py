"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

Unlike random bit sampling, a covering family of masks has no false negatives: any two fingerprints
within the Hamming radius agree on all bits of at least one mask. The connected components are
therefore exact.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from forecourt.llm.rows import select_doc_texts, exclude_ids
from forecourt.operators.components import cluster_by_shared_tokens
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.operators.skew import join_many_to_one
from forecourt.storage import OwnedFolder, materialize

_BITS = 64
_ALL_BITS = (1 << _BITS) - 1
_MAX_DISTANCE = 7


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each full text, as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is 1 if it is set
    in the XXH64 hash (seed 42) of more than half of the space-joined shingles, counting duplicates.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts get 0.
    """
    lowered = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowered, lit(r"[^\x20\x09-\x0D]+"), 0).alias("words")
    starts = sequence(lit(1), greatest(size("words") - (shingle_words - 1), lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice("words", start, shingle_words))),
    )
    shingles = (
        ensure_min_parallelism(select_doc_texts(docs))
        .select("doc_id", words)
        .select("doc_id", explode_outer(when(size("words") > 0, hashes)).alias("hash"))
    )

    # Each sum packs two bit counters into its low and high halves. Counting happens map-side, before the shuffle.
    half = _BITS // 2
    bit_pairs = (
        shiftrightunsigned("hash", bit).bitwiseAND(lit(1 << half | 1))
        for bit in range(half)
    )
    bit_counts = shingles.groupBy("doc_id").agg(
        F.count("hash").alias("voters"), array(*map(F.sum, bit_pairs)).alias("votes")
    )

    def append_majority_bits(acc: Column, packed_counts: Column) -> Column:
        low = packed_counts.bitwiseAND(lit((1 << half) - 1))
        high = shiftrightunsigned(packed_counts, half)
        low_bit, high_bit = (
            (2 * count > col("voters")).cast("long") for count in (low, high)
        )
        return shiftleft(acc, 1).bitwiseOR(low_bit).bitwiseOR(shiftleft(high_bit, half))

    zero = lit(0).cast("long")
    fingerprint = coalesce(
        aggregate(reverse("votes"), zero, append_majority_bits), zero
    )
    return bit_counts.select("doc_id", fingerprint.alias("fingerprint"))


def build_covering_masks(max_distance: int, allowed_bits: int = _ALL_BITS) -> list[int]:
    """Build masks over ``allowed_bits`` such that any ``max_distance`` bits are disjoint from at least one mask.

    Each bit gets a non-zero label of ``max_distance + 1`` binary digits, and each non-zero vector of
    that length selects the bits whose label has an odd dot product with it. ``max_distance`` labels
    cannot span the whole space, so some vector is orthogonal to all of them. Each mask contains about
    half of the bits.
    """
    vectors = range(1, 2 << max_distance)
    bits = [bit for bit in range(_BITS) if allowed_bits >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(bits)}
    return [
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    bucket_limit: int,
    scratch: OwnedFolder,
) -> DataFrame:
    """Return edges (``hub``, ``fingerprint``) that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within Hamming distance ``max_distance``.

    A bucket with more than ``bucket_limit`` fingerprints is rehashed with a covering family over the
    bits outside its mask. This loses no pairs and leaves only about 16 bits unmasked, which bounds
    the number of distinct fingerprints per bucket regardless of corpus size.
    """
    masks = build_covering_masks(max_distance)
    refined_masks = [
        [
            mask | extra
            for extra in build_covering_masks(max_distance, _ALL_BITS & ~mask)
        ]
        for mask in masks
    ]

    hashed = distinct_fingerprints.select(
        "fingerprint", posexplode(_to_long_array(masks)).alias("table", "mask")
    )
    hashed = hashed.select(
        "fingerprint", "table", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    colliding_keys = scratch.materialize(
        hashed.groupBy("table", "key").count().filter("count > 1")
    )
    candidates = scratch.materialize(
        join_many_to_one(hashed, colliding_keys, ["table", "key"], "inner")
    )

    base_mask = array(get(_to_long_array(masks), "table"))
    final_masks = when(
        col("count") > bucket_limit, get(_to_long_array(refined_masks), "table")
    ).otherwise(base_mask)
    buckets = (
        candidates.select("fingerprint", explode(final_masks).alias("mask"))
        .groupBy("mask", col("fingerprint").bitwiseAND(col("mask")))
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )

    def cluster_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = [
                component
                for bucket in batch["members"]
                for component in _find_bucket_components(
                    bucket.values.to_numpy(), max_distance
                )
            ]
            yield pa.record_batch(
                [pa.array(components, pa.list_(pa.int64()))], ["star"]
            )

    bucket_components = buckets.mapInArrow(cluster_buckets, "star array<long>")
    return bucket_components.select(
        array_min("star").alias("hub"), explode("star").alias("fingerprint")
    ).distinct()


def _to_long_array(masks: list) -> Column:
    """Convert a flat or nested list of unsigned masks to a constant array column of signed longs."""
    signed = np.array(masks, np.uint64).view(np.int64)
    return from_json(
        lit(str(signed.tolist())), "array<" * signed.ndim + "long" + ">" * signed.ndim
    )


def _find_bucket_components(
    bucket: np.ndarray, max_distance: int
) -> Iterator[list[int]]:
    """Yield a bucket's connected components of two or more fingerprints, using breadth-first search."""
    while len(bucket) > 1:
        component, bucket = [int(bucket[0])], bucket[1:]
        for fingerprint in component:
            is_neighbour = (
                np.bitwise_count((bucket ^ fingerprint).view(np.uint64)) <= max_distance
            )
            component += bucket[is_neighbour].tolist()
            if not len(bucket := bucket[~is_neighbour]):
                break
        if len(component) > 1:
            yield component


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 4_096,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits. Each connected component is identified by its smallest ``doc_id``.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as
    one document. Null and blank texts all have fingerprint 0 and therefore share a component.

    ``bucket_limit`` only affects performance. IDs are handled as in
    :func:`~forecourt.llm.rows.deduplicate_by_id`. Empty input produces empty output.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"The number of hash tables doubles with each bit of distance; use 0 to {_MAX_DISTANCE}"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with OwnedFolder.fresh(docs.sparkSession, "simhash") as scratch:
        fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        distinct_fingerprints = scratch.materialize(fingerprint_counts)
        edges = scratch.materialize(
            link_fingerprints(
                distinct_fingerprints, max_distance, bucket_limit, scratch
            )
        )
        clusters = cluster_by_shared_tokens(
            edges.toDF("token", "node")
        ).withColumnRenamed("node", "fingerprint")
        duplicates = distinct_fingerprints.join(clusters, "fingerprint", "left").filter(
            "copies > 1 OR cluster_size > 1"
        )
        clustered = scratch.materialize(duplicates).withColumn(
            "cluster_id", coalesce("cluster_id", "fingerprint")
        )
        component_ids = clustered.groupBy("cluster_id").agg(
            F.min("first_id").alias("component_id")
        )
        components = materialize(
            join_many_to_one(clustered, component_ids, ["cluster_id"]).select(
                "fingerprint", "component_id"
            )
        )
    return join_many_to_one(fingerprints, components, ["fingerprint"]).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate component.

    Retained rows are unchanged. See :func:`find_near_duplicate_components`.
    """
    components = find_near_duplicate_components(docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return exclude_ids(docs, duplicate_ids)
