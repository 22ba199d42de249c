"""Exact deduplication of long substrings using a distributed sparse suffix array.

1. Sample the suffixes to choose splitters that range-partition them by their leading bytes. Document ID
   and position break ties, so a heavily duplicated passage is spread over many buckets.
2. Sort each bucket with multikey quicksort and search it for duplicates (see :mod:`forecourt.llm.suffixes`).
   Buckets are processed in several passes, so only a fraction of the suffixes is on disk at a time.
3. Mirror the suffixes whose run reaches a splitter and repeat both steps. Only the few windows that
   reach a splitter in both directions are compared individually across buckets.
4. Merge each document's duplicate windows into spans and remove them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from forecourt.llm.arrays import Chunk, iter_chunks, find_equal_runs
from forecourt.llm.rows import add_row_numbers, select_doc_texts
from forecourt.llm.suffixes import Anchors, SuffixFormat
from forecourt.operators.sizing import get_shuffle_partitions, ensure_min_parallelism
from forecourt.session import scoped_settings
from forecourt.storage import OwnedFolder, job_scratch, materialize

_MAX_WINDOW_BYTES = 4_096
# Bytes of suffix records that a task buffers before flushing them to their buckets.
_BUFFER_BYTES = 16 << 20
# High enough to keep buckets balanced when a small corpus is split further to give every task a bucket.
_SAMPLES_PER_BUCKET = 512
# Each pass collects and broadcasts its splitters. A pass that would exceed this limit (above 5 TB with
# default settings) uses larger buckets instead.
_MAX_SPLITTER_BYTES = 128 << 20
# Delete a pass's shuffle files once its results are materialized, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_suffixes: int = 1 << 17,
    passes: int = 2,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Texts are treated as UTF-8 bytes, and null as empty. "Earlier" means a smaller ``doc_id``, or a
    smaller start offset in the same document. Matches are evaluated against the original input, never
    cross document boundaries, and may overlap their earlier occurrence. Bytes are compared, not hashes.

    ``bucket_suffixes`` and ``passes`` only affect performance. Each pass scans all texts but shuffles
    only its own range of suffixes, so more passes use less disk space at the cost of more reads.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed_spans``
    (zero-based, end exclusive), the ``kept`` bytes, and their decoded ``text``, where U+FFFD replaces
    partially removed characters. Texts shorter than ``min_bytes`` are always retained. IDs are handled
    as in :func:`~forecourt.llm.rows.deduplicate_by_id`. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    if passes < 1:
        raise ValueError("There must be at least one pass")
    content = coalesce("text", lit("")).cast("binary").alias("content")
    texts = ensure_min_parallelism(select_doc_texts(docs)).select("doc_id", content)
    with OwnedFolder.fresh(docs.sparkSession, "suffixes") as scratch:
        forward_results = _search_all_buckets(
            texts, SuffixFormat(min_bytes), bucket_suffixes, passes, scratch
        )
        unresolved = forward_results.filter(isnotnull("content")).select(
            "doc_id", "content"
        )
        mirrored_results = _search_all_buckets(
            unresolved,
            SuffixFormat(min_bytes, mirrored=True),
            bucket_suffixes,
            1,
            scratch,
        )
        removals = materialize(
            _merge_spans(
                _select_confirmed_spans(forward_results).union(
                    _resolve_boundary_duplicates(mirrored_results)
                )
            )
        )

    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    size = length("content").cast("long")
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], size)
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring("content", start + 1, end - start).cast("string"),
    )
    deduplicated = texts.join(removals, "doc_id", "left").select(
        "doc_id",
        size.alias("n_bytes"),
        spans.alias("removed_spans"),
        array_join(segments, "").alias("kept"),
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        "removed_spans",
        col("kept").cast("binary"),
        make_valid_utf8("kept").alias("text"),
    )


def _search_all_buckets(
    source: DataFrame,
    layout: SuffixFormat,
    bucket_suffixes: int,
    passes: int,
    scratch: OwnedFolder,
) -> DataFrame:
    """Search all buckets for duplicates and return the materialized results.

    The ``content`` column of ``source`` contains texts, or suffix records if the layout is mirrored.
    """
    splitters = _compute_splitters(source, layout, bucket_suffixes, passes, scratch)
    results = []
    for bounds in _iter_pass_bounds(splitters, layout, passes):
        with scoped_settings(source.sparkSession, _SHUFFLE_CLEANUP_CONF):
            results.append(scratch.materialize(_search_buckets(source, layout, bounds)))
    return reduce(DataFrame.union, results)


def _records(
    batches: Iterable[pa.RecordBatch],
    layout: SuffixFormat,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield byte matrices of the suffix records selected by ``predicate``.

    The predicate receives the first byte of each suffix, before the records are built.
    """
    width = layout.dtype.itemsize
    for batch in batches:
        contents = (content.as_py() for content in batch["content"])
        doc_ids = batch["doc_id"].to_numpy()
        if layout.mirrored:
            rows = np.frombuffer(b"".join(contents), np.uint8).reshape(-1, width)
            yield rows[predicate(rows[:, layout.before])]
            continue
        # A chunk must fit the buffer even in the worst case: in a run of one repeated byte, every position is an anchor.
        for chunk in iter_chunks(contents, layout.window, _BUFFER_BYTES // width):
            anchors = layout.anchors(chunk)
            selected = predicate(np.frombuffer(chunk.content, np.uint8)[anchors.places])
            yield layout.records(
                chunk, Anchors(*(values[selected] for values in anchors)), doc_ids
            )


def _compute_splitters(
    source: DataFrame,
    layout: SuffixFormat,
    bucket_suffixes: int,
    passes: int,
    scratch: OwnedFolder,
) -> DataFrame:
    """Sample the suffixes to compute the lower-bound ``key`` of each ``bucket``, starting at bucket 1.

    Buckets contain about ``bucket_suffixes`` suffixes, or fewer if needed to give every task a bucket.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_BUCKET / bucket_suffixes)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rng = [], np.random.default_rng(
                batch["doc_id"].to_numpy()[:1].view(np.uint64)
            )
            for rows in _records(
                [batch],
                layout,
                lambda first_bytes, rng=rng: rng.random(len(first_bytes))
                < sample_fraction,
            ):
                keys += layout.fields(rows)["key"].tolist()
            yield pa.record_batch([pa.array(keys, pa.binary())], ["key"])

    with job_scratch(source.sparkSession):
        ranked, sample_count = add_row_numbers(
            materialize(source.mapInArrow(sample_keys, "key binary")),
            [col("key")],
            "rank",
        )
        step = min(
            round(sample_fraction * bucket_suffixes),
            sample_count // passes // get_shuffle_partitions(source.sparkSession),
        )
        step = max(
            step,
            1
            + sample_count
            // passes
            * layout.dtype["key"].itemsize
            // _MAX_SPLITTER_BYTES,
        )
        splitters = ranked.filter((col("rank") + 1) % step == 0)
        return scratch.materialize(
            splitters.select(
                ((col("rank") + 1) / step).cast("long").alias("bucket"), "key"
            )
        )


def _iter_pass_bounds(
    splitters: DataFrame, layout: SuffixFormat, passes: int
) -> Iterator[np.ndarray]:
    """Yield each pass's sorted boundary keys: every bucket's lower bound, then the last bucket's upper bound."""
    num_buckets = splitters.count() + 1
    key_type = layout.dtype["key"]
    outer_bounds = {0: b"", num_buckets: b"\xff" * key_type.itemsize}
    for start, end in pairwise(
        sorted({num_buckets * pass_index // passes for pass_index in range(passes + 1)})
    ):
        inner_keys = (
            splitters.filter(col("bucket").between(start, end))
            .toArrow()["key"]
            .to_pylist()
        )
        outer_keys = [
            key for bucket, key in outer_bounds.items() if bucket in (start, end)
        ]
        yield np.sort(np.array(inner_keys + outer_keys, key_type))


def _iter_records_in_range(
    batches: Iterable[pa.RecordBatch], layout: SuffixFormat, key_range: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the records with ``key_range[0] <= key < key_range[1]``."""
    # Prefilter on the first byte to avoid building most out-of-range records.
    min_byte, max_byte = key_range.astype("S1").view(np.uint8)
    for rows in _records(
        batches,
        layout,
        lambda first_bytes: (min_byte <= first_bytes) & (first_bytes <= max_byte),
    ):
        yield rows[
            np.searchsorted(key_range, layout.fields(rows)["key"], side="right") == 1
        ]


def _search_buckets(
    source: DataFrame, layout: SuffixFormat, bounds: np.ndarray
) -> DataFrame:
    """Find duplicate spans (``doc_id``, ``start``, ``end``) in the buckets between consecutive ``bounds``.

    Spans with non-null ``content`` are unresolved candidates; all others are confirmed duplicates.
    """
    broadcast_bounds = source.sparkSession.sparkContext.broadcast(bounds)
    outer_bounds = bounds[[0, -1]]

    def compress_by_bucket(buffer: list[np.ndarray]) -> pa.RecordBatch:
        # Records overlap, so they take more space than the text. Compressing them together removes most of that overhead.
        rows = np.concatenate(buffer)
        compressor = zstandard.ZstdCompressor(level=1)
        buckets = np.searchsorted(
            broadcast_bounds.value, layout.fields(rows)["key"], side="right"
        ).astype(np.int32)
        order = np.argsort(buckets)
        starts, ends = find_equal_runs(buckets[order])
        blocks = [
            compressor.compress(rows[order[start:end]])
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.record_batch(
            [buckets[order[starts]], pa.array(blocks, pa.binary())],
            ["bucket", "records"],
        )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for rows in _iter_records_in_range(batches, layout, outer_bounds):
            buffer.append(rows)
            if (buffered_bytes := buffered_bytes + rows.nbytes) >= _BUFFER_BYTES:
                yield compress_by_bucket(buffer)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield compress_by_bucket(buffer)

    def find_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket = key[0].as_py()
        content = bytearray()
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for block in batch["records"]:
                content += decompressor.decompress(block.as_buffer())
        rows = np.frombuffer(content, np.uint8).reshape(-1, layout.dtype.itemsize)
        lower, upper = broadcast_bounds.value[bucket - 1 : bucket + 1].tolist()
        for doc_ids, starts, ends, unresolved in layout.repeats(rows, lower, upper):
            if len(starts):
                content_column = (
                    pa.nulls(len(starts), pa.binary())
                    if unresolved is None
                    else pa.array(map(bytes, unresolved))
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "end": ends,
                        "content": content_column,
                    }
                )

    # Assign buckets round-robin. Hash partitioning would give some tasks several buckets and others none.
    num_partitions = min(len(bounds) - 1, get_shuffle_partitions(source.sparkSession))
    partitioned = source.mapInArrow(
        partition_records, "bucket int, records binary"
    ).repartitionById(num_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id long, start long, end long, content binary"
    )


def _select_confirmed_spans(results: DataFrame) -> DataFrame:
    return results.filter(isnull("content")).drop("content")


def _resolve_boundary_duplicates(results: DataFrame) -> DataFrame:
    """Return the confirmed spans plus all but the earliest occurrence of each unresolved window.

    Each bucket reports at most one unresolved occurrence of a given window.
    """
    occurrence_number = row_number().over(
        Window.partitionBy("content").orderBy("doc_id", "start")
    )
    duplicates = (
        results.filter(isnotnull("content"))
        .withColumn("copy", occurrence_number)
        .filter("copy > 1")
    )
    return _select_confirmed_spans(results).union(duplicates.drop("copy", "content"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(prev_max_end < col("start"), lit(True)), col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn(
            "start",
            F.max("opening").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "end")))
            .cast(_SPANS_TYPE)
            .alias("spans")
        )
    )
