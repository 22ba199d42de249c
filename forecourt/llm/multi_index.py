"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Follows Babenko and Lempitsky (2012). Each half of a unit vector has its own codebook, and a *cell*
is a pair of codes. A query probes cells in order of summed centroid distance using a heap, and the
entries in those cells are reranked by exact cosine similarity.

Vectors that are null, zero, or contain a null or non-finite component are ignored. Shorter vectors
are zero-padded. Ids are deduplicated with :func:`~forecourt.llm.rows.deduplicate_by_id`.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from forecourt.llm.arrays import find_equal_runs
from forecourt.llm.reranking import SCORE_SCHEMA, TopKNeighbours, Vectors
from forecourt.llm.rows import deduplicate_by_id
from forecourt.storage import materialize

# Cell sizes are collected and broadcast. There are at most this number squared, which takes 8 MB.
_MAX_CENTROIDS = 1_024
_KMEANS_ITERATIONS = 15
# Approximate number of vector components per side (entries, queries) in a reranking task: 32 MB of doubles each.
# Each side is shuffled once per block of the other, so blocks are as large as memory comfortably allows.
_BLOCK_COMPONENTS = 1 << 22
_MAX_BLOCK_ROWS = 1 << 16
# Cells larger than this multiple of the mean size have duplicate vectors pruned before reranking.
_LARGE_CELL_THRESHOLD = 64


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the size of each cell, and the materialized ``entries`` with ``first`` and ``second`` codes."""

    codebooks: np.ndarray
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def width(self) -> int:
        """The combined dimension of the two halves, an upper bound on the dimension of any entry."""
        return 2 * self.codebooks.shape[2]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``vec_id`` and ``embedding`` for vectors with a finite, non-zero norm."""
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    return rows.filter(nullif(squared_norm, lit(0.0)) < math.inf)


def build_index(
    vectors: DataFrame, cell_entries: int = 16, training_rows: int = 16_384
) -> MultiIndex:
    """Build an index with about ``cell_entries`` entries per cell, training on at most ``training_rows`` rows."""
    rows = filter_valid_vectors(vectors)
    count, max_dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_key = pmod(xxhash64("vec_id"), lit(max(count, 1)))
    sample = (
        rows.filter(sample_key < training_rows)
        .orderBy(sample_key, "vec_id")
        .limit(training_rows)
        .toArrow()
    )
    num_centroids = min(max(math.isqrt(count // cell_entries), 1), _MAX_CENTROIDS)
    halves = _normalize_and_split(sample, -(-(max_dim or 1) // 2))
    codebooks = np.stack([_fit_kmeans(half, num_centroids) for half in halves])

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 4_096):
            first, second = _centroid_distances(batch, codebooks).argmin(axis=2)
            yield batch.append_column("first", pa.array(first)).append_column(
                "second", pa.array(second)
            )

    entries = materialize(
        rows.mapInArrow(
            quantise, f"{rows.schema.toNullable().toDDL()}, first long, second long"
        )
    )
    cell_counts = entries.groupBy("first", "second").count().toArrow()
    cell_sizes = np.zeros((num_centroids, num_centroids), np.int64)
    cell_sizes[cell_counts["first"].to_numpy(), cell_counts["second"].to_numpy()] = (
        cell_counts["count"].to_numpy()
    )
    return MultiIndex(codebooks, cell_sizes, entries)


def search(index: MultiIndex, queries: DataFrame, k: int, cells: int) -> DataFrame:
    """Find each query's ``k`` nearest entries in its ``cells`` nearest cells, excluding the entry with its own id.

    Probing continues until more than ``k`` entries are covered, so a query gets ``k`` results if that
    many exist. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity
    in double precision. Ties go to the smaller ``vec_id``. The result is empty if either input is empty.
    """
    queries = filter_valid_vectors(queries)
    codebooks = index.codebooks
    width = index.width
    cell_sizes = queries.sparkSession.sparkContext.broadcast(index.cell_sizes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 64):
            distances = _centroid_distances(batch, codebooks).swapaxes(0, 1)
            bitmaps = np.stack(
                [
                    _select_probe_cells(dists, cell_sizes.value, cells, k + 1)
                    for dists in distances
                ]
            )
            rows, first_codes = np.nonzero(bitmaps.any(axis=2))
            second_bitmaps = pa.array(
                map(bytes, bitmaps[rows, first_codes]), pa.binary()
            )
            yield batch.take(rows).append_column(
                "first", pa.array(first_codes)
            ).append_column("seconds", second_bitmaps)

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        top_k = TopKNeighbours(Vectors.of(probes, width), k)
        if len(entries) and len(probes):
            entries = entries.sort_by("second")
            vectors = Vectors.of(entries, width)
            codes = entries["second"].to_numpy()
            bitmaps = np.frombuffer(
                b"".join(probes["seconds"].to_pylist()), np.uint8
            ).reshape(len(probes), -1)
            for start, end in zip(*find_equal_runs(codes), strict=True):
                byte, bit = divmod(int(codes[start]), 8)
                top_k.offer(
                    vectors.take(slice(start, end)),
                    np.flatnonzero(bitmaps[:, byte] >> bit & 1),
                )
        return pa.table(top_k.as_batch())

    schema = f"{queries.schema.toNullable().toDDL()}, first long, seconds binary"
    probes = materialize(queries.mapInArrow(probe, schema))
    block_rows = min(max(_BLOCK_COMPONENTS // width, 1), _MAX_BLOCK_ROWS)
    entry_blocks, probe_blocks = _group_into_blocks(
        prune_duplicate_entries(index, k), probes, block_rows
    )
    return _select_top_k(
        entry_blocks.cogroup(probe_blocks).applyInArrow(rerank, SCORE_SCHEMA), k
    )


def prune_duplicate_entries(index: MultiIndex, k: int) -> DataFrame:
    """Return the entries, dropping duplicate vectors in large cells that cannot be in any query's top ``k``.

    Identical vectors tie and ties go to the smaller id, so only a vector's ``k + 1`` smallest ids can
    appear in a result (one may be the query's own). Spark also applies that limit before the shuffle,
    so a vector costs a search at most ``k + 1`` entries however many duplicates it has.
    """
    large_cells = np.flatnonzero(
        index.cell_sizes > _LARGE_CELL_THRESHOLD * index.cell_sizes.mean()
    ).tolist()
    if not large_cells:
        return index.entries
    in_large_cell = (col("first") * len(index.cell_sizes) + col("second")).isin(
        large_cells
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    retained = (
        index.entries.filter(in_large_cell)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    return index.entries.filter(~in_large_cell).union(retained.drop("copy"))


def estimate_cells_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> int:
    """Estimate how many cells to probe for ``recall``, using brute force on at most ``sample_queries`` queries."""
    sample = (
        filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_queries)
        .toArrow()
    )
    query_vectors = Vectors.of(sample, index.width)
    width = index.width

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKNeighbours(query_vectors, k)
        for batch in _slice_batches(batches, 4_096):
            top_k.offer(Vectors.of(batch, width), np.arange(len(query_vectors.ids)))
        yield top_k.as_batch()

    ground_truth = _select_top_k(
        prune_duplicate_entries(index, k).mapInArrow(search_brute_force, SCORE_SCHEMA),
        k,
    )
    true_cells = (
        index.entries.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "first", "second")
        .collect()
    )
    distances = dict(
        zip(
            query_vectors.ids,
            _centroid_distances(sample, index.codebooks).swapaxes(0, 1),
            strict=True,
        )
    )

    def count_required_probes(query_id: int, first: int, second: int) -> int:
        cell_distances = np.add.outer(*distances[query_id])
        return int(np.count_nonzero(cell_distances <= cell_distances[first, second]))

    probe_counts = sorted(count_required_probes(*row) for row in true_cells)
    return (
        probe_counts[max(math.ceil(recall * len(probe_counts)), 1) - 1]
        if probe_counts
        else 1
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors`` and :func:`search` for ``queries``, probing enough cells for the target ``recall``."""
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_cells_for_recall(index, queries, k, recall)
    )


def iter_cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all code pairs by ascending summed distance. The heap holds only the search frontier."""
    first_codes = np.argsort(first_distances).tolist()
    second_codes = np.argsort(second_distances).tolist()
    row_distances = first_distances[first_codes].tolist()
    column_distances = second_distances[second_codes].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield first_codes[row], second_codes[column]
        if column + 1 < len(column_distances):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(row_distances):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


def _select_probe_cells(
    distances: np.ndarray, cell_sizes: np.ndarray, cells: int, min_entries: int
) -> np.ndarray:
    """Return a bitmap of the non-empty cells a query probes: one row per first code, one bit per second code."""
    probed = np.zeros(cell_sizes.shape, bool)
    num_entries = 0
    for step, cell in enumerate(iter_cells_by_distance(*distances)):
        if step >= cells and num_entries >= min_entries:
            break
        if size := cell_sizes.item(cell):
            probed[cell] = True
            num_entries += size
    return np.packbits(probed, axis=1, bitorder="little")


def _group_into_blocks(
    entries: DataFrame, probes: DataFrame, block_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by first code into bounded blocks, so each entry-probe pair is cogrouped exactly once."""

    def count_blocks(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("first").agg(
            ceil(F.count("*") / block_rows).alias(output_column)
        )

    # One row per centroid.
    block_counts = count_blocks(entries, "entry_block").join(
        count_blocks(probes, "query_block"), "first"
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        return (
            df.join(broadcast(block_counts), "first")
            .withColumn(salt_column, pmod(xxhash64("vec_id"), salt_column))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
            .groupBy("first", "entry_block", "query_block")
        )

    return salt_and_replicate(
        entries, "entry_block", "query_block"
    ), salt_and_replicate(probes, "query_block", "entry_block")


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _normalize_and_split(rows: pa.Table | pa.RecordBatch, half_dim: int) -> np.ndarray:
    return (
        Vectors.of(rows, 2 * half_dim)
        .units()
        .reshape(len(rows), 2, half_dim)
        .swapaxes(0, 1)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _centroid_distances(
    rows: pa.Table | pa.RecordBatch, codebooks: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, indexed by (half, vector, centroid)."""
    return np.stack(
        list(
            map(
                _squared_distances,
                _normalize_and_split(rows, codebooks.shape[2]),
                codebooks,
            )
        )
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    if not len(points):
        return np.zeros((count, points.shape[1]))
    centroids = np.resize(points, (count, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=count)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
