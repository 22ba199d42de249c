"""Tests for the inverted multi-index, checked against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import multi_index, queries, reranking
from forecourt.llm.multi_index import (
    build_index,
    iter_cells_by_distance,
    prune_duplicate_entries,
    find_nearest_neighbours,
    search,
)
from forecourt.llm.recipe import read_table
from forecourt.llm.reranking import TopKNeighbours, Vectors
from tests.helpers import data_dir, make_df, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def cosine_similarity(left, right) -> float:
    return math.fsum(a * b for a, b in zip(left, right, strict=False)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def reference_knn(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scored = sorted(
            (-cosine_similarity(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, pytest.approx(-score, abs=1e-12))
            for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return rows


def test_iter_cells_yields_each_cell_once_in_distance_order():
    first_distances, second_distances = (
        np.random.default_rng(0).integers(0, 9, (2, 7)).astype(float)
    )
    cells = list(iter_cells_by_distance(first_distances, second_distances))
    distances = [
        first_distances[first] + second_distances[second] for first, second in cells
    ]
    assert len(cells) == len(set(cells)) == 49 and distances == sorted(distances)


def test_exhaustive_search_is_exact_when_skewed_cell_is_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "_MAX_BLOCK_ROWS", 8)
    points = np.random.default_rng(1).normal(size=(300, 7))
    points[::3] = points[0]
    vectors = make_df(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(vectors)
    assert index.cell_sizes.sum() == 300
    neighbours = search(
        index, vectors.filter("vec_id % 10 = 0"), 5, cells=index.cell_sizes.size
    )
    assert collect_sorted_rows(neighbours) == reference_knn(
        dict(collect_sorted_rows(vectors)), range(0, 300, 10)
    )


def test_pruning_duplicate_vectors_preserves_top_k(spark):
    points = np.random.default_rng(3).normal(size=(900, 8))
    points[::3] = points[0]
    points[50] = points[0] + 0.01
    vectors = make_df(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(vectors, cell_entries=2)
    assert index.cell_sizes.sum() == 900
    assert {row.vec_id for row in prune_duplicate_entries(index, 5).collect()} == {
        n for n in range(900) if n % 3 or n < 18
    }
    neighbours = search(
        index, vectors.filter("vec_id % 50 = 0"), 5, cells=index.cell_sizes.size
    )
    assert collect_sorted_rows(neighbours) == reference_knn(
        dict(collect_sorted_rows(vectors)), range(0, 900, 50)
    )


@pytest.mark.parametrize(
    ("tile_values", "tile_entries", "k"), [(1, 1, 1), (40, 7, 5), (1 << 18, 1_024, 80)]
)
def test_top_k_is_exact_for_any_tile_size_and_tie_order(
    monkeypatch, tile_values, tile_entries, k
):
    monkeypatch.setattr(reranking, "_TILE_VALUES", tile_values)
    monkeypatch.setattr(reranking, "_TILE_ENTRIES", tile_entries)
    rng = np.random.default_rng(4)
    points = rng.choice(rng.normal(size=(9, 5)), 60).tolist()
    vectors = Vectors.of(pa.table({"vec_id": np.arange(60), "embedding": points}), 6)
    top_k = TopKNeighbours(vectors.take(slice(20)), k)
    for indices in np.array_split(rng.permutation(60), 4):
        top_k.offer(vectors.take(indices), np.arange(0, 20, 2))
    expected = [
        (query, n, score)
        for query, _, n, score in reference_knn(
            dict(enumerate(points)), range(0, 20, 2), k
        )
    ]
    assert [tuple(row.values()) for row in top_k.as_batch().to_pylist()] == expected


def test_query_can_have_more_dimensions_than_indexed_vectors(spark):
    entries = {1: [1.0, 0.0], 2: [1.0, 1.0]}
    query = {0: [2.0, 1.0, 0.0, 3.0]}
    neighbours = find_nearest_neighbours(
        make_df(spark, entries.items(), EMBEDDINGS_SCHEMA),
        make_df(spark, query.items(), EMBEDDINGS_SCHEMA),
    )
    assert collect_sorted_rows(neighbours) == reference_knn(entries | query, query)


def test_clustered_vectors_reach_target_recall_with_few_cells(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(100, 16)), 30, axis=0) + rng.normal(
        scale=0.05, size=(3_000, 16)
    )
    vectors = make_df(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(vectors)
    assert (
        multi_index.estimate_cells_for_recall(index, vectors, 5, 0.95)
        <= index.cell_sizes.size / 20
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0, 0.0], 1: [2.0], 2: [-1.0, 0.5, 0.0], 3: [4.0, 0.0, 0.0]}
    invalid = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, [*valid.items(), *invalid, (0, valid[0])], EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors, vectors)
    ) == reference_knn(valid, valid)


def test_empty_vectors_or_queries_return_empty_result(spark):
    single_row_df = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    empty_df = single_row_df.filter(lit(False))
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )


def test_embedding_neighbours_query_meets_recall_target(spark):
    input_dir = data_dir("sf0.1")
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, input_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    expected = reference_knn(vectors, [n for n in vectors if n % 50 == 0])
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, input_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(cosine_similarity(vectors[query], vectors[n]), abs=1e-12)
        for query, _, n, score in actual
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
