"""Exact top-k reranking by cosine similarity for the queries and entries within a single task."""

from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

SCORE_SCHEMA = "query_id long, vec_id long, score double"

# Approximate limit on the number of doubles in an intermediate matrix, regardless of input sizes.
_TILE_VALUES = 1 << 18
_TILE_ENTRIES = 1_024
# Well above the floating-point error that summation order can introduce in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-11


class Vectors(NamedTuple):
    """A batch of non-zero double-precision vectors, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Self:
        """Build from ``vec_id`` and ``embedding``. Components beyond ``width`` contribute only to the norm."""
        embeddings = pa.table(rows)["embedding"].combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        values = np.zeros((len(rows), lengths.max(initial=width)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        return cls(
            rows["vec_id"].to_numpy(),
            values[:, :width],
            np.sqrt((values * values).sum(axis=1)),
        )

    def take(self, rows: np.ndarray | slice) -> Self:
        """Return the selected rows."""
        return self._make(column[rows] for column in self)

    def units(self) -> np.ndarray:
        """Return the L2-normalized vectors."""
        return self.values / self.norms[:, None]


class TopKNeighbours:
    """Track each query's ``k`` nearest entries seen so far, excluding its own id. Ties go to the smaller id."""

    def __init__(self, queries: Vectors, k: int):
        self._queries, self._k = queries, k
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._scores = np.full((len(queries.ids), k), -np.inf)

    def offer(self, entries: Vectors, query_indices: np.ndarray) -> None:
        """Score ``entries`` against the queries at ``query_indices``, one tile at a time, and update their top k."""
        tile_cols = min(max(len(entries.ids), 1), _TILE_ENTRIES)
        tile_rows = max(_TILE_VALUES // max(tile_cols, entries.values.shape[1]), 1)
        for row, col in product(
            range(0, len(query_indices), tile_rows),
            range(0, len(entries.ids), tile_cols),
        ):
            self._offer_tile(
                entries.take(slice(col, col + tile_cols)),
                query_indices[row : row + tile_rows],
            )

    def as_batch(self) -> pa.RecordBatch:
        """Return the current top-k results as a record batch matching :data:`SCORE_SCHEMA`."""
        has_score = np.isfinite(self._scores)
        columns = [
            self._queries.ids[np.nonzero(has_score)[0]],
            self._ids[has_score],
            self._scores[has_score],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _offer_tile(self, entries: Vectors, query_indices: np.ndarray) -> None:
        # Matrix multiplication may round identical rows differently and break ties, so use it only as a prefilter.
        queries = self._queries.take(query_indices)
        approx_scores = queries.units() @ entries.units().T
        approx_scores[queries.ids[:, None] == entries.ids] = -np.inf
        cutoffs = np.partition(
            np.hstack([self._scores[query_indices], approx_scores]), -self._k, axis=1
        )[:, -self._k]
        rows, columns = np.nonzero(
            approx_scores >= np.maximum(cutoffs, -1)[:, None] - _ROUNDING_TOLERANCE
        )
        chunk_size = max(_TILE_VALUES // entries.values.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            query_vecs = queries.take(rows[chunk])
            entry_vecs = entries.take(columns[chunk])
            cosines = (query_vecs.values * entry_vecs.values).sum(axis=1) / (
                query_vecs.norms * entry_vecs.norms
            )
            self._merge(query_indices[rows[chunk]], entry_vecs.ids, cosines)

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        query_indices = np.append(query_indices, np.repeat(affected_queries, self._k))
        ids = np.append(ids, self._ids[affected_queries])
        scores = np.append(scores, self._scores[affected_queries])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )
