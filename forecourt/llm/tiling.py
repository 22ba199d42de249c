"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import HASH_MULTIPLIER, find_true_runs

_INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start positions in the test item and the document."""

    item_start: int
    doc_start: int
    length: int


def karp_rabin_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` 64-bit tokens. Prefix sums make the cost independent of ``length``."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens.view(np.uint64) * np.full(len(tokens), HASH_MULTIPLIER).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return (
        window_sums * np.full(len(window_sums), _INVERSE_HASH_MULTIPLIER).cumprod()
    ).view(np.int64)


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int, blocked: np.ndarray | None = None
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none has at least ``min_match`` tokens.

    Ties are broken by the earliest position in the item, then in the document. ``blocked`` is a mask of
    document tokens to exclude from matching.
    """
    item_marks = np.zeros(len(item), bool)
    doc_marks = np.zeros(len(doc), bool) if blocked is None else blocked.copy()
    tiles, search_length = [], min(len(item), len(doc))
    while search_length >= min_match and not item_marks.all():
        heap = sorted(
            (-length, *starts)
            for *starts, length in _find_maximal_matches(
                item, doc, item_marks, doc_marks, search_length
            )
        )
        while heap:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            item_span_marks = item_marks[item_start : item_start - neg_length]
            doc_span_marks = doc_marks[doc_start : doc_start - neg_length]
            if (unmarked := ~(item_span_marks | doc_span_marks)).all():
                item_span_marks[:] = doc_span_marks[:] = True
                tiles.append(Tile(item_start, doc_start, -neg_length))
                continue
            for start, end in np.column_stack(find_true_runs(unmarked)).tolist():
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, item_start + start, doc_start + start)
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return sorted(tiles)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_marks: np.ndarray,
    doc_marks: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield every maximal common run of at least ``search_length`` unmarked tokens."""
    runs_by_hash = defaultdict(lambda: defaultdict(list))
    for run_hash, prev_token, item_start, remaining in _iter_unmarked_runs(
        item, item_marks, search_length
    ):
        runs_by_hash[run_hash][prev_token].append((item_start, remaining))
    for run_hash, prev_token, doc_start, remaining in _iter_unmarked_runs(
        doc, doc_marks, search_length
    ):
        for item_prev_token, item_runs in runs_by_hash.get(run_hash, {}).items():
            if prev_token is not None and prev_token == item_prev_token:
                continue
            for item_start, item_remaining in item_runs:
                max_length = min(remaining, item_remaining)
                is_equal = (
                    item[item_start : item_start + max_length]
                    == doc[doc_start : doc_start + max_length]
                )
                if (
                    length := max_length if is_equal.all() else int(is_equal.argmin())
                ) >= search_length:
                    yield Tile(item_start, doc_start, length)


def _iter_unmarked_runs(
    tokens: np.ndarray, marks: np.ndarray, length: int
) -> Iterator[tuple[int, int | None, int, int]]:
    """Yield (hash, previous token, position, distance to the next mark or the end) for each unmarked run.

    The previous token is None if it is marked or the run starts the sequence.
    """
    hashes = karp_rabin_hashes(tokens, length).tolist()
    values = tokens.tolist()
    for start, end in np.column_stack(find_true_runs(~marks)).tolist():
        for pos in range(start, end - length + 1):
            yield hashes[pos], values[pos - 1] if pos > start else None, pos, end - pos
