"""NumPy helpers for processing batches of texts in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# An odd number with well-distributed bits (2**64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """Concatenated text segments. Each array has one entry per segment."""

    content: str | bytes
    rows: np.ndarray
    offsets_in_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_chunks(
    texts: Iterable[str] | Iterable[bytes], window: int, size: int
) -> Iterator[Chunk]:
    """Yield chunks of about ``size`` characters or bytes, batching short texts and splitting long ones.

    Segments of a text overlap so that every sliding window of length ``window`` falls in exactly one segment.
    Texts shorter than ``window`` are skipped.
    """
    segments, buffered_size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text) - window + 1, size):
            segments.append((row, offset, text[offset : offset + size + window - 1]))
            buffered_size += len(segments[-1][2])
            if buffered_size >= size:
                yield _build_chunk(segments)
                segments, buffered_size = [], 0
    if segments:
        yield _build_chunk(segments)


def _build_chunk(segments: list[tuple]) -> Chunk:
    rows, offsets, contents = zip(*segments, strict=True)
    lengths = np.fromiter(map(len, contents), np.int64)
    ends = lengths.cumsum()
    return Chunk(
        contents[0][:0].join(contents),
        np.array(rows),
        np.array(offsets),
        ends - lengths,
        ends,
    )


def folded_code_points(text: str, is_letter: Callable[[str], bool]) -> np.ndarray:
    """Return the lowercase code point of each character, or 0 where ``is_letter`` is false."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint64)
    lookup[unique_codes] = [
        ord(char.lower()[0]) if is_letter(char) else 0
        for char in map(chr, unique_codes)
    ]
    return lookup.take(codes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of equal values in a non-empty array."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
