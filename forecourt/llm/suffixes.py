"""Sparse suffix selection and duplicate window detection within a sorted bucket of suffixes.

A *window* is a substring of ``window`` bytes. Its *anchor* (minimizer) is the position with the smallest
hash, so equal windows have their anchors at the same offset. Adjacent windows usually share an anchor,
and only suffixes that start at anchors are sorted: about one in 39 for 100-byte windows. Each record
stores the bytes its windows cover on both sides of the anchor, so no duplicate is missed.

A *mirrored* record stores the same bytes in reverse. Suffixes that start with a very common line can
fill entire buckets. Mirroring sorts them by the bytes preceding that line, which distinguishes their windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import HASH_MULTIPLIER, Chunk, find_equal_runs, concat_ranges
from forecourt.llm.multikey import common_prefix_lengths, multikey_quicksort

# Minimum number of window bytes from the anchor onwards. Long enough that few suffixes share this prefix by chance.
_PREFIX_BYTES = 24
# Windows per block during anchor selection, sized so a hash and a position fit in 32 bits and stay in the CPU cache.
_BLOCK_WINDOWS = 1 << 15
_LOW_HALF_MASK = np.uint32(0xFFFF)
# Flipping the sign bit makes signed IDs sort bytewise in numeric order.
_SIGN_BIT = np.int64(-(2**63))


class Anchors(NamedTuple):
    """Anchor positions in a chunk, with the distances back to their ``nearest`` and ``farthest`` window starts."""

    places: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


class Spans(NamedTuple):
    """Duplicate byte ranges in documents.

    If ``content`` is set, the spans are unresolved: they may have an earlier occurrence in another bucket.
    It holds one mirrored record per suffix or, for a bucket of mirrored records, the bytes of each window.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    content: np.ndarray | None = None


class SuffixFormat:
    """Fixed-width suffix record layout for one window length. ``key`` sorts by leading bytes, document ID and position."""

    def __init__(self, window: int, mirrored: bool = False):
        self.window = window
        self.lead = min(window, _PREFIX_BYTES)
        self.mirrored = mirrored
        self.reach = window - self.lead
        self.before, self.after = (
            -(-max(length, 1) // 8) * 8 for length in (self.reach, window)
        )
        context_size = self.before + self.after
        self.dtype = np.dtype(
            {
                "context": ((np.uint8, context_size), 0),
                "key": (f"S{self.after + 12}", self.before),
                "doc": (">i8", context_size),
                "place": (">i4", context_size + 8),
                "nearest": (np.int16, context_size + 12),
                "farthest": (np.int16, context_size + 14),
            }
        )

    def anchors(self, chunk: Chunk) -> Anchors:
        """Return the anchors of all windows that lie within a single segment of the chunk."""
        size = len(chunk.content)
        multiplier = HASH_MULTIPLIER << np.uint64(8 * max(0, 8 - self.lead))
        words = np.ndarray(size, "<u8", chunk.content + bytes(8), strides=1)
        window_anchors = np.empty(size - self.window + 1, np.int32)
        block_offsets = np.arange(
            min(size, _BLOCK_WINDOWS + self.reach), dtype=np.uint32
        )
        for block_start in range(0, len(window_anchors), _BLOCK_WINDOWS):
            block = window_anchors[block_start : block_start + _BLOCK_WINDOWS]
            ranks = (
                words[block_start : block_start + len(block) + self.reach] * multiplier
            ).view("<u4")[1::2] & ~_LOW_HALF_MASK
            ranks |= block_offsets[: len(ranks)]
            covered = 1
            while (step := min(covered, self.reach + 1 - covered)) > 0:
                ranks = np.minimum(ranks[:-step], ranks[step:])
                covered = covered + step
            block[:] = (ranks & _LOW_HALF_MASK) + block_start

        cross_boundary_counts = np.full(len(chunk.ends) - 1, self.window - 1)
        window_anchors[
            concat_ranges(
                chunk.ends[:-1] - cross_boundary_counts, cross_boundary_counts
            )
        ] = -1
        starts, ends = find_equal_runs(window_anchors)
        positions = window_anchors[starts]
        return Anchors(
            *(
                values[positions >= 0]
                for values in (positions, positions - ends + 1, positions - starts)
            )
        )

    def records(
        self, chunk: Chunk, anchors: Anchors, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Build a byte matrix with one record per anchor. Bytes outside the anchor's windows are zeroed."""
        width = self.dtype.itemsize
        rows = _gather_slices(
            bytes(self.before) + chunk.content + bytes(width), anchors.places, width
        )
        rows &= _gather_slices(
            bytes(self.before) + b"\xff" * width, anchors.farthest, width
        )
        rows &= _gather_slices(
            b"\xff" * (self.before + self.window) + bytes(width), anchors.nearest, width
        )

        records = self.fields(rows)
        segment_indices = np.searchsorted(chunk.ends, anchors.places, side="right")
        records["doc"] = doc_ids[chunk.rows[segment_indices]] ^ _SIGN_BIT
        records["place"] = (
            anchors.places
            - chunk.starts[segment_indices]
            + chunk.offsets_in_text[segment_indices]
        )
        records["nearest"], records["farthest"] = anchors.nearest, anchors.farthest
        return rows

    def fields(self, rows: np.ndarray) -> np.ndarray:
        """View a byte matrix of records as a structured array."""
        return rows.reshape(-1).view(self.dtype)

    def repeats(
        self, rows: np.ndarray, lower: bytes | None, upper: bytes | None
    ) -> Iterator[Spans]:
        """Sort the bucket between two splitter keys and yield the windows that have an earlier occurrence.

        Two windows with the same anchor offset are equal if they match on both sides of the anchor.
        Sorting the suffixes finds matches from the anchor onwards, and sorting the reversed preceding
        bytes finds matches before it. A run of suffixes that reaches a splitter continues in the adjacent
        bucket, so the first occurrences of its windows include their content for cross-bucket comparison.
        """
        rows = rows[self._shares_lead(rows, lower, upper)]
        if not len(rows):
            return
        rows, duplicates = self._sorted_without_copies(rows)
        yield self._spans(duplicates, duplicates["nearest"], duplicates["farthest"])

        lcp = self._shared_with_neighbours(
            rows[:, self.before : self.before + self.after], lower, upper
        )
        min_match_offsets = self.window - np.maximum(lcp[:-1], lcp[1:])
        candidates = np.flatnonzero(min_match_offsets <= self.fields(rows)["farthest"])
        if not len(candidates):
            return
        lcp = np.minimum.reduceat(lcp, np.append(0, candidates + 1))
        rows = rows[candidates]
        suffixes = self.fields(rows)

        reverse_context = suffixes["context"][:, self.before - 1 :: -1]
        reverse_order = multikey_quicksort(reverse_context)
        reverse_lcp = np.append(
            0,
            common_prefix_lengths(
                reverse_context[reverse_order[:-1]], reverse_context[reverse_order[1:]]
            ),
        )
        reverse_rank = np.argsort(reverse_order)
        position_order = np.lexsort((suffixes["place"], suffixes["doc"] ^ _SIGN_BIT))
        min_offsets = np.maximum(suffixes["nearest"], min_match_offsets[candidates])[
            position_order
        ]
        max_offsets = suffixes["farthest"][position_order]

        is_duplicate, is_unresolved = np.zeros((2, self.reach + 1, len(rows)), bool)
        for offset in range(self.reach + 1):
            run_ids = np.cumsum(lcp < self.window - offset)
            reverse_run_ids = np.cumsum(reverse_lcp < offset)
            active = position_order[(min_offsets <= offset) & (offset <= max_offsets)]
            _, first_indices = np.unique(
                run_ids[active] << 32 | reverse_run_ids[reverse_rank[active]],
                return_index=True,
            )
            first_indices, duplicate_indices = active[first_indices], np.delete(
                active, first_indices
            )
            is_duplicate[offset, duplicate_indices] = True
            is_unresolved[offset, first_indices] = (run_ids[first_indices] == 0) | (
                run_ids[first_indices] == run_ids[-1]
            )

        # All windows of a suffix overlap, so its duplicate windows form a single span.
        suffix_indices, *offsets = _offset_ranges(is_duplicate)
        yield self._spans(self.fields(rows[suffix_indices]), *offsets)
        yield (
            self._windows(rows, is_unresolved)
            if self.mirrored
            else self._mirror_images(rows, is_unresolved)
        )

    def _shares_lead(self, rows: np.ndarray, *splitters: bytes | None) -> np.ndarray:
        """Flag suffixes whose prefix hash matches another suffix or a splitter. The rest cannot be duplicates."""
        width = -(-self.lead // 8) * 8
        bounds = b"".join(
            key[:width].ljust(width, b"\0") for key in splitters if key is not None
        )
        prefixes = [
            rows[:, self.before : self.before + width],
            np.frombuffer(bounds, np.uint8).reshape(-1, width),
        ]
        hashes = np.uint64(0)
        for word in np.concatenate(prefixes).view(np.uint64).T:
            hashes = (hashes ^ (hashes >> np.uint64(32)) ^ word) * HASH_MULTIPLIER
        _, groups, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
        return sizes[groups[: len(rows)]] > 1

    def _sorted_without_copies(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes and deduplicate those with identical windows, keeping the earliest.

        Returns the retained records as a byte matrix and the duplicates as a structured array.
        """
        suffixes = self.fields(rows)
        words = rows.view(np.uint64)
        anchor_word = self.before // 8
        packed_offsets = suffixes["nearest"].astype(np.uint64) << np.uint64(
            16
        ) | suffixes["farthest"].astype(np.uint64)
        sort_keys = np.column_stack(
            [
                words[:, anchor_word : anchor_word + self.after // 8],
                words[:, :anchor_word],
                packed_offsets,
            ]
        )
        order = multikey_quicksort(sort_keys.view(np.uint8))
        sort_keys = sort_keys[order]
        group_starts = np.flatnonzero(
            np.append(True, (sort_keys[1:] != sort_keys[:-1]).any(axis=1))
        )
        sizes = np.diff(group_starts, append=len(order))
        is_earliest = np.ones(len(order), bool)
        for values in (suffixes["doc"] ^ _SIGN_BIT, suffixes["place"].astype(np.int64)):
            candidates = np.where(is_earliest, values[order], np.iinfo(np.int64).max)
            is_earliest &= candidates == np.repeat(
                np.minimum.reduceat(candidates, group_starts), sizes
            )
        return rows[order[is_earliest]], self.fields(rows[order[~is_earliest]])

    def _spans(
        self, suffixes: np.ndarray, nearest: np.ndarray, farthest: np.ndarray
    ) -> Spans:
        """Convert each suffix's range of window offsets to a byte range in its document."""
        if self.mirrored:
            nearest, farthest = self.reach - farthest, self.reach - nearest
        positions = suffixes["place"].astype(np.int64)
        return Spans(
            suffixes["doc"] ^ _SIGN_BIT,
            positions - farthest,
            positions - nearest + self.window,
        )

    def _mirror_images(self, rows: np.ndarray, mask: np.ndarray) -> Spans:
        """Return a span with a mirrored record for each suffix that has a window set in ``mask[offset, suffix]``."""
        suffix_indices, nearest, farthest = _offset_ranges(mask)
        mirrored_rows = rows[suffix_indices]
        context_slice = slice(self.before - self.reach, self.before + self.window)
        mirrored_rows[:, context_slice] = rows[suffix_indices, context_slice][:, ::-1]
        records = self.fields(mirrored_rows)
        records["nearest"], records["farthest"] = (
            self.reach - farthest,
            self.reach - nearest,
        )
        return self._spans(records, nearest, farthest)._replace(content=mirrored_rows)

    def _windows(self, rows: np.ndarray, mask: np.ndarray) -> Spans:
        """Return the span and bytes of each window set in ``mask[offset, suffix]``."""
        offsets, suffix_indices = np.nonzero(mask)
        content = _gather_slices(
            rows.tobytes(),
            suffix_indices * self.dtype.itemsize + self.before - offsets,
            self.window,
        )
        return self._spans(
            self.fields(rows[suffix_indices]), offsets, offsets
        )._replace(content=content)

    def _shared_with_neighbours(
        self, prefixes: np.ndarray, lower: bytes | None, upper: bytes | None
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) array over the lower splitter, sorted suffixes and upper splitter."""

        def compute_splitter_lcp(key: bytes | None, suffix: np.ndarray) -> np.ndarray:
            if key is None:
                return np.zeros(1, np.int64)
            return common_prefix_lengths(
                np.frombuffer(key.ljust(self.after, b"\0"), np.uint8, self.after),
                suffix,
            )

        inner_lcp = common_prefix_lengths(prefixes[:-1], prefixes[1:])
        return np.concatenate(
            [
                compute_splitter_lcp(lower, prefixes[:1]),
                inner_lcp,
                compute_splitter_lcp(upper, prefixes[-1:]),
            ]
        )


def _gather_slices(content: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a byte matrix with one slice of ``length`` bytes per start offset."""
    all_slices = np.ndarray(len(content) - length + 1, f"V{length}", content, strides=1)
    return all_slices[starts].view(np.uint8).reshape(-1, length)


def _offset_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of suffixes flagged in ``mask[offset, suffix]`` and their minimum and maximum flagged offsets."""
    suffix_indices = np.flatnonzero(mask.any(axis=0))
    mask = mask[:, suffix_indices]
    return (
        suffix_indices,
        mask.argmax(axis=0),
        len(mask) - 1 - mask[::-1].argmax(axis=0),
    )
