"""Tests for suffix-array deduplication, checked against a brute-force sliding-window reference."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.arrays import iter_chunks
from forecourt.llm.multikey import multikey_quicksort
from forecourt.llm.recipe import read_table
from forecourt.llm.suffix_dedup import remove_repeated_passages
from forecourt.llm.suffixes import SuffixFormat
from tests.helpers import assert_rows_equal, data_dir, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_empty_documents,
    generate_text,
    make_dirty_documents,
)


def reference_substring_dedup(
    contents: dict[int, bytes], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, content in sorted(contents.items()):
        removed_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes
    return results


def encode_texts(texts: dict[int, str | None]) -> dict[int, bytes]:
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def assert_matches_reference(spark, texts, min_bytes, **options):
    docs, texts_by_id = make_dirty_documents(spark, texts)
    result = collect_by_id(remove_repeated_passages(docs, min_bytes, **options))
    assert result.keys() == texts_by_id.keys()
    for doc_id, (spans, kept_bytes) in reference_substring_dedup(
        encode_texts(texts_by_id), min_bytes
    ).items():
        row = result[doc_id]
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert (row["kept"], row["n_bytes"] - row["n_removed"]) == (
            kept_bytes,
            len(kept_bytes),
        )
        assert row["text"] == kept_bytes.decode(errors="replace")


@given(
    st.lists(
        st.tuples(*[st.sampled_from([b"\0" * 8, b"abcdefgh", b"abcdefg\xff"])] * 3),
        min_size=1,
    )
)
def test_multikey_quicksort_matches_builtin_sort(key_parts):
    strings = [b"".join(parts) for parts in key_parts]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert sorted(order) == list(range(len(strings))) and [
        strings[row] for row in order
    ] == sorted(strings)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"\0" * 9, b"abcdefghijklm", b"nopqrstuvw"])
        ).map(b"".join)
    ),
    st.sampled_from([1, 5, 24, 25, 40]),
    st.integers(1, 200),
)
def test_anchors_find_all_duplicate_windows_for_any_chunk_size(
    contents, window, chunk_size
):
    layout = SuffixFormat(window)
    doc_ids = np.arange(len(contents))
    records = [
        layout.records(chunk, layout.anchors(chunk), doc_ids)
        for chunk in iter_chunks(contents, window, chunk_size)
    ]
    repeats = (
        list(layout.repeats(np.concatenate(records), None, None)) if records else []
    )
    removed = {
        (doc_id, offset)
        for spans in repeats
        for doc_id, *span in zip(*spans[:3], strict=True)
        for offset in range(*span)
    }
    expected = reference_substring_dedup(dict(enumerate(contents)), window)
    assert removed == {
        (doc_id, offset)
        for doc_id, (spans, _) in expected.items()
        for span in spans
        for offset in range(*span)
    }


@pytest.mark.parametrize(("bucket_suffixes", "passes"), [(40, 1), (8, 5), (1 << 17, 2)])
def test_finds_frequent_passages_across_bucket_and_pass_boundaries(
    spark, bucket_suffixes, passes
):
    rng = random.Random(2)
    passage = generate_text("passage", 40, "fr")
    line = generate_text("line", 8)
    shared_passages = [passage, line, line + line]
    texts = [
        f"{generate_text(n, rng.randint(0, 9))} {rng.choice(shared_passages)} {generate_text(-n, 9)}"
        for n in range(90)
    ]
    texts += ["ab" * 90, "\0" * 160, "é" * 49 + "è", "é" * 51]
    assert_matches_reference(
        spark, texts, 100, bucket_suffixes=bucket_suffixes, passes=passes
    )


def test_common_line_emits_at_most_one_cross_bucket_row_per_suffix():
    layout = SuffixFormat(100)
    line = generate_text("common line", 20)[:90]
    contents = [
        f"{generate_text(n, 20)} {line} {generate_text(-n, 20)}".encode()
        for n in range(400)
    ]
    (chunk,) = iter_chunks(contents, layout.window, 1 << 20)
    rows = layout.records(chunk, layout.anchors(chunk), np.arange(len(contents)))
    rows = rows[np.argsort(layout.fields(rows)["key"])]
    splitters = [None, *layout.fields(rows)["key"][100::100].tolist(), None]
    emitted_counts = []
    for bucket, bounds in enumerate(pairwise(splitters)):
        repeats = layout.repeats(rows[100 * bucket : 100 * (bucket + 1)], *bounds)
        emitted_counts.append(
            sum(len(spans.starts) for spans in repeats if spans.content is not None)
        )
    assert 0 < max(emitted_counts) <= 100


@pytest.mark.parametrize("min_bytes", [7, 30, 100])
def test_deduplicates_common_line_with_repeated_context_across_buckets(
    spark, min_bytes
):
    rng = random.Random(3)
    line = generate_text("common line", 20)[: min_bytes * 3 // 4]
    texts = [
        f"{generate_text(rng.randrange(9), 6)}{line}{generate_text(-rng.randrange(9), 6)}"
        for _ in range(70)
    ]
    assert_matches_reference(
        spark,
        [text[rng.randrange(30) :] for text in texts],
        min_bytes,
        bucket_suffixes=30,
    )


def test_keeps_one_copy_when_duplicates_span_all_passes(spark):
    assert_matches_reference(
        spark,
        [generate_text("copies", 40)[:100]] * 60,
        100,
        bucket_suffixes=4,
        passes=3,
    )


def test_min_bytes_threshold_is_exact_and_matches_do_not_span_documents(spark):
    text = generate_text("limit", 60)
    assert_matches_reference(
        spark,
        [text, f"<{text[:99]}>", f"<{text[150:250]}>", text[20:80], text[80:140], text],
        100,
    )


def test_removes_duplicates_within_long_document(spark):
    text = generate_text("long", 40_000, "de")
    assert_matches_reference(
        spark, [text + text[70_000:200_000], text[83_000:84_500]], 100
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert remove_repeated_passages(make_empty_documents(spark)).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_passages(make_empty_documents(spark), 0)
    with pytest.raises(ValueError, match="one pass"):
        remove_repeated_passages(make_empty_documents(spark), passes=0)


def test_repeated_passages_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    contents = encode_texts(
        dict(
            collect_sorted_rows(
                read_table(spark, input_dir, "documents").select("doc_id", "text")
            )
        )
    )
    expected = [
        (
            doc_id,
            len(contents[doc_id]),
            len(contents[doc_id]) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_substring_dedup(
            contents, 100
        ).items()
    ]
    assert_rows_equal(queries.repeated_passages_removed(spark, input_dir), expected)
