"""Test decontamination against brute-force greedy tiling of every document and benchmark item pair."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.decontamination import drop_contaminated, find_contamination
from forecourt.llm.recipe import read_table
from forecourt.llm.tiling import greedy_string_tiling
from tests.helpers import data_dir, make_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_empty_documents,
    generate_text,
    make_dirty_documents,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        length, item_start, doc_start = 0, 0, 0
        for i, j in (
            (i, j)
            for i in range(len(item))
            for j in range(len(doc))
            if item[i] == doc[j]
        ):
            run = 0
            while (
                i + run < len(item)
                and j + run < len(doc)
                and item[i + run] == doc[j + run]
            ):
                run += 1
            if run > length:
                length, item_start, doc_start = run, i, j
        if length < min_match:
            return sorted(tiles)
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "<item>"
        ] * length, ["<doc>"] * length


def collect_tiles(matches_df) -> dict[tuple, list]:
    return {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles))
        for row in matches_df.collect()
    }


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_hashed_tiling_matches_reference(item, doc, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(doc, np.int64), min_match
    )
    assert tiles == reference_greedy_tiling(item, doc, min_match)


def test_finds_all_pairs_meeting_coverage_threshold(spark, as_if_large):
    rng = random.Random(7)
    template = generate_text("template", 9)
    items = {
        n: f"{template if n % 2 else ''} {generate_text(f'item{n}', rng.randint(6, 24), 'fr')}"
        for n in range(24)
    }
    texts = []
    for n in range(60):
        words = items[n % 24].split()
        split_points = sorted(rng.sample(range(len(words)), 3))
        parts = [
            words[start:end]
            for start, end in zip(
                [0, *split_points], [*split_points, None], strict=True
            )
        ]
        texts.append(
            f" {generate_text(n, n % 3)}\n".join(
                ", ".join(part).upper() for part in rng.sample(parts, 3)
            )
        )
    docs, texts_by_id = make_dirty_documents(
        spark, [*texts, *[f"{template} {n}" for n in range(25)]]
    )
    edge_case_items = [
        (90, None),
        (91, ""),
        (92, "too short"),
        (93, items[0]),
        (0, items[0]),
    ]
    benchmark = with_conflicting_columns(
        make_df(spark, [*items.items(), *edge_case_items], BENCHMARK_SCHEMA)
    )

    tiles_by_pair = {
        (d, i): reference_greedy_tiling(tokens(items[i]), tokens(texts_by_id[d]), 5)
        for d in texts_by_id
        for i in items
    }
    coverage = {
        (d, i): sum(tile[2] for tile in tiles) / len(tokens(items[i]))
        for (d, i), tiles in tiles_by_pair.items()
    }
    expected = {
        pair: tiles for pair, tiles in tiles_by_pair.items() if coverage[pair] >= 0.5
    }
    assert collect_tiles(find_contamination(docs, benchmark)) == expected
    assert any(len(tiles) > 1 for tiles in expected.values()) and any(
        tiles_by_pair[pair] for pair in tiles_by_pair.keys() - expected
    )


def test_detects_distant_reordered_segments_in_long_text(spark):
    first = generate_text("first", 8, "de")
    second = generate_text("second", 9, "de")
    docs, _ = make_dirty_documents(
        spark,
        [
            f"{second} {generate_text('long', 50_000)} “{first}”",
            first,
            " ".join([first] * 3),
        ],
    )
    benchmark = make_df(spark, [(None, f"{first}. {second}")], BENCHMARK_SCHEMA)
    assert collect_tiles(find_contamination(docs, benchmark)) == {
        (-2, None): [(0, 50_009, 8), (8, 0, 9)]
    }


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(
        make_empty_documents(spark),
        make_df(spark, [(1, generate_text(1, 9))], BENCHMARK_SCHEMA),
    ).isEmpty()
    docs, texts_by_id = make_dirty_documents(spark, [generate_text(1, 9)])
    clean_docs = drop_contaminated(docs, make_df(spark, [], BENCHMARK_SCHEMA))
    assert (
        clean_docs.columns == docs.columns
        and dict(collect_sorted_rows(clean_docs.select("doc_id", "text")))
        == texts_by_id
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    folder = data_dir("sf0.01")
    items = [
        " ".join(tokens(text))
        for (text,) in collect_sorted_rows(
            read_table(spark, folder, "benchmark").select("text")
        )
    ]
    texts = collect_sorted_rows(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    expected = {
        doc_id: any(map(" ".join(tokens(text)).count, items)) for doc_id, text in texts
    }
    rows = collect_by_id(queries.benchmark_contamination(spark, folder))
    assert {
        doc_id: row["contaminated"] for doc_id, row in rows.items()
    } == expected and any(expected.values())
