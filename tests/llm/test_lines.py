"""Test line deduplication against a sequential reference implementation."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from forecourt.llm import queries, queries_sql
from forecourt.llm.lines import remove_repeated_lines
from tests.helpers import data_dir
from tests.llm.corpora import collect_by_id, make_empty_documents, make_dirty_documents


def reference_line_dedup(texts: dict, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        nonblank_indices, mask = [
            index for index, line in enumerate(lines) if line.strip()
        ], ["."] * len(lines)
        for indices in zip(
            *(nonblank_indices[offset:] for offset in range(width)), strict=False
        ):
            if (window := tuple(lines[index].strip() for index in indices)) in seen:
                mask[indices[0] : indices[-1] + 1] = "x" * (
                    indices[-1] + 1 - indices[0]
                )
            seen.add(window)
        deduplicated_text = text and "\n".join(
            line for line, flag in zip(lines, mask, strict=True) if flag == "."
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer("x+", "".join(mask))
        ]
        results[doc_id] = deduplicated_text, len(lines), mask.count("x"), spans
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicate_windows_and_keeps_first_occurrence(
    spark, as_if_large, width
):
    rng = random.Random(6)
    choices = ["", " ", "menu", " menu\r", "é", *"abcdef"]
    texts = ["\n".join(rng.choices(choices, k=rng.randint(1, 14))) for _ in range(120)]
    footers = [f"own {n}\nall\nrights\nreserved" for n in range(50)]
    long_text = "\n".join(f"line {n % 20_000}" for n in range(30_000))
    docs, texts_by_id = make_dirty_documents(
        spark, [*texts, *footers, "all\nrights\nreserved", "x\n" * 9, long_text]
    )
    result = remove_repeated_lines(docs, width)
    assert result.columns == [*docs.columns, "n_lines", "n_removed", "removed_spans"]
    actual = collect_by_id(
        result.filter("spans = 'mine'").select(
            "doc_id", "text", "n_lines", "n_removed", "removed_spans"
        )
    )
    assert {
        doc_id: tuple(row.values())[1:] for doc_id, row in actual.items()
    } == reference_line_dedup(texts_by_id, width)


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(make_empty_documents(spark)).isEmpty()


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    documents = duckdb.read_parquet(f"{folder}/documents.parquet")
    expected = pa.table(
        documents.query("documents", queries_sql.TEXTS_WITHOUT_REPEATED_LINES).arrow()
    ).to_pylist()
    assert collect_by_id(queries.repeated_lines_removed(spark, folder)) == {
        row["doc_id"]: row for row in expected
    }
    assert any(0 < row["n_removed"] < row["n_lines"] for row in expected)
