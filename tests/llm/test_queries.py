"""The ready-made corpus queries on empty tables, and on tables of nulls and repeated rows."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.session import run_concurrently
from tests.helpers import make_arrow_table
from tests.llm.corpora import DOCUMENTS_SCHEMA

INPUT_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

# Each query's leading columns, and its number of rows when every table is one null row and id 50 twice.
EXPECTED_OUTPUTS = {
    queries.curriculum_mix: (
        "doc_id long, size long, source_size long, target double, taken long",
        1,
    ),
    queries.embedding_neighbours: (
        "query_id long, rank int, vec_id long, score double",
        0,
    ),
    queries.warc_captures: (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
        1,
    ),
    queries.simhash_components: (
        "doc_id long, fingerprint string, component_id long",
        1,
    ),
    queries.shuffled_shards: (
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
        3,
    ),
    queries.language_predictions: (
        "doc_id long, held_out boolean, lang_pred string, score double",
        3,
    ),
    queries.repeated_lines_removed: (
        "doc_id long, text string, n_lines int, n_removed int",
        1,
    ),
    queries.secret_findings: (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        1,
    ),
    queries.repeated_passages_removed: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        1,
    ),
    queries.benchmark_contamination: (
        "doc_id long, contaminated boolean, coverage double",
        1,
    ),
}


@pytest.mark.parametrize("rows", [[], [(None,), (50,), (50,)]], ids=["empty", "nulls"])
def test_every_query_keeps_its_columns(spark, tmp_path, rows):
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(make_arrow_table(rows, schema), tmp_path / f"{table}.parquet")

    def check(query, leading, count):
        result = query(spark, str(tmp_path)).toArrow()
        expected = make_arrow_table([], leading).schema
        columns = result.select(range(len(expected))).schema
        assert (columns.names, columns.types) == (
            expected.names,
            expected.types,
        ), query.__name__
        assert result.num_rows == (count if rows else 0), query.__name__

    run_concurrently(
        spark,
        [
            partial(check, query, *expected)
            for query, expected in EXPECTED_OUTPUTS.items()
        ],
    )
