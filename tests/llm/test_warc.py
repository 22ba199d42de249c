"""Tests for lossless WARC round trips and capture assembly from the record layouts other crawlers use."""

import gzip
import hashlib
from itertools import chain

import duckdb
import pytest

from forecourt.llm import queries, queries_sql
from forecourt.llm.captures import (
    PAGE_ID_FIELD,
    archive_pages,
    assemble_captures,
    resolve_revisits,
)
from forecourt.llm.warc import read_warc, write_warc
from forecourt.session import scoped_settings
from tests.helpers import assert_rows_equal, parse_utc, data_dir, make_df, write_files
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIMESTAMP = parse_utc("2025-07-04 12:00")


def record(
    warc_type: str, record_id: str, *concurrent_to: str, block: str = ""
) -> bytes:
    link_headers = "".join(
        f"warc-concurrent-to:\r\n  <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_pages_round_trip_byte_for_byte(spark, as_if_large, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0\n\n"
    originals = {
        1: "é" * 50,
        2: "x" * 99,
        3: "x" * 99,
        4: None,
        5: "",
        6: warc_like_payload,
        7: generate_text("long", 300_000, "fr"),
    }
    duplicates = dict.fromkeys(range(10, 60), originals[1])
    rows = [
        (page_id, f"https://example.org/{page_id}?q#top", html)
        for page_id, html in (duplicates | originals).items()
    ]
    originals |= {8: "a", 9: "b"}
    rows += [
        (8, None, "a"),
        (9, "http://example.org/a b\r\nWARC-Type: forged", "b"),
        (None, "u", "no id"),
        rows[0],
    ]
    archive_dir = str(tmp_path / "crawl of 100%")
    archive_pages(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
        archive_dir,
        CRAWL_TIMESTAMP,
    )

    captures = resolve_revisits(
        assemble_captures(read_warc(spark, archive_dir))
    ).collect()
    by_page = {
        int(capture.metadata[0].fields[PAGE_ID_FIELD]): capture for capture in captures
    }
    assert len(captures) == len(by_page) == len(originals | duplicates)
    for page_id, html in originals.items():
        response = by_page[page_id].response
        payload = (html or "").encode()
        assert (response.warc_type, response.payload, by_page[page_id].original) == (
            "response",
            payload,
            None,
        )
        assert (response.payload_bytes, response.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    for page_id in duplicates:
        response = by_page[page_id].response
        original = by_page[page_id].original
        assert (response.warc_type, response.payload, original.response) == (
            "revisit",
            b"",
            by_page[1].response,
        )
    (request,) = by_page[2].requests
    assert (request.start_line, request.fields) == (
        "GET /2?q HTTP/1.1",
        {"host": "example.org"},
    )
    assert by_page[8].target_uri == "urn:page:8" and by_page[9].target_uri.endswith(
        "a%20b%0D%0AWARC-Type:%20forged"
    )
    assert by_page[1].captured_at.timestamp() == CRAWL_TIMESTAMP.timestamp()
    with pytest.raises(FileExistsError):
        archive_pages(make_df(spark, [], PAGES_SCHEMA), archive_dir, CRAWL_TIMESTAMP)


def test_resolves_links_in_both_directions_across_files_and_via_requests(
    spark, tmp_path
):
    first = [
        record("warcinfo", "info"),
        record("request", "a-ask"),
        record("metadata", "a-note", "a-ask"),
    ]
    first += [
        record("request", "b-ask", "b"),
        record("request", "lost", "missing"),
        record("response", "c"),
    ]
    second = [
        record("response", "a", "a-ask"),
        record("response", "b", "b-ask"),
        record("response", "c"),
    ]
    second += [
        record("metadata", "b-note2", "b-ask", "b"),
        record("metadata", "b-note1", "b"),
    ]
    files = {
        "1.warc": b"".join(first),
        "more/2.warc.gz": gzip.compress(b"".join(second)),
        "notes.txt": "no archive",
    }
    captures = assemble_captures(read_warc(spark, write_files(tmp_path, files)))
    actual = captures.select(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("<a>", "<a>", ["<a-ask>"], ["<a-note>"]),
        ("<b>", "<b>", ["<b-ask>"], ["<b-note1>", "<b-note2>"]),
        ("<c>", "<c>", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


def test_skewed_capture_is_split_across_rows_without_losing_records(
    spark, as_if_large, tmp_path
):
    request_ids, metadata_ids = (
        [f"{prefix}{n}" for n in range(300)] for prefix in ("ask", "note")
    )
    records = [
        record("response", "hot"),
        record("response", "calm"),
        record("request", "calm-ask", "calm"),
    ]
    records += [record("request", record_id, "hot") for record_id in request_ids] + [
        record("metadata", record_id, "ask0") for record_id in metadata_ids
    ]
    records.append(
        record("revisit", "again").replace(
            b"Content-Length", b"WARC-Refers-To: <hot>\r\nContent-Length"
        )
    )
    archive = with_conflicting_columns(
        read_warc(spark, write_files(tmp_path, {"1.warc": b"".join(records)}))
    )

    captures = resolve_revisits(assemble_captures(archive, records_per_row=50)).orderBy(
        "capture_id", "part"
    )
    revisit, small_capture, *skewed_parts = captures.collect()
    assert [(row.part, bool(row.response)) for row in skewed_parts] == [
        (part, part == 0) for part in range(12)
    ]
    member_ids = [
        [member.record_id[1:-1] for member in row.requests + row.metadata]
        for row in skewed_parts
    ]
    assert (
        sorted(chain(*member_ids)) == sorted(request_ids + metadata_ids)
        and max(map(len, member_ids)) < 100
    )
    assert (
        small_capture.part,
        len(small_capture.requests),
        revisit.original.response,
    ) == (0, 1, skewed_parts[0].response)


def test_archives_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    payloads = {"<a>": b"\xff\0\r\n\n", "<b>": b"", "<c>": b"plain"}
    records = [
        record("resource", record_id[1], block="#" * len(payload))
        for record_id, payload in payloads.items()
    ]
    records = [
        template.replace(b"#" * len(payload), payload)
        for template, payload in zip(records, payloads.values(), strict=True)
    ]
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.archives.link./mounted": tmp_path.as_uri()}
    ):
        write_warc(
            make_df(spark, zip(records), "bytes binary").coalesce(1),
            "viewfs://archives/mounted/crawl",
        )
        write_files(
            tmp_path,
            {"crawl/other.warc": record("resource", "d", block="uncompressed")},
        )
        actual = read_warc(spark, "viewfs://archives/mounted/crawl").select(
            "record_id", "payload"
        )
        assert_rows_equal(actual, [*payloads.items(), ("<d>", b"uncompressed")])
    (part_file,) = (tmp_path / "crawl").glob("part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"".join(records)


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the record in the middle of its block.
    archive_dir = write_files(
        tmp_path, {"1.warc": record("response", "a", block="whole block")[:-9]}
    )
    with pytest.raises(Exception, match="ends inside one"):
        read_warc(spark, archive_dir).collect()


def test_empty_input_returns_empty_result(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path), CRAWL_TIMESTAMP)
    assert resolve_revisits(
        assemble_captures(read_warc(spark, str(tmp_path)))
    ).isEmpty()


def test_warc_captures_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = duckdb.read_parquet(f"{input_dir}/pages.parquet").query(
        "pages", queries_sql.PAGE_PAYLOADS
    )
    assert_rows_equal(
        queries.warc_captures(spark, input_dir).select(*expected.columns),
        expected.fetchall(),
    )
