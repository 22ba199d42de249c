"""Archive web pages as WARC transactions and reassemble WARC records into captures.

A capture is a response or revisit record plus its companion request and metadata records. The records
reference each other through ``WARC-Concurrent-To`` and may appear in any order, across any files.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.rows import deduplicate_by_id
from forecourt.llm.warc import format_header_fields, build_warc_record, write_warc
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.operators.skew import skew_safe_join, join_many_to_one
from forecourt.storage import OwnedFolder, materialize

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_CONTENT_COLUMNS = ("record_id", "archive", "start_line", "fields", "payload")


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write a request, a response and a metadata record for each page (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` stores the payload and the others get
    a revisit record instead of a response. A missing URL becomes ``urn:page:<id>``, and whitespace in
    URLs is percent-encoded. IDs are handled by :func:`~forecourt.llm.rows.deduplicate_by_id`.
    Empty input writes no files.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = ensure_min_parallelism(pages).withColumn("html", coalesce("html", lit("")))
    with OwnedFolder.fresh(pages.sparkSession, "revisits") as scratch:
        large_pages = pages.filter(octet_length("html") >= min_revisit_bytes)
        digests = scratch.materialize(
            large_pages.select("page_id", unhex(sha2("html", 256)).alias("digest"))
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("copies")
        )
        duplicates = join_many_to_one(
            digests, digest_groups.filter("copies > 1"), ["digest"], "inner"
        )
        revisits = scratch.materialize(
            duplicates.filter("page_id != original").select("page_id", "original")
        )
        write_warc(
            _build_capture_records(
                pages.join(revisits, "page_id", "left"), captured_at
            ),
            folder,
        )


def _build_capture_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build three WARC records per page. The request and metadata records reference the response."""
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_record_id(role: str, id_column: str = "page_id") -> Column:
        digest = md5(concat(lit(f"{date}/{role}/"), id_column))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(
        warc_type: Column | str, role: str, fields: dict, block: Column
    ) -> Column:
        common_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": col(role),
            "WARC-Date": date,
        }
        return build_warc_record(
            {**common_fields, "WARC-Target-URI": col("url"), **fields}, block
        )

    def format_http_head(start_line: Column, fields: dict) -> Column:
        return concat(
            start_line, lit("\r\n"), format_header_fields(fields), lit("\r\n")
        )

    url = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        " \t\r\n",
        col("url"),
    )
    pages = pages.withColumns(
        {"url": coalesce(nullif(url, lit("")), concat(lit("urn:page:"), "page_id"))}
        | {role: build_record_id(role) for role in ("request", "reply", "metadata")}
    )
    host, path = (
        regexp_extract("url", r"^[^:/?#]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    is_revisit = isnotnull("original")

    request_fields = {
        "WARC-Concurrent-To": col("reply"),
        "Content-Type": "application/http;msgtype=request",
    }
    request = format_http_head(
        concat(lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    response_fields = {
        "WARC-Payload-Digest": concat(lit("sha256:"), sha2("html", 256)),
        "WARC-Refers-To": build_record_id("reply", "original"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http;msgtype=response",
    }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html").cast("string"),
    }
    response = concat(
        format_http_head(lit("HTTP/1.1 200 OK"), headers),
        when(is_revisit, "").otherwise(col("html")),
    )
    metadata_fields = {
        "WARC-Concurrent-To": col("reply"),
        "Content-Type": "application/warc-fields",
    }
    records = [
        build_record("request", "request", request_fields, request),
        build_record(
            when(is_revisit, "revisit").otherwise("response"),
            "reply",
            response_fields,
            response,
        ),
        build_record(
            "metadata",
            "metadata",
            metadata_fields,
            format_header_fields({PAGE_ID_FIELD: col("page_id").cast("string")}),
        ),
    ]
    return pages.select(explode(array(*records)))


def assemble_captures(records: DataFrame, records_per_row: int = 1_024) -> DataFrame:
    """Group the output of :func:`~forecourt.llm.warc.read_warc` into one nested row per capture.

    A request or metadata record is assigned to the response it is directly linked to, in either
    direction, falling back to the response of a linked record. Ties go to the lowest record ID. An
    unmatched record becomes its own capture, with a null ``response``. Records are deduplicated by
    ID. Records without an ID and records of other types are dropped.

    Returns ``capture_id``, ``target_uri``, ``captured_at``, the ``response`` record, the ``requests``
    and ``metadata`` arrays sorted by record ID, and ``part``, which is normally 0. A faulty crawler can
    link any number of records to one response, so captures with more than ``records_per_row`` of them are
    split into parts of about that size without losing records. Only part 0 contains the ``response``.
    """
    if records_per_row < 1:
        raise ValueError("A row must have room for at least one record")
    records = records.filter(
        col("warc_type").isin(*_RESPONSE_TYPES, *_COMPANION_TYPES)
    ).drop("header")
    records = deduplicate_by_id(materialize(records), "record_id", "archive")
    responses, companions = (
        records.filter(col("warc_type").isin(*types))
        for types in (_RESPONSE_TYPES, _COMPANION_TYPES)
    )

    assigned = _with_capture_ids(
        companions.select(
            "warc_type", "target_uri", "date", "concurrent_to", *_CONTENT_COLUMNS
        ),
        responses,
    )
    part_counts = assigned.groupBy("capture_id").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    with_part_counts = join_many_to_one(
        assigned, materialize(part_counts.filter("parts > 1")), ["capture_id"]
    )
    part = coalesce(pmod(xxhash64("record_id"), "parts").cast("int"), lit(0)).alias(
        "part"
    )

    def collect_records(warc_type: str) -> Column:
        collected = collect_list(
            when(col("warc_type") == warc_type, struct(*_CONTENT_COLUMNS))
        )
        return array_sort(
            collected,
            lambda left, right: when(
                left["record_id"] < right["record_id"], -1
            ).otherwise(1),
        )

    grouped_companions = with_part_counts.groupBy("capture_id", part).agg(
        F.min("target_uri").alias("asked_uri"),
        F.min("date").alias("asked_date"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    response = struct(
        "warc_type", "refers_to", *_CONTENT_COLUMNS, "payload_bytes", "payload_digest"
    )
    return (
        responses.withColumns({"capture_id": col("record_id"), "part": lit(0)})
        .join(grouped_companions, ["capture_id", "part"], "full")
        .select(
            "capture_id",
            coalesce("target_uri", "asked_uri").alias("target_uri"),
            coalesce("date", "asked_date").try_cast("timestamp").alias("captured_at"),
            when(isnotnull("record_id"), response).alias("response"),
            *(coalesce(name, array()).alias(name) for name in ("requests", "metadata")),
            "part",
        )
    )


def _with_capture_ids(companions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``capture_id`` to request and metadata records by resolving their links, and materialize the result."""

    def explode_links(records: DataFrame) -> DataFrame:
        return records.select("record_id", explode("concurrent_to").alias("other"))

    with OwnedFolder.fresh(companions.sparkSession, "links") as scratch:
        response_ids = responses.select(
            col("record_id").alias("other"), lit(True).alias("is_reply")
        )
        links = scratch.materialize(
            join_many_to_one(explode_links(companions), response_ids, ["other"])
        )
        reverse_links = explode_links(responses).toDF("other", "record_id")
        response_links = (
            links.filter("is_reply").drop("is_reply").unionByName(reverse_links)
        )
        direct = response_links.groupBy("record_id").agg(F.min("other").alias("direct"))

        bidirectional = stack(lit(2), "record_id", "other", "other", "record_id").alias(
            "record_id", "other"
        )
        companion_links = scratch.materialize(
            links.filter(isnull("is_reply")).select(bidirectional)
        )
        indirect = skew_safe_join(
            companion_links, direct.toDF("other", "direct"), ["other"]
        )
        indirect = indirect.groupBy("record_id").agg(F.min("direct").alias("indirect"))

        linked = companions.join(direct, "record_id", "left").join(
            indirect, "record_id", "left"
        )
        assigned = linked.withColumn(
            "capture_id", coalesce("direct", "indirect", "record_id")
        )
        return materialize(assigned.drop("direct", "indirect", "concurrent_to"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the full row of the capture that a revisit refers to, or null if there is no match."""
    captures = materialize(captures.drop("original"))
    keyed_captures = captures.withColumn("wanted", col("response.refers_to"))
    revisits = keyed_captures.filter(isnotnull("wanted"))
    with_response = captures.filter(isnotnull("response"))
    originals = with_response.select(
        col("capture_id").alias("wanted"), struct("*").alias("original")
    )
    resolved = join_many_to_one(revisits, originals, ["wanted"])
    return (
        keyed_captures.filter(isnull("wanted"))
        .unionByName(resolved, allowMissingColumns=True)
        .drop("wanted")
    )
