"""Reading and writing web archives in the WARC format (ISO 28500), one file per task.

Tasks stream the files through Arrow, in bounded memory. Filesystems that only Hadoop supports fall back
to Spark's text writer and binaryFile reader, which loads each compressed file fully into task memory.
"""

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, octet_length, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import storage

RECORD_SCHEMA = """
    archive string, warc_type string, record_id string, date string, target_uri string, concurrent_to array<string>,
    refers_to string, header string, start_line string, fields map<string, string>, payload binary,
    payload_bytes long, payload_digest string
"""

_CRLF = "\r\n"
_GZIP_WBITS = 31
_BATCH_BYTES = 8 << 20
_RECORDS_PER_TEXT_FILE = 10_000
_ARCHIVE_GLOB = "{*.warc,*.warc.gz,part-*.txt.gz}"


def format_header_fields(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line. Values must not contain line breaks."""
    lines = (
        concat(lit(f"{name}: "), lit(value), lit(_CRLF))
        for name, value in fields.items()
    )
    return concat_ws("", *lines)


def build_warc_record(fields: Mapping[str, Column | str], block: Column) -> Column:
    """Serialize header fields and a text or binary content block as a binary WARC record."""
    header = format_header_fields(
        {**fields, "Content-Length": octet_length(block).cast("string")}
    )
    parts = (concat(lit(f"WARC/1.1{_CRLF}"), header, lit(_CRLF)), block, lit(_CRLF * 2))
    return concat(*(part.cast("binary") for part in parts))


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write single-column ``records`` (see :func:`build_warc_record`) as ``.warc.gz`` files.

    ``output_dir`` must be new or empty. Each record is a separate gzip member, as replay tools expect.
    Each task writes to a hidden temporary file and renames it on completion, so retries are idempotent.
    If Arrow does not support the filesystem, each file is one gzip member and is named ``part-*.txt.gz``.
    """
    spark = records.sparkSession
    if storage.has_data_files(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    storage.make_folder(spark, output_dir)
    if not (
        arrow_location := storage.get_arrow_filesystem(
            storage.qualify_path(spark, output_dir)
        )
    ):
        _write_as_text(records, output_dir)
        return
    filesystem, root = arrow_location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in chain([first_batch], batches):
                for record in batch[0]:
                    file.write(
                        zlib.compress(record.as_py(), compression_level, _GZIP_WBITS)
                    )
        filesystem.move(
            temp_path, f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield from ()

    records.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    storage.make_empty_file(spark, storage.join_path(output_dir, "_SUCCESS"))


def _write_as_text(records: DataFrame, output_dir: str) -> None:
    # The text writer passes bytes through unchanged and restores each record's trailing CRLF via lineSep.
    trimmed_record = substring("record", 1, F.length("record") - len(_CRLF)).cast(
        "string"
    )
    writer = (
        records.toDF("record")
        .select(trimmed_record)
        .write.option("maxRecordsPerFile", _RECORDS_PER_TEXT_FILE)
    )
    writer.mode("append").text(output_dir, compression="gzip", lineSep=_CRLF)


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read the archives under ``input_dir`` into one :data:`RECORD_SCHEMA` row per record.

    Matches ``.warc`` and ``.warc.gz`` files, and any archive written by :func:`write_warc`.
    For an HTTP message, ``start_line`` and ``fields`` hold its start line and headers, and the payload is
    its raw body; a ``warc-fields`` block also populates ``fields``. Field names are lowercased. The size and
    SHA-256 are computed from the payload as read, even when ``payloads`` is false and that column is null.
    A truncated or non-WARC file fails the job; a directory without archives returns no rows.
    """
    uri = storage.qualify_path(spark, input_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=_ARCHIVE_GLOB
    )
    filesystem, root = storage.get_arrow_filesystem(uri) or (None, None)

    def open_streams(files: pa.RecordBatch) -> Iterator[tuple[str, pa.NativeFile]]:
        for index, path in enumerate(files["path"].to_pylist()):
            if filesystem:
                yield path, filesystem.open_input_stream(root + path[len(uri) :])
            else:
                yield path, pa.input_stream(
                    files["content"][index].as_buffer(),
                    "gzip" if path.endswith(".gz") else None,
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, stream in chain.from_iterable(map(open_streams, batches)):
            with io.BufferedReader(stream, 1 << 20) as file:
                for header, fields, block in _iter_raw_records(file, path):
                    rows.append(
                        _parse_record(header, fields, block, payloads)
                        | {"archive": path}
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(header) + len(block)
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        reader.load(input_dir)
        .select(["path"] if filesystem else ["path", "content"])
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _iter_raw_records(
    file: io.BufferedReader, path: str
) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Yield each record's header text, fields and block. Blocks are read by length, so may contain any bytes."""
    for version_line in file:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {version_line[:40]!r} where a record should start"
            )
        header_lines = []
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            header_lines.append(line)
        fields = _parse_fields(
            header := b"".join(header_lines).decode(errors="replace")
        )
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := file.read(int(length))) < int(length):
            raise ValueError(
                f"{path} has a record without a length, or ends inside one"
            )
        yield header, fields, block


def _parse_fields(text: str) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated names with commas."""
    fields, name = {}, None
    for line in text.split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(
    header: str, fields: dict[str, str], block: bytes, include_payload: bool
) -> dict:
    content_type = fields.get("content-type", "").lower()
    start_line = None
    content_fields = None
    payload = block
    if content_type.startswith("application/http"):
        line_end = (
            b"\r\n" if block[: block.find(b"\n") + 1].endswith(b"\r\n") else b"\n"
        )
        http_head, _, payload = block.partition(line_end * 2)
        start_line, _, http_headers = http_head.decode(errors="replace").partition(
            line_end.decode()
        )
        content_fields = _parse_fields(http_headers)
    elif content_type.startswith("application/warc-fields"):
        content_fields = _parse_fields(block.decode(errors="replace"))
    return {
        "warc_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "target_uri": fields.get("warc-target-uri"),
        "concurrent_to": [
            record_id
            for record_id in fields.get("warc-concurrent-to", "").split(", ")
            if record_id
        ],
        "refers_to": fields.get("warc-refers-to"),
        "header": header,
        "start_line": start_line,
        "fields": content_fields,
        "payload": payload if include_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
