"""Read parts of CSV files on the executors: a file's first record, and record-aligned byte ranges.

This module only finds record boundaries; Spark parses the fields. A quote opens a quoted field only as
the field's first character, and the field then runs to the next quote that is not doubled.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import storage
from forecourt.functions.delimited import DELIMITERS

# Serialize this module's functions with the tasks, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions that Spark decompresses: those Arrow also recognizes, and those only Hadoop does.
ARROW_CODECS = (".gz", ".bz2", ".zst")
HADOOP_CODECS = (".snappy", ".deflate", ".lz4", ".gzip", ".zstd")

_READ_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_MAX_RECORD_BYTES = 256 << 20


@dataclass(frozen=True)
class LandedFolder:
    """A folder on an Arrow filesystem, which gives tasks random access to its files."""

    uri: str
    store: fs.FileSystem
    root: str

    def path_of(self, file_path: str) -> str:
        """Convert Spark's ``_metadata.file_path`` to a path on the Arrow filesystem."""
        return self.root + unquote(file_path).replace(":///", ":/", 1)[len(self.uri) :]


def open_folder(listing: DataFrame, folder: str) -> LandedFolder | None:
    """Open the listed folder with Arrow; return ``None`` if only Hadoop supports the filesystem or a file's codec."""
    hadoop_codec_pattern = rf"(?:{'|'.join(map(re.escape, HADOOP_CODECS))})\z"
    if not listing.filter(
        col("_metadata.file_name").rlike(hadoop_codec_pattern)
    ).isEmpty():
        return None
    uri = storage.qualify_path(listing.sparkSession, folder)
    fs_and_root = storage.get_arrow_filesystem(uri)
    return fs_and_root and LandedFolder(uri, *fs_and_root)


def _record_pattern(delimiters: str) -> re.Pattern[bytes]:
    """Compile a regex for a record and its optional line ending. An unclosed quote runs to the end of the input."""
    opening_quote = f'(?<![^{delimiters}\\n])"'
    return re.compile(
        f'((?:[^"\\n]++|{opening_quote}(?:[^"]++|"")*+"?|")*+)(\\n?)'.encode()
    )


def _read_first_record(
    file: pa.NativeFile, pattern: re.Pattern[bytes]
) -> tuple[bytes | None, int]:
    """Return the first record, skipping empty lines, and the offset after it."""
    buffer = b""
    while True:
        buffer += (chunk := file.read(max(len(buffer), _READ_BYTES)))
        text = buffer.removeprefix(BOM_UTF8)
        first = next(
            (
                record
                for record in pattern.finditer(text)
                if record[1] not in (b"", b"\r")
            ),
            None,
        )
        if not chunk or (first and first[2]):
            return (
                (first[1], len(buffer) - len(text) + first.end())
                if first
                else (None, len(buffer))
            )


def read_first_records(files: DataFrame, folder: LandedFolder) -> DataFrame:
    """Add the first ``record`` of each ``file`` (null if it has none), reading only as much of the file as needed."""
    pattern = _record_pattern("".join(DELIMITERS.values()))

    def add_first_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for name in batch["file"].to_pylist():
                with folder.store.open_input_stream(folder.path_of(name)) as file:
                    record, _ = _read_first_record(file, pattern)
                records.append(record and record.decode(errors="replace"))
            yield batch.append_column("record", pa.array(records, pa.string()))

    return files.mapInArrow(
        add_first_records, f"{files.schema.toNullable().toDDL()}, record string"
    )


def read_records(
    spark: SparkSession,
    folder: LandedFolder,
    sizes: Mapping[str, int],
    delimiter: str,
    header: bool,
    task_bytes: int,
) -> DataFrame:
    """Read the raw text of each non-header ``record`` of the files in ``sizes``, including its line ending.

    A file larger than ``task_bytes`` is split across tasks, unless it is compressed.
    """
    pattern = _record_pattern(delimiter)
    large_files = {
        name: size
        for name, size in sizes.items()
        if size > task_bytes and not name.endswith(ARROW_CODECS)
    }
    ranges = (
        _compute_record_ranges(spark, folder, large_files, pattern, header, task_bytes)
        if large_files
        else []
    )
    ranges += [(name, None, None) for name in sizes if name not in large_files]

    def read_range(name: str, start: int | None, end: int | None) -> Iterator[dict]:
        path = folder.path_of(name)
        if start is not None:
            with folder.store.open_input_file(path) as file:
                yield from _iter_record_batches(
                    file.get_stream(start, end - start), pattern
                )
            return
        with folder.store.open_input_stream(
            path
        ) as header_stream, folder.store.open_input_stream(path) as file:
            file.read(_find_data_offset(header_stream, pattern, header))
            yield from _iter_record_batches(file, pattern)

    num_tasks = max(
        spark.sparkContext.defaultParallelism, sum(sizes.values()) // task_bytes
    )
    return _map_ranges(spark, ranges, num_tasks, read_range, "record string")


def _find_data_offset(
    file: pa.NativeFile, pattern: re.Pattern[bytes], header: bool
) -> int:
    return (
        _read_first_record(file, pattern)[1]
        if header
        else len(BOM_UTF8) * (file.read(len(BOM_UTF8)) == BOM_UTF8)
    )


def _iter_record_batches(
    file: pa.NativeFile, pattern: re.Pattern[bytes]
) -> Iterator[dict]:
    buffer, chunk = b"", True
    while chunk:
        buffer += (chunk := file.read(max(len(buffer), _BATCH_BYTES)))
        complete_records = [
            record for record in pattern.finditer(buffer) if record[2] or not chunk
        ]
        yield {
            "record": pa.array(
                [record[0].decode(errors="replace") for record in complete_records],
                pa.string(),
            )
        }
        if (
            len(
                buffer := buffer[
                    complete_records[-1].end() if complete_records else 0 :
                ]
            )
            > _MAX_RECORD_BYTES
        ):
            raise ValueError("A CSV record is over 256 MB long; is a quote left open?")


def _compute_record_ranges(
    spark: SparkSession,
    folder: LandedFolder,
    sizes: Mapping[str, int],
    pattern: re.Pattern[bytes],
    header: bool,
    step: int,
) -> list[tuple[str, int, int]]:
    """Split files into record-aligned ranges of about ``step`` bytes.

    Whether a range starts inside a quoted field depends on all preceding bytes, so the ranges are first
    scanned in parallel under both quote states. Chaining the results, a few numbers per range, then gives
    the record start offsets. No file content is shuffled or stored.
    """

    def scan_quote_states(name: str, start: int, end: int) -> Iterator[dict]:
        with folder.store.open_input_file(folder.path_of(name)) as file:
            offset = (
                _find_line_start(file, start)
                if start
                else _find_data_offset(file, pattern, header=False)
            )
            lines = file.read_at(max(_find_line_start(file, end) - offset, 0), offset)
            file.seek(0)
            data_start = offset if start else _find_data_offset(file, pattern, header)
        unquoted, quoted = (
            _find_record_ends(pattern, prefix, lines, offset) for prefix in (b"", b'"')
        )
        yield {
            "file": [name],
            "start": [start],
            "next_record": [[data_start, quoted[0] if quoted else None]],
            "ends_inside": [
                [
                    max(ends, default=-1) < offset + len(lines)
                    for ends in ([offset, *unquoted], quoted)
                ]
            ],
        }

    splits = [
        (name, pos, min(pos + step, size))
        for name, size in sizes.items()
        for pos in range(0, size, step)
    ]
    scan_schema = (
        "file string, start long, next_record array<long>, ends_inside array<boolean>"
    )
    scans = sorted(
        _map_ranges(
            spark, splits, len(splits), scan_quote_states, scan_schema
        ).collect()
    )
    ranges = []
    for name, file_scans in groupby(scans, lambda row: row.file):
        starts, in_quotes = [], False
        for row in file_scans:
            starts.append(row.next_record[in_quotes])
            in_quotes = row.ends_inside[in_quotes]
        boundaries = {max(start, starts[0]) for start in starts if start is not None}
        ranges += [
            (name, *bounds) for bounds in pairwise(sorted({*boundaries, sizes[name]}))
        ]
    return ranges


def _map_ranges(
    spark: SparkSession,
    ranges: list[tuple],
    num_tasks: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from map(pa.record_batch, func(*ranges[index]))

    return spark.range(
        0, len(ranges), 1, max(min(len(ranges), num_tasks), 1)
    ).mapInArrow(map_partition, schema)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset`` (must be positive), or the file size if there is none."""
    for pos in range(offset - 1, file.size(), _READ_BYTES):
        if (newline_index := file.read_at(_READ_BYTES, pos).find(b"\n")) >= 0:
            return pos + newline_index + 1
    return file.size()


def _find_record_ends(
    pattern: re.Pattern[bytes], prefix: bytes, lines: bytes, offset: int
) -> list[int]:
    return [
        offset + record.end() - len(prefix)
        for record in pattern.finditer(prefix + lines)
        if record[2]
    ]
