"""Row tag detection for folders of XML files."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from forecourt.sources.csv_ranges import open_folder
from forecourt.sources.landed_files import LANDING_READ_OPTIONS, filter_data_files

# Pickle this module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_BYTES = 1 << 20


def detect_row_tag(listing: DataFrame, folder: str) -> str:
    """Return the tag shared by the root elements' children in all listed files. Raises if there are several.

    Tasks stream the files in bounded memory, but load each one whole if only Hadoop supports the filesystem or codec.
    """
    if arrow_folder := open_folder(listing, folder):
        files = filter_data_files(listing, folder).select("_metadata.file_path")
    else:
        files = filter_data_files(
            listing.sparkSession.read.options(**LANDING_READ_OPTIONS).text(
                folder, wholetext=True
            ),
            folder,
        )

    def read_chunks(file: pa.StringScalar) -> Iterator[bytes]:
        if not arrow_folder:
            yield file.as_buffer().to_pybytes()
            return
        with arrow_folder.store.open_input_stream(
            arrow_folder.path_of(file.as_py())
        ) as stream:
            yield from iter(partial(stream.read, _READ_BYTES), b"")

    def scan_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        child_tags = {
            tag
            for batch in batches
            for file in batch[0]
            for tag in _get_root_child_tags(read_chunks(file))
        }
        yield pa.record_batch([pa.array(child_tags, pa.string())], ["tag"])

    tags = sorted(
        row.tag for row in files.mapInArrow(scan_tags, "tag string").distinct().take(2)
    )
    if len(tags) > 1:
        raise ValueError(
            f"The XML files in {folder} have both <{tags[0]}> and <{tags[1]}> elements; name the row_tag"
        )
    return tags[0] if tags else "ROW"


def _get_root_child_tags(chunks: Iterable[bytes]) -> set[str]:
    """Return the tags of the root element's direct children, or an empty set for a blank document."""
    child_tags = set()
    open_elements = []
    started = False

    def handle_start_element(tag: str, _attributes: dict) -> None:
        if len(open_elements) == 1:
            child_tags.add(tag)
        open_elements.append(tag)

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _tag: open_elements.pop(),
    )
    for chunk in chunks:
        # Expat rejects whitespace before the XML declaration, whereas Spark's reader accepts it.
        if text := chunk if started else chunk.lstrip():
            parser.Parse(text)
            started = True
    if started:
        parser.Parse(b"", True)
    return child_tags
