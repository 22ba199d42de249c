"""Deduplicate runs of lines, such as menus, footers and licence blocks, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.rows import deduplicate_by_id
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.operators.skew import join_many_to_one
from forecourt.storage import OwnedFolder, materialize

_TRIM_CHARS = " \t\r\f\v"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows of ``window_lines`` consecutive lines from ``text``, keeping the first occurrence.

    Lines are split on LF and trimmed for comparison. Blank lines are skipped, and removed only if they
    fall inside a removed window. Occurrences are ordered by ``doc_id``, then by line number. Windows
    overlap, are computed on the original input, and are compared by 128-bit hash.

    Returns the columns of ``docs`` with the cleaned ``text``, plus ``n_lines``, ``n_removed`` and
    ``removed_spans``, the maximal removed line ranges (zero-based, end-exclusive). Texts with too few
    lines are unchanged, null texts have zero lines, and texts with every line removed become empty.
    IDs are handled by :func:`~forecourt.llm.rows.deduplicate_by_id`. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    with OwnedFolder.fresh(docs.sparkSession, "lines") as scratch:
        windows = scratch.materialize(
            _windows(
                ensure_min_parallelism(docs.select("doc_id", "text")), window_lines
            )
        )
        position = struct("doc_id", "start")
        window_stats = windows.groupBy("high", "low").agg(
            F.min(position).alias("first"), count("*").alias("count")
        )
        repeated_hashes = scratch.materialize(
            window_stats.filter("count > 1").drop("count")
        )
        duplicates = join_many_to_one(
            windows, repeated_hashes, ["high", "low"], "inner"
        ).filter(position != col("first"))
        duplicates_by_doc = duplicates.groupBy("doc_id").agg(
            sort_array(collect_list(struct("start", "end"))).alias("windows")
        )
        removals = materialize(
            duplicates_by_doc.select(
                "doc_id", _merge_windows(col("windows")).alias("spans")
            )
        )

    joined = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    split_docs = joined.withColumns(
        {
            "lines": _split_lines("row.text"),
            "spans": coalesce("spans", array().cast(_SPANS_TYPE)),
        }
    )
    cleaned_row = (
        col("row")
        .withField(
            "text",
            when(size("spans") == 0, col("row.text")).otherwise(
                _remove_spans(col("spans"))
            ),
        )
        .withField("n_lines", coalesce(array_size("lines"), lit(0)))
        .withField(
            "n_removed",
            aggregate(
                "spans", lit(0), lambda total, span: total + span["end"] - span["start"]
            ),
        )
        .withField("removed_spans", col("spans"))
    )
    return split_docs.select(cleaned_row.alias("row")).select("row.*")


def _split_lines(text_column: str) -> Column:
    return split(text_column, "\n")


def _windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window: ``doc_id``, ``start`` and ``end`` lines, and ``high`` and ``low`` hash halves."""

    def build_line_entry(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(_TRIM_CHARS)).alias("line"), line_number.alias("number")
        )

    def build_window(_line: Column, start_index: Column) -> Column:
        entries = [get("lines", start_index + offset) for offset in range(window_lines)]
        content = concat_ws("\n", *(entry["line"] for entry in entries))
        return struct(
            entries[0]["number"].alias("start"),
            (entries[-1]["number"] + 1).alias("end"),
            xxhash64(lit(1), content).alias("high"),
            xxhash64(lit(2), content).alias("low"),
        )

    non_blank_lines = F.filter(
        transform(_split_lines("text"), build_line_entry),
        lambda entry: entry["line"] != "",
    )
    start_lines = F.slice(
        "lines", 1, greatest(size("lines") - (window_lines - 1), lit(0))
    )
    return texts.select("doc_id", non_blank_lines.alias("lines")).select(
        "doc_id", inline(transform(start_lines, build_window))
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows into maximal spans. All have the same non-blank line count, so their ends are sorted too."""
    first_windows = F.filter(
        windows,
        lambda window, i: coalesce(
            get(windows, i - 1)["end"] < window["start"], lit(True)
        ),
    )
    last_windows = F.filter(
        windows,
        lambda window, i: coalesce(
            window["end"] < get(windows, i + 1)["start"], lit(True)
        ),
    )
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: struct(first["start"], last["end"]),
    ).cast(_SPANS_TYPE)


def _remove_spans(spans: Column) -> Column:
    """Join the ``lines`` outside the spans into a single string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size("lines"))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
