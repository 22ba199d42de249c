"""Detect documents that contain benchmark test items, even when fragmented or reordered.

A *seed* is an n-gram of ``min_match`` tokens. Documents and items are joined on shared seeds. Pairs
with enough overlap are tiled (see :mod:`forecourt.llm.tiling`) and flagged based on the fraction of
the item that the tiles cover. The texts are read once and never shuffled.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    HASH_MULTIPLIER,
    folded_code_points,
    concat_ranges,
    find_true_runs,
)
from forecourt.llm.rows import select_doc_texts, exclude_ids
from forecourt.llm.tiling import Tile, greedy_string_tiling, karp_rabin_hashes
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.operators.skew import skew_safe_join, join_many_to_one
from forecourt.storage import OwnedFolder, materialize

_CHUNK_CHARACTERS = 1 << 16
_WHITE_SPACE = re.compile(r"\s")
# The Bloom filter of benchmark seeds is broadcast, so cap it at 2**22 64-bit words (32 MB).
_MAX_FILTER_WORD_BITS = 22
_FILTER_PROBES = (20, 26, 32)
_TILES_SCHEMA = "doc_id long, item_id long, n_tokens int, tiles array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Find pairs of document and test item (``item_id``, ``text``) with item coverage of at least ``min_coverage``.

    Tokens are case-insensitive runs of letters and digits. Returns ``doc_id``, ``item_id``, ``coverage`` and
    ``tiles``, with zero-based token offsets. Items with identical tokens are deduplicated to their lowest ID,
    which may be null. Null texts and texts with fewer than ``min_match`` tokens never match. Document
    IDs are handled by :func:`~forecourt.llm.rows.deduplicate_by_id`. Empty input returns no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    with OwnedFolder.fresh(docs.sparkSession, "decontamination") as scratch:
        items = scratch.materialize(_deduplicate_items(benchmark, min_match))
        item_seeds = scratch.materialize(
            _extract_item_seeds(items, min_match, min_coverage)
        )
        doc_seeds = scratch.materialize(
            _extract_doc_seeds(
                select_doc_texts(docs), _build_bloom_filter(item_seeds), min_match
            )
        )

        max_covered_tokens = F.sum("repeats") * min_match + F.max("unprobed")
        candidates = (
            skew_safe_join(
                doc_seeds.drop("doc_starts"), item_seeds.where("probes"), ["seed"]
            )
            .groupBy("doc_id", "item")
            .agg((max_covered_tokens / F.max("n_tokens")).alias("bound"))
            .where(col("bound") >= min_coverage)
        )
        candidates = scratch.materialize(candidates.drop("bound"))
        shared_seeds = (
            skew_safe_join(
                candidates, item_seeds.select("item", "seed", "item_start"), ["item"]
            )
            .join(doc_seeds, ["doc_id", "seed"])
            .groupBy("doc_id", "item")
            .agg(collect_list(struct("item_start", "doc_starts")).alias("shared"))
        )
        pairs = join_many_to_one(
            shared_seeds, items.drop("seeds"), ["item"], "inner", sample_from=candidates
        )
        coverage = aggregate(
            "tiles.length", lit(0), lambda total, length: total + length
        ) / col("n_tokens")
        tiled = _tile_pairs(pairs, min_match).select(
            "doc_id", "item_id", coverage.alias("coverage"), "tiles"
        )
        return materialize(tiled.where(col("coverage") >= min_coverage))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the other rows unchanged."""
    return exclude_ids(
        docs, find_contamination(docs, benchmark, min_match, min_coverage)
    )


def tokenize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start offset and a 64-bit hash of its lowercase form."""
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    offset = 0
    while offset < len(text):
        boundary = _WHITE_SPACE.search(text, offset + _CHUNK_CHARACTERS)
        codes = folded_code_points(
            text[offset : boundary.end() if boundary else None], _is_token_char
        )
        in_token = codes != 0
        token_starts, token_ends = find_true_runs(in_token)
        lengths = token_ends - token_starts
        char_hashes = (
            codes[in_token]
            | concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
            << np.uint64(21)
        ) * HASH_MULTIPLIER
        char_hashes ^= char_hashes >> np.uint64(29)
        starts.append(token_starts + offset)
        hashes.append(
            np.add.reduceat(
                char_hashes * (char_hashes | np.uint64(1)), lengths.cumsum() - lengths
            )
        )
        offset += len(codes)
    return np.concatenate(starts), np.concatenate(hashes).view(np.int64)


def _is_token_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def _deduplicate_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return one row per distinct ``tokens`` sequence, with its ordered ``seeds`` and the join key ``item``."""

    @arrow_udf("tokens array<long>, seeds array<long>")
    def extract_tokens_and_seeds(texts: pa.Array) -> pa.Array:
        tokens = [tokenize(text.as_py() or "")[1] for text in texts]
        seeds = [karp_rabin_hashes(item_tokens, min_match) for item_tokens in tokens]
        columns = [pa.array(column, pa.list_(pa.int64())) for column in (tokens, seeds)]
        return pa.StructArray.from_arrays(columns, ["tokens", "seeds"])

    return (
        benchmark.select(
            col("item_id").cast("long"),
            extract_tokens_and_seeds("text").alias("analysis"),
        )
        .groupBy("analysis.tokens", "analysis.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("tokens"))
    )


def _extract_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return one row per item and seed. Only seeds flagged as ``probes`` are used for candidate generation.

    A phrase shared by many items, such as a question template, would pair each of them with every
    document containing it. An item's most frequent seeds are therefore excluded from probing, as long as
    the tokens they cover (``unprobed``) are too few to reach the threshold. This adds no false negatives.
    """
    seeds = items.select("item", posexplode("seeds").alias("item_start", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(
        count_distinct("item").alias("holders")
    )
    sorted_seeds = sort_array(
        collect_list(struct("item_start", "seed", "holders"))
    ).alias("seeds")
    n_tokens = size("seeds") + (min_match - 1)

    def max_seed_frequency(token_position: Column) -> Column:
        first_seed = greatest(token_position - (min_match - 1), lit(1))
        return array_max(
            F.slice("seeds", first_seed, token_position - first_seed + 1)["holders"]
        )

    max_frequencies = sort_array(
        transform(sequence(lit(1), n_tokens), max_seed_frequency), asc=False
    )
    frequency_cutoff = F.filter(
        "crowding", lambda _, index: (index + 1) / col("n_tokens") >= min_coverage
    )[0]
    return (
        join_many_to_one(seeds, seed_frequencies, ["seed"])
        .groupBy("item")
        .agg(sorted_seeds)
        .withColumns({"n_tokens": n_tokens, "crowding": max_frequencies})
        .withColumn("limit", frequency_cutoff)
        .withColumn(
            "unprobed", size(F.filter("crowding", lambda count: count > col("limit")))
        )
        .select("item", "n_tokens", "limit", "unprobed", inline("seeds"))
        .groupBy(
            "item",
            "seed",
            "n_tokens",
            "unprobed",
            (col("holders") <= col("limit")).alias("probes"),
        )
        .agg(F.min("item_start").alias("item_start"), F.count("*").alias("repeats"))
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's top bits select a word, and three other bit fields each set one bit."""
    word_bits = min((8 * item_seeds.count() + 1).bit_length(), _MAX_FILTER_WORD_BITS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_PROBES
        )
    )
    word_index = shiftrightunsigned("seed", 64 - word_bits).alias("word")
    nonzero_words = (
        item_seeds.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << word_bits, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    words = bloom_filter.take(
        (seeds.view(np.uint64) >> np.uint64(65 - len(bloom_filter).bit_length())).view(
            np.int64
        )
    )
    indices = np.flatnonzero(words)
    for shift in _FILTER_PROBES:
        indices = indices[words[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _extract_doc_seeds(
    texts: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return the token offsets (``doc_starts``) for each document and ``seed`` that passes the Bloom filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, hits = batch["doc_id"].to_numpy(), []
            for rows in batched(range(len(batch)), 64):
                doc_texts = [batch["text"][row].as_py() or "" for row in rows]
                starts, tokens = tokenize("\n".join(doc_texts))
                doc_offsets = np.searchsorted(
                    starts, np.cumsum([0, *(len(text) + 1 for text in doc_texts)])
                )
                seeds = karp_rabin_hashes(tokens, min_match)
                positions = _probe_bloom_filter(seeds, broadcast_filter.value)
                doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
                matches = np.stack(
                    [
                        doc_ids[rows[0] + doc_indices],
                        seeds[positions],
                        positions - doc_offsets[doc_indices],
                    ]
                )
                hits.append(
                    matches[:, positions + min_match <= doc_offsets[doc_indices + 1]]
                )
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(hits))),
                ["doc_id", "seed", "doc_start"],
            )

    seed_hits = ensure_min_parallelism(texts).mapInArrow(
        scan_batches, "doc_id long, seed long, doc_start long"
    )
    return seed_hits.groupBy("doc_id", "seed").agg(
        collect_list("doc_start").alias("doc_starts")
    )


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_TILES_SCHEMA))

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["doc_id", "item_id"]).to_pylist()
            for row, tokens, shared_seeds in zip(
                rows, batch["tokens"], batch["shared"], strict=True
            ):
                row["n_tokens"] = len(tokens)
                row["tiles"] = _tiles_from_seeds(
                    tokens.values.to_numpy(), shared_seeds.as_py(), min_match
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return pairs.mapInArrow(tile_batches, _TILES_SCHEMA)


def _tiles_from_seeds(
    item_tokens: np.ndarray, shared_seeds: list[dict], min_match: int
) -> list[Tile]:
    """Tile the document spans reconstructed from the shared seeds. Every possible tile lies within these spans."""
    tokens = item_tokens.tolist()
    tokens_by_pos = {
        doc_start + offset: tokens[seed["item_start"] + offset]
        for seed in shared_seeds
        for doc_start in seed["doc_starts"]
        for offset in range(min_match)
    }
    positions = sorted(tokens_by_pos.keys() | {pos + 1 for pos in tokens_by_pos})
    excerpt = np.array([tokens_by_pos.get(pos, 0) for pos in positions])
    gaps = np.array([pos not in tokens_by_pos for pos in positions])
    return [
        tile._replace(doc_start=positions[tile.doc_start])
        for tile in greedy_string_tiling(item_tokens, excerpt, min_match, gaps)
    ]
