"""Tests for SimHash near-duplicate components, checked against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.recipe import read_table
from forecourt.llm.simhash import (
    build_covering_masks,
    link_fingerprints,
    find_near_duplicate_components,
)
from forecourt.storage import OwnedFolder
from tests.helpers import assert_rows_equal, data_dir, make_df, collect_sorted_rows
from tests.llm.corpora import make_empty_documents, generate_text, make_dirty_documents


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(nodes, edges) -> dict:
    members_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if members_by_node[src] is not members_by_node[dst]:
            members_by_node[src] |= members_by_node[dst]
            members_by_node.update(
                dict.fromkeys(members_by_node[dst], members_by_node[src])
            )
    return {node: min(members) for node, members in members_by_node.items()}


def reference_simhash_dedup(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_ids = components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_masks_cover_all_differences_at_max_hamming_distance(max_distance):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], max_distance)), np.uint64
    )
    assert np.any(
        [
            differences & np.uint64(mask) == 0
            for mask in build_covering_masks(max_distance)
        ],
        axis=0,
    ).all()


def test_two_level_masks_leave_at_most_16_bits_uncovered():
    uncovered_bits = [
        ~(mask | second_mask) % 2**64
        for mask in build_covering_masks(4)
        for second_mask in build_covering_masks(4, ~mask % 2**64)
    ]
    assert max(map(int.bit_count, uncovered_bits)) <= 16


@pytest.mark.parametrize("bucket_limit", [3, 4_096])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(40, 64), 6))
        for _ in range(400)
    }
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    reference_edges = [
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]
    with OwnedFolder.fresh(spark, "test") as scratch:
        fingerprints_df = make_df(
            spark, [(value,) for value in signed.values()], "fingerprint long"
        )
        edges = collect_sorted_rows(
            link_fingerprints(fingerprints_df, 4, bucket_limit, scratch)
        )
    expected = components(signed.values(), reference_edges)
    assert (
        components(signed.values(), edges) == expected
        and 3 < len(set(expected.values())) < 200
    )


def test_edit_chains_and_edge_case_texts_match_reference(spark):
    words = generate_text("chain", 400).split()
    revisions = []
    for step in range(25):
        words[step * 13] = f"edit{step}"
        revisions.append(" ".join(words))
    edge_cases = [
        "One",
        "ONE",
        "É b",
        "é b",
        "a\xa0b c\x0bd\x0ce\x1cf",
        "a a a a a b",
        generate_text("long", 60_000),
        "😀 \0",
    ]
    docs, texts_by_id = make_dirty_documents(
        spark, [*revisions, *edge_cases, *[revisions[0].upper()] * 20]
    )
    assert_rows_equal(
        find_near_duplicate_components(docs), reference_simhash_dedup(texts_by_id)
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_components(make_empty_documents(spark)).isEmpty()


def test_simhash_components_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    texts = dict(
        collect_sorted_rows(
            read_table(spark, input_dir, "documents").select("doc_id", "text")
        )
    )
    assert_rows_equal(
        queries.simhash_components(spark, input_dir), reference_simhash_dedup(texts)
    )
