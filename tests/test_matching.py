"""Tests for identity clustering and near-duplicate detection, including a brute-force comparison."""

import random
from itertools import combinations

import pytest

from forecourt.network import CUSTOMERS_SCHEMA
from forecourt.operators.components import cluster_by_shared_tokens
from forecourt.operators.similarity import find_near_duplicate_pairs
from forecourt.plans.customers import build_identity_clusters, find_near_duplicates
from tests.helpers import assert_rows_equal, make_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_matching_ignores_placeholder_values(spark):
    # Names, addresses and tax IDs are synthetic test data.
    rows = [
        (1, "123.456.789-00", "Zor Vel", "Rua Kel, 1"),
        (2, "12345678900", "Tri Dov", "Rua Tri, 2"),
        (3, None, " TRI\tdov", "rua  tri, 2"),
        (4, "000.000.000-00", "Bel Lum", "não informado"),
        (5, "000.000.000-00", "Bel Lum", "não informado"),
        (6, "123", " ", "Rua Kel, 1"),
        (7, "123", "", "Rua Kel, 1"),
        (8, None, "Zôr Vél", "Rua Kel, 1"),
    ]
    customers_df = make_df(spark, rows, CUSTOMERS_SCHEMA)
    singletons = [(customer_id, customer_id, 1) for customer_id in range(4, 9)]
    assert_rows_equal(
        build_identity_clusters(customers_df),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *singletons],
    )
    assert_rows_equal(find_near_duplicates(customers_df), [(2, 3, 0), (1, 8, 2)])


def test_clustering_handles_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-1000, 1000), 400)
    tokens = [
        (node, f"link {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    tokens += [(node, "hub") for node in range(2000, 2300)]
    tokens += [(3000, "alone"), (3000, "alone"), (2299, "p"), (1999, "p")]
    expected = [(node, min(chain), 400) for node in chain] + [
        (node, 1999, 301) for node in range(1999, 2300)
    ]
    assert_rows_equal(
        cluster_by_shared_tokens(make_df(spark, tokens, "node long, token string")),
        expected,
    )


@pytest.mark.parametrize(("max_edits", "crowded"), [(2, 1000), (2, 4), (1, 4), (0, 4)])
def test_near_duplicate_pairs_match_brute_force_regardless_of_skew_threshold(
    spark, max_edits, crowded
):
    rng = random.Random(max_edits)
    alphabets = ["aeos r", "дж🚗é", "abcdefghijklmnopqrstuvwxyz1é "]
    texts = []
    for _ in range(50):
        alphabet = rng.choice(alphabets)
        chars = rng.choices(alphabet, k=rng.choice([1, 2, 4, 9, 30]))
        for _ in range(4):
            texts.append("".join(chars))
            edit_index = rng.randint(0, len(chars))
            chars[edit_index : edit_index + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
    records = [
        (record_id, rng.choice("xxxxy"), text) for record_id, text in enumerate(texts)
    ]

    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(records, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= max_edits
    ]
    records_df = make_df(spark, records, "id long, block string, text string")
    pairs_df = find_near_duplicate_pairs(records_df, max_edits, crowded=crowded)
    assert len(expected) > 20
    assert_rows_equal(pairs_df, expected)
