"""Test source targets, sampling and stream positions in the curriculum mix."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.mixing import Curriculum, plan_mix, build_training_stream
from forecourt.llm.recipe import WEIGHT_SCHEDULES, read_table
from tests.helpers import data_dir, make_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_empty_documents,
    generate_text,
    make_dirty_documents,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    """Cap source targets at three epochs and redistribute the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_budget, total_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    plan = collect_by_id(plan)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in rows:
        size = len((text or "").encode().split())
        assert plan[doc_id]["size"] == size and plan[doc_id]["taken"] in (
            0,
            size,
            2 * size,
            3 * size,
        )
        sizes[source] += size
        sampled_sizes[source] += plan[doc_id]["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
    )
    for doc_id, _, source in rows:
        assert (plan[doc_id]["source_size"], plan[doc_id]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert len(plan) == len(rows) and all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 for s in sizes
    )


def test_redistributes_excess_from_capped_sources(spark, as_if_large):
    rng = random.Random(5)
    counts = {"": 2, "B": 200, "a": 6, "b": 31, "\uffff": 14, "😀": 9, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, rng.randint(0, 30)), source)
        for n, source in enumerate(sources)
    ] + [(-1, None, "empty")]
    docs = make_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    assert_meets_targets(
        plan_mix(docs, Curriculum.in_turn(docs, WEIGHT_SCHEDULES)), rows
    )


def test_training_stream_follows_weight_schedules(spark):
    knots = (0, 0.25, 0.5, 1)
    weights = {"early": (4, 2, 0, 0), "late": (0, 0, 0, 6), None: (1, 1, 1, 1)}
    rows = [
        (n, "one two", source) for n, source in enumerate([*weights, "unlisted"] * 200)
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    curriculum = Curriculum.of(spark, weights, knots)
    stream = build_training_stream(docs, plan_mix(docs, curriculum)).toArrow()
    positions = stream["position"].to_numpy()
    sources = np.array(stream["source"].to_pylist())
    assert (
        stream.column_names == docs.columns
        and (np.diff(positions) >= 0).all()
        and "unlisted" not in sources
    )

    progress = np.linspace(0, 1, 10_001)
    for source, schedule in weights.items():
        expected_counts = (
            np.interp(progress, knots, schedule).cumsum()
            / len(progress)
            * len(rows)
            / 3.5
        )
        assert (
            np.abs(
                np.searchsorted(positions[sources == source], progress)
                - expected_counts
            ).max()
            < 1
        )


def test_plan_handles_dirty_rows_and_is_deterministic(spark):
    docs, texts_by_id = make_dirty_documents(
        spark, [generate_text("long", 100_000), "a\xa0b\x0bc"]
    )
    curriculum = Curriculum.in_turn(docs, WEIGHT_SCHEDULES)
    plan = plan_mix(docs, curriculum)
    assert_meets_targets(
        plan, [(doc_id, text, None) for doc_id, text in texts_by_id.items()]
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(docs.repartition(5), curriculum)
    )


def test_handles_empty_corpus_and_rejects_invalid_schedules(spark):
    docs = make_empty_documents(spark)
    assert build_training_stream(
        docs, plan_mix(docs, Curriculum.in_turn(docs, WEIGHT_SCHEDULES))
    ).isEmpty()
    with pytest.raises(ValueError, match="one weight per knot"):
        Curriculum.of(spark, {"a": (1, -1)})
    with pytest.raises(ValueError, match="rise from 0 to 1"):
        Curriculum.of(spark, {"a": (1, 1)}, knots=(0, 2))


def test_query_meets_source_targets(spark):
    folder = data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    assert_meets_targets(queries.curriculum_mix(spark, folder), rows)
