"""Mix data sources to target weights according to a curriculum.

Each source's weight is interpolated linearly between knots of training progress, from 0 to 1. The
area under this schedule determines the source's word budget, and its cumulative integral determines
when those words are needed. Inverting this demand curve gives each sample its position in training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.rows import add_row_numbers, deduplicate_by_id, add_running_total
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.operators.skew import join_many_to_one
from forecourt.storage import materialize


@dataclass(frozen=True)
class Curriculum:
    """Source weight schedules.

    ``schedules`` has one row per ``source``, including null, with its ``weights`` at the ``knots``.
    """

    knots: Sequence[float]
    schedules: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        weights: Mapping[str | None, Sequence[float]],
        knots=(0.0, 1.0),
    ) -> Self:
        """Create a curriculum from a mapping of source to weights. Unlisted sources are excluded from the mix."""
        _validate_schedules(knots, weights.values())
        columns = [
            pa.array(weights, pa.string()),
            pa.array(map(list, weights.values()), pa.list_(pa.float64())),
        ]
        return cls(
            knots, spark.createDataFrame(pa.table(columns, ["source", "weights"]))
        )

    @classmethod
    def in_turn(
        cls, docs: DataFrame, weights: Sequence[Sequence[float]], knots=(0.0, 1.0)
    ) -> Self:
        """Assign schedules round-robin to the sources of ``docs`` in code point order, nulls last."""
        _validate_schedules(knots, weights)
        ranked, _ = add_row_numbers(
            docs.select("source").distinct(), [isnull("source"), col("source")], "rank"
        )
        schedules = array(
            *(lit([float(weight) for weight in schedule]) for schedule in weights)
        )
        assigned_schedule = get(schedules, (col("rank") % len(weights)).cast("int"))
        return cls(knots, ranked.select("source", assigned_schedule.alias("weights")))

    def area(self) -> Column:
        """Return the integral of the row's ``weights`` over the full training run."""
        return self._areas_up_to_knots()[-1]

    def progress_at(self, fraction: Column) -> Column:
        """Return the training progress at which the row's ``weights`` reach ``fraction`` of their total integral."""
        areas = self._areas_up_to_knots()
        target_area = fraction * areas[-1]
        position = lit(1.0)
        for index in reversed(range(len(self.knots) - 1)):
            start, end = self.knots[index : index + 2]
            weight = col("weights")[index]
            remaining_area = target_area - areas[index]
            slope = (col("weights")[index + 1] - weight) / (end - start)
            # Solve weight * t + slope * t**2 / 2 = remaining_area, using a form that also holds for zero slope.
            weight_at_root = sqrt(
                greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
            )
            progress = least(
                start + try_divide(2 * remaining_area, weight + weight_at_root),
                lit(float(end)),
            )
            position = when(target_area <= areas[index + 1], progress).otherwise(
                position
            )
        return position

    def _areas_up_to_knots(self) -> list[Column]:
        weights = col("weights")
        trapezoids = (
            (weights[index] + weights[index + 1]) * ((end - start) / 2)
            for index, (start, end) in enumerate(pairwise(self.knots))
        )
        return list(accumulate(trapezoids, initial=lit(0.0)))


def _validate_schedules(knots: Sequence[float], schedules) -> None:
    if (
        len(knots) < 2
        or (knots[0], knots[-1]) != (0, 1)
        or any(start >= end for start, end in pairwise(knots))
    ):
        raise ValueError("Knots must rise from 0 to 1")
    if any(len(weights) != len(knots) or min(weights) < 0 for weights in schedules):
        raise ValueError("A schedule needs one weight per knot, and none below 0")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled, based on its ``text`` and ``source``.

    The budget, ``budget_share`` of all words, is allocated in proportion to the area under each source's
    schedule. Targets are capped at ``max_epochs`` times the source's word count, and the excess is
    redistributed by weight. Each source uses the same shuffled order in every epoch. A document is
    sampled in full if its midpoint falls within the target, so the sampled word count differs from
    the target by at most half a document.

    Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (words sampled), ``source``, and ``positions`` (training progress at each sample). Null is
    treated as a regular source. Documents with no words or from zero-weight sources are never sampled.
    IDs are handled by :func:`~forecourt.llm.rows.deduplicate_by_id`. Empty input returns no rows.
    """
    docs = ensure_min_parallelism(
        deduplicate_by_id(docs).select(col("doc_id").cast("long"), "source", "text")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    sources = _with_targets(doc_sizes, curriculum, budget_share, max_epochs)

    shuffle_order = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    with_offsets = add_running_total(
        doc_sizes, shuffle_order, col("size"), "ahead", within=col("source")
    )
    plan = join_many_to_one(
        _with_join_key(with_offsets),
        sources,
        ["key"],
        sample_from=_with_join_key(doc_sizes),
    )

    first_midpoint = col("ahead") + col("size") / 2
    midpoints = transform(
        lit(list(range(max_epochs))),
        lambda epoch: first_midpoint + epoch * col("source_size"),
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: curriculum.progress_at(midpoint / col("target")),
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.withColumn("positions", positions).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add ``key``, a null-safe join key derived from ``source``."""
    return df.withColumn("key", coalesce(concat(lit("="), "source"), lit("")))


def _with_targets(
    doc_sizes: DataFrame, curriculum: Curriculum, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: iteratively raise the words allocated per unit of weight."""
    totals = (
        _with_join_key(doc_sizes).groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    with_weights = totals.join(
        _with_join_key(curriculum.schedules).select("key", "weights"), "key", "left"
    )
    sources = materialize(
        with_weights.withColumn("area", coalesce(curriculum.area(), lit(0.0)))
    )

    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    n_capped = None
    while True:
        is_capped = col("area") * words_per_weight > max_words
        state = sources.agg(
            count_if(is_capped).alias("full_sources"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, max_words).otherwise(0))
            ).alias("words_left"),
            # Sum as decimals so the result does not depend on task completion order.
            F.sum(when(~is_capped, col("area").cast("decimal(38,18)")))
            .cast("double")
            .alias("weight_left"),
        ).first()
        if state.full_sources == n_capped or not state.weight_left:
            return sources.withColumn(
                "target",
                least(col("area") * words_per_weight, max_words.cast("double")),
            )
        words_per_weight = max(words_per_weight, state.words_left / state.weight_left)
        n_capped = state.full_sources


def build_training_stream(
    docs: DataFrame, plan: DataFrame, position_column: str | None = "position"
) -> DataFrame:
    """Return one row of ``docs`` per sample in ``plan``, globally sorted by position and then by ``doc_id``.

    The position is added as ``position_column``, unless that is ``None``.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    sampled_docs = rows.join(
        plan.filter(size("positions") > 0).select("doc_id", "positions"), "doc_id"
    )
    stream = sampled_docs.select(
        "doc_id", "row", explode("positions").alias("position")
    ).orderBy("position", "doc_id")
    row = (
        col("row").withField(position_column, col("position"))
        if position_column
        else col("row")
    )
    return stream.select(row.alias("row")).select("row.*")
