"""Data quality rules and referential integrity checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
)

from forecourt.functions.columns import all_not_null, concat_matching_labels, named
from forecourt.operators.dedup import deduplicate_with_counts
from forecourt.operators.joins import enrich
from forecourt.operators.sizing import is_broadcastable
from forecourt.storage import materialize

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A rule that fails rows where ``fails_when``, a SQL expression or Column, is true. A null result passes."""

    name: str
    fails_when: str | Column


@dataclass(frozen=True)
class ForeignKeyRule:
    """A rule that fails rows whose ``column`` is null or has no match in the same column of ``parent``."""

    name: str
    column: str
    parent: DataFrame


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule | ForeignKeyRule],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``failed_rules`` column with the comma-separated names of the rules each row fails, in rule order."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names) or any(not name or "," in name for name in names):
        raise ValueError(
            f"Rule names must be distinct, non-empty and free of commas: {names}"
        )

    fail_conditions, lookups = {}, []
    for index, rule in enumerate(rules):
        if isinstance(rule, ForeignKeyRule):
            lookup, fail_conditions[rule.name] = _build_key_lookup(
                df, rule, f"_listed_{index}"
            )
            lookups.append(lookup)
        else:
            fail_conditions[rule.name] = (
                expr(rule.fails_when)
                if isinstance(rule.fails_when, str)
                else rule.fails_when
            )
    enriched_df = enrich(df, lookups, sample_from=sample_from)
    return enriched_df.select(
        *map(named, df.columns),
        concat_matching_labels(fail_conditions).alias(FAILED_RULES),
    )


def _build_key_lookup(
    df: DataFrame, rule: ForeignKeyRule, flag_column: str
) -> tuple[DataFrame, Column]:
    """Return a key lookup table with ``flag_column``, and the failure condition for ``rule`` after joining it."""
    key = named(rule.column)
    parent_keys = rule.parent.select(key).distinct()
    if is_broadcastable(parent_keys):
        return parent_keys.withColumn(flag_column, lit(True)), isnull(flag_column)
    # With a large parent, the orphan keys are usually few enough to broadcast, which avoids shuffling full rows.
    orphan_keys = materialize(
        find_orphan_keys(df, rule.parent, [rule.column]).select(key)
    )
    return orphan_keys.withColumn(flag_column, lit(True)), key.isNull() | isnotnull(
        flag_column
    )


def count_rule_failures(
    checked_df: DataFrame, rules: Sequence[Rule | ForeignKeyRule]
) -> DataFrame:
    """Return ``rule_name`` and the ``failed_rows`` count for every rule, including rules with no failures."""
    failures = split(FAILED_RULES, ",")
    counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(array_contains(failures, rule.name)).alias("failed_rows"),
        )
        for rule in rules
    ]
    return checked_df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each non-null key in ``child`` that has no match in ``parent``, with its ``row_count``.

    Both sides are deduplicated by key before the join, so a hot key is reduced to a single row.
    """
    child_key_counts = deduplicate_with_counts(
        child.select(*map(named, keys)).filter(all_not_null(keys)), "row_count"
    )
    return child_key_counts.join(
        parent.select(*map(named, keys)).distinct(), list(keys), "anti"
    )
