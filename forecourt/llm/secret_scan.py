"""Scan documents for credentials using a trigram index. All per-row logic uses Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.rows import select_doc_texts
from forecourt.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query
from forecourt.operators.sizing import ensure_min_parallelism
from forecourt.storage import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, defined by a Java regex that must not match the empty string.

    The secret is capture group ``group``, which must be at the end of the match. Matches whose secret
    is shorter than ``min_length`` characters are dropped, and scanning resumes after them.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to a sensitive name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented formats with a known prefix, which makes them very cheap to find with the index.
PREFIXED_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)

DEFAULT_RULES = BASE_RULES + PREFIXED_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``rule`` (index into ``rules``), ``kind``, ``start`` and ``end``.

    ``match_start`` is the start of the full match, including any prefix such as ``token = ``.
    Offsets are 0-based code points, end exclusive. Each rule finds its leftmost non-overlapping matches
    in the full text; matches of different rules may overlap. A rule runs only on its candidates from
    :func:`find_candidate_docs`, or on every document if it has no required trigram. Null and empty texts
    have no secrets. Ids are deduplicated with :func:`~forecourt.llm.rows.deduplicate_by_id`.
    Empty input returns an empty result.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    texts = ensure_min_parallelism(select_doc_texts(docs))
    unindexed_rules = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    full_scan_docs = texts.withColumn("rules", lit(unindexed_rules).cast("array<int>"))
    candidate_docs = texts.join(
        materialize(find_candidate_docs(texts, rules, index)), "doc_id"
    )
    docs_to_scan = (
        full_scan_docs.unionByName(candidate_docs)
        if unindexed_rules
        else candidate_docs
    )

    matches = coalesce(
        *(
            when(col("rule") == rule_id, _find_matches(rule))
            for rule_id, rule in enumerate(rules)
        )
    )
    match_rows = docs_to_scan.select(
        "doc_id", "text", explode("rules").alias("rule")
    ).select("doc_id", "rule", posexplode(matches).alias("turn", "match"))
    end = F.sum("match.advance").over(
        Window.partitionBy("doc_id", "rule").orderBy("turn")
    )
    kind = get(lit([rule.kind for rule in rules]), "rule")
    min_length = get(lit([rule.min_length for rule in rules]), "rule")
    return (
        match_rows.repartition("doc_id")
        .withColumn("end", end)
        .filter(col("match.length") >= min_length)
        .select(
            "doc_id",
            "rule",
            kind.alias("kind"),
            (col("end") - col("match.length")).alias("start"),
            "end",
            (col("end") - col("match.whole_length")).alias("match_start"),
        )
    )


def find_candidate_docs(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``rules``, the indices of the rules whose trigram query matches the document.

    ``index`` is the stored output of :func:`~forecourt.llm.trigrams.build_trigram_index` for ``docs``.
    If omitted, postings are built in one pass for only the trigrams that the rules use.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    vocabulary = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )
    postings = (
        build_trigram_index(docs, vocabulary)
        if index is None
        else index.filter(col("trigram").isin(vocabulary))
    )
    matched_rules = [
        when(query.holds(col("present")), rule_id)
        for rule_id, query in queries.items()
        if query != MATCH_ALL
    ]
    return (
        postings.groupBy("doc_id")
        .agg(collect_set("trigram").alias("present"))
        .select(
            "doc_id",
            array_compact(array(*matched_rules).cast("array<int>")).alias("rules"),
        )
        .filter(size("rules") > 0)
    )


def _find_matches(rule: SecretRule) -> Column:
    """For each match in ``text``, return its end relative to the previous match's, its length and the secret length."""
    full_matches = regexp_extract_all("text", lit(rule.pattern), 0)
    secrets = regexp_extract_all("text", lit(rule.pattern), rule.group)
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        full_matches.alias("whole"),
        secrets.alias("secret"),
    )

    def compute_lengths(segment: Column) -> Column:
        gap_len, match_len, secret_len = (
            length(segment[field]) for field in ("gap", "whole", "secret")
        )
        return struct(
            (gap_len + match_len).alias("advance"),
            match_len.alias("whole_length"),
            secret_len.alias("length"),
        )

    matched = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    return when(col("text").rlike(rule.pattern), transform(matched, compute_lengths))
