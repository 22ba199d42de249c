"""An inverted trigram index and Boolean index queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a query may produce
false positives, but never false negatives.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

# Larger sets of alternatives are not expanded. This reduces query selectivity but does not affect correctness.
_MAX_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
# Syntax that Java and Python interpret differently: nested classes, class intersections, \v, octal escapes
# and the boundary \b{g}.
_DIALECT_DEPENDENT = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0]|\\b\{")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of terms, or an OR if ``any_term`` is set. Each term is a trigram or a nested query."""

    terms: frozenset = frozenset()
    any_term: bool = False

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query, or an empty set if it matches every document."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a Boolean column indicating whether the ``doc_trigrams`` array satisfies the query."""
        conditions = [
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        ]
        return (
            reduce(or_ if self.any_term else and_, conditions)
            if conditions
            else lit(True)
        )


MATCH_ALL = TrigramQuery()


def build_trigram_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``doc_id``) from each full lowercased text, restricted to ``vocabulary`` if given.

    Null texts and texts under three characters have no postings. A persisted index of all trigrams can be
    reused for any later rule; sort or partition it by trigram so that scans read only the postings they need.
    """
    trigram_pattern = (
        "..."
        if vocabulary is None
        else _build_prefilter_lookahead(vocabulary) + _build_trie_pattern(vocabulary)
    )
    trigrams = regexp_extract_all(
        lower("text"), lit(f"(?s)(?=({trigram_pattern}))."), 1
    )
    return docs.select(explode(array_distinct(trigrams)).alias("trigram"), "doc_id")


def _build_prefilter_lookahead(strings: Collection[str]) -> str:
    """Build a lookahead with one character class per position to cheaply reject most of a text."""
    classes = (
        f"[{''.join(map(_escape_char, sorted(set(chars))))}]"
        for chars in zip(*strings, strict=True)
    )
    return f"(?={''.join(classes)})"


def _build_trie_pattern(strings: Collection[str]) -> str:
    """Build a trie-structured regex that matches the given equal-length ASCII strings."""
    first_chars = sorted({string[0] for string in strings if string})
    if not first_chars:
        return "" if strings else "(?!)"
    branches = (
        _escape_char(char)
        + _build_trie_pattern([string[1:] for string in strings if string[0] == char])
        for char in first_chars
    )
    return f"(?:{'|'.join(branches)})"


def _escape_char(char: str) -> str:
    return f"\\x{ord(char):02x}"


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query that a text's lowercase trigrams must satisfy for the Java regex to match.

    Returns :data:`MATCH_ALL` if the pattern has no required ASCII trigram or uses Java-specific syntax.
    """
    if _DIALECT_DEPENDENT.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(regex_syntax.parse(pattern, re.ASCII)).whole_query()
    except (re.error, ValueError):
        return MATCH_ALL


class _RegexInfo(NamedTuple):
    """Constraints on a subpattern: every match has one of these prefixes and suffixes and satisfies the query.

    If ``exact`` is set, both ``prefixes`` and ``suffixes`` contain the complete matching strings.
    """

    prefixes: frozenset[str] = frozenset([""])
    suffixes: frozenset[str] = frozenset([""])
    exact: bool = False
    query: TrigramQuery = MATCH_ALL

    def whole_query(self) -> TrigramQuery:
        return _all_of(
            [
                self.query,
                _contains_any_query(self.prefixes),
                _contains_any_query(self.suffixes),
            ]
        )


_ANY_MATCH_INFO = _RegexInfo()


def _make_exact_info(strings: Iterable[str]) -> _RegexInfo:
    strings = frozenset(strings)
    return _RegexInfo(strings, strings, exact=True)


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    return reduce(
        _analyze_concatenation,
        (_analyze_node(opcode.name, value) for opcode, value in nodes),
        _make_exact_info([""]),
    )


def _analyze_node(opcode: str, value) -> _RegexInfo:
    match opcode:
        case "LITERAL":
            return _analyze_char_class([value])
        case "IN" if all(member.name in ("LITERAL", "RANGE") for member, _ in value):
            bounds = [
                (operand, operand) if member.name == "LITERAL" else operand
                for member, operand in value
            ]
            return _analyze_char_class(
                [code for first, last in bounds for code in range(first, last + 1)]
            )
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repetition(
                _analyze_sequence(value[2]), least=value[0], most=value[1]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _make_exact_info([""])
    return _ANY_MATCH_INFO


def _analyze_char_class(code_points: list[int]) -> _RegexInfo:
    lowercase_chars = {chr(code).lower() for code in code_points}
    return (
        _make_exact_info(lowercase_chars)
        if max(code_points) < 128 and len(lowercase_chars) <= _MAX_CHAR_CLASS_SIZE
        else _ANY_MATCH_INFO
    )


def _analyze_repetition(info: _RegexInfo, least: int, most: int) -> _RegexInfo:
    if least == 0:
        return (
            _analyze_alternation([info, _make_exact_info([""])])
            if most == 1
            else _ANY_MATCH_INFO
        )
    # Three repetitions produce every trigram that more would, and a match both starts and ends with them.
    repeated = reduce(_analyze_concatenation, [info] * min(least, 3))
    return repeated._replace(exact=repeated.exact and least == most <= 3)


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    prefixes = frozenset().union(*(branch.prefixes for branch in branches))
    suffixes = frozenset().union(*(branch.suffixes for branch in branches))
    if all(branch.exact for branch in branches):
        return _make_exact_info(prefixes)
    return _RegexInfo(
        prefixes, suffixes, query=_any_of([branch.whole_query() for branch in branches])
    )


def _analyze_concatenation(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    if len(left.suffixes) * len(right.prefixes) > _MAX_STRINGS:
        return _RegexInfo(
            left.prefixes,
            right.suffixes,
            query=_all_of([left.whole_query(), right.whole_query()]),
        )
    cross_product = frozenset(
        suffix + prefix for suffix in left.suffixes for prefix in right.prefixes
    )
    if left.exact and right.exact:
        return _make_exact_info(cross_product)
    query = _all_of([left.query, right.query, _contains_any_query(cross_product)])
    return _RegexInfo(
        cross_product if left.exact else left.prefixes,
        cross_product if right.exact else right.suffixes,
        query=query,
    )


def _contains_any_query(strings: Iterable[str]) -> TrigramQuery:
    trigram_sets = {
        frozenset(string[pos : pos + 3] for pos in range(len(string) - 2))
        for string in strings
    }
    return _any_of(
        [
            TrigramQuery(trigrams)
            for trigrams in trigram_sets
            if not any(other < trigrams for other in trigram_sets)
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        frozenset(
            term
            for query in queries
            for term in ([query] if query.any_term else query.terms)
        )
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return (
        queries[0]
        if len(set(queries)) == 1
        else TrigramQuery(frozenset(queries), any_term=True)
    )
