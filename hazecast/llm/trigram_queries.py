"""Derive the trigrams that a text must contain to match a regular expression.

Trigrams are three UTF-8 bytes with A-Z lower-cased. A query may produce false positives but never
false negatives. Based on Cox, "Regular Expression Matching with a Trigram Index".
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

_MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 6

type Query = bytes | AllOf | AnyOf
type Node = tuple[int, object]


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches if all subqueries match."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches if any subquery matches."""

    parts: frozenset[Query]


MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern compiled with ``re.ASCII``. Returns ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))


def _sequence_query(nodes: Iterable[Node]) -> Query:
    """Expand each segment of the sequence that matches only a few literals, and require one literal per segment."""
    required, literals = [], {b""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        required += [
            _literals_query(literals),
            MATCH_ALL if expansions else _node_query(node),
        ]
        literals = (
            _concat_expansions({literal[-2:] for literal in literals}, expansions)
            or expansions
            or {b""}
        )
    return _all_of([*required, _literals_query(literals)])


def _node_query(node: Node) -> Query:
    match node:
        case op.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _sequence_query(inner)
        case op.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case (op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT), (
            min_count,
            _,
            inner,
        ):
            return _sequence_query(list(inner) * min(min_count, 3))
    return MATCH_ALL


def _expand_node(node: Node) -> set[bytes] | None:
    """Return all literals the node can match, or ``None`` if there are too many or they are unknown."""
    match node:
        case op.LITERAL, code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case (op.AT | op.ASSERT | op.ASSERT_NOT), _:
            return {b""}
        case op.IN, members if len(members) <= _MAX_CLASS_SIZE:
            return _union_expansions(map(_expand_node, members))
        case op.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _expand_sequence(inner)
        case op.BRANCH, (_, branches):
            return _union_expansions(map(_expand_sequence, branches))
        case (op.MAX_REPEAT | op.MIN_REPEAT), (min_count, max_count, inner) if (
            max_count <= 3
        ):
            return _union_expansions(
                _expand_sequence(list(inner) * count)
                for count in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence(nodes: Iterable[Node]) -> set[bytes] | None:
    expansions = {b""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(node))
    return expansions


def _concat_expansions(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    return None if None in alternatives else set().union(*alternatives)


def _literals_query(literals: set[bytes]) -> Query:
    trigram_sets = {
        frozenset(literal[start : start + 3] for start in range(len(literal) - 2))
        for literal in literals
    }
    minimal_sets = (
        trigrams
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )
    return _any_of(map(_all_of, minimal_sets))


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
