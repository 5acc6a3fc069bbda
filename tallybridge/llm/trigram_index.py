"""A trigram inverted index that finds candidate documents for a regular expression.

A *query* is a set of clauses, each a set of trigrams. A document satisfies it if it contains all
trigrams of at least one clause. Texts and queries are lowercased, so one index serves both
case-sensitive and case-insensitive patterns. Based on Cox, "Regular Expression Matching with a
Trigram Index".
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.arrays import let
from tallybridge.llm.corpus import row_key, text_or_empty

Query = frozenset[frozenset[str]]

# Requires no trigrams, so every document satisfies it.
MATCH_ALL: Query = frozenset({frozenset()})

# Subexpressions above these limits are treated as wildcards, which only adds false positives.
_MAX_CLASS_SIZE = 8
_MAX_ALTERNATIVES = 64

# Nested and intersected character classes, which Python parses differently from Spark.
_JAVA_ONLY_CLASS = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)")


def trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` for Java-only syntax."""
    if _JAVA_ONLY_CLASS.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings (``trigram``, ``row_key``) from the full text of each document.

    The complete index can be persisted and reused for any query. For a single search it is far
    cheaper to index only the ``trigrams`` that will be looked up.
    """
    lower_text = F.lower(text_or_empty())
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lower_text, F.lit("(?s)(?=(...))"))
        )
    else:
        query_trigrams = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lower_text,
            lambda text: F.filter(query_trigrams, lambda gram: text.contains(gram)),
        )
    keyed_docs = docs.select(row_key(), "text")
    return keyed_docs.select(F.explode(doc_trigrams).alias("trigram"), "row_key")


def search(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Intersect postings and return each ``row_key`` with the ids of the queries it satisfies."""
    terms = [
        {
            "query": query_id,
            "clause": clause_id,
            "needed": len(clause),
            "trigram": trigram,
        }
        for query_id, query in queries.items()
        for clause_id, clause in enumerate(query)
        for trigram in clause
    ]
    schema = "array<struct<query int, clause int, needed int, trigram string>>"
    one_row = index.sparkSession.range(1, numPartitions=1)
    term_table = one_row.select(F.inline(F.from_json(F.lit(json.dumps(terms)), schema)))
    return (
        index.join(F.broadcast(term_table), "trigram")
        .groupBy("row_key", "query", "clause", "needed")
        .agg(F.size(F.collect_set("trigram")).alias("found"))
        .filter("found = needed")
        .groupBy("row_key")
        .agg(F.collect_set("query").alias("queries"))
    )


def _sequence_query(nodes: Sequence) -> Query:
    """Split regex nodes into enumerable runs and require the trigrams of one match per run."""
    query, run_matches = MATCH_ALL, {""}
    for node in nodes:
        node_matches = _enumerate_matches([node])
        if node_matches and len(run_matches) * len(node_matches) <= _MAX_ALTERNATIVES:
            run_matches = {
                prefix + suffix for prefix in run_matches for suffix in node_matches
            }
            continue
        query = _and_query(query, _or_query(map(_trigrams, run_matches)))
        run_matches = node_matches or {""}
        if not node_matches:
            query = _and_query(query, _nested_query(node))
    return _and_query(query, _or_query(map(_trigrams, run_matches)))


def _nested_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (*_, inner):
            return _sequence_query(inner)
        case syntax.BRANCH, (_, branches):
            return _or_query(
                clause for branch in branches for clause in _sequence_query(branch)
            )
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_repeats, _, inner) if (
            min_repeats > 0
        ):
            return _sequence_query(inner)
    return MATCH_ALL


def _enumerate_matches(nodes: Sequence) -> set[str] | None:
    """Return all matching strings, lowercased, or None unless they are few and printable ASCII."""
    matches = {""}
    for node in nodes:
        match node:
            case syntax.LITERAL, code if 32 <= code < 127:
                options = [{chr(code).lower()}]
            case syntax.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
                options = [
                    _enumerate_matches([(syntax.LITERAL, code)])
                    for code in range(low, high + 1)
                ]
            case syntax.IN, members if len(members) <= _MAX_CLASS_SIZE:
                options = [_enumerate_matches([member]) for member in members]
            case syntax.SUBPATTERN, (*_, inner):
                options = [_enumerate_matches(inner)]
            case syntax.BRANCH, (_, branches):
                options = [_enumerate_matches(branch) for branch in branches]
            case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, inner):
                options = [{""}, _enumerate_matches(inner)]
            case _:
                return None
        if None in options:
            return None
        matches = {
            prefix + suffix
            for prefix in matches
            for option in options
            for suffix in option
        }
        if len(matches) > _MAX_ALTERNATIVES:
            return None
    return matches


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _or_query(clauses: Iterable[frozenset[str]]) -> Query:
    """Return the disjunction, dropping redundant clauses that are supersets of another."""
    distinct = set(clauses)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )


def _and_query(left: Query, right: Query) -> Query:
    """Return the conjunction, falling back to the shorter query if there are too many clauses."""
    if len(left) * len(right) > _MAX_ALTERNATIVES and MATCH_ALL not in (left, right):
        return min(left, right, key=len)
    return _or_query(
        left_clause | right_clause for left_clause in left for right_clause in right
    )
