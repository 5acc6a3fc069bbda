"""Scan text for credentials using a trigram index and only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query, and the regex runs only on documents whose
postings satisfy that query. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.arrays import let, prefix_sums
from tallybridge.llm.corpus import row_key, text_or_empty
from tallybridge.llm.trigram_index import MATCH_ALL, build_index, search, trigram_query
from tallybridge.plans.joins import MAX_BROADCAST_ROWS
from tallybridge.plans.sieve import sifted
from tallybridge.plans.storage import staged


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    The secret is the capture ``group``, which must end where the match ends. Matches are leftmost
    and non-overlapping; those whose secret is shorter than ``min_length`` are then dropped. A span
    covers only the secret, or with ``whole_match`` also its prefix, such as the key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the secret ``spans`` (kind, start, end) for each input row.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by position in ``rules``; different kinds may overlap. Null text is treated as empty and
    has no spans. Null and duplicate ids are preserved, and empty input produces empty output.
    Pass ``index`` to reuse a stored ``build_index(docs)``.
    """
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, set().union(*(c for query in index_queries.values() for c in query))
        )
    candidates = staged(search(index, index_queries), "candidates")

    def match_rule(rule: Rule, rule_id: int) -> Column:
        matches = _verified_spans(F.col("text"), rule, rule_id)
        return (
            F.when(F.array_contains("queries", rule_id), matches)
            if rule_id in index_queries
            else matches
        )

    spans_by_rule = F.array(
        *[match_rule(rule, rule_id) for rule_id, rule in enumerate(rules)]
    )
    sorted_spans = F.array_sort(F.flatten(F.array_compact(spans_by_rule)))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*[span[f].alias(f) for f in ("kind", "start", "end")]),
    )
    texts = docs.select("doc_id", row_key(), text_or_empty().alias("text"))
    return _with_matching_queries(texts, candidates).select(
        "doc_id", "text", spans.alias("spans")
    )


def _with_matching_queries(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``queries`` that each text satisfies, shuffling at most the likely candidates."""
    if candidates.count() <= MAX_BROADCAST_ROWS:
        return texts.join(F.broadcast(candidates), "row_key", "left")
    texts = sifted(texts, candidates, ["row_key"], "is_likely")
    joined_df = texts.filter("is_likely").join(candidates, "row_key", "left")
    return joined_df.unionByName(
        texts.filter("NOT is_likely"), allowMissingColumns=True
    )


def _verified_spans(text: Column, rule: Rule, rule_id: int) -> Column:
    """Return the spans matched by a rule, or null if its regex does not match.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def extract(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    def get_valid_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    def make_span(length: Column, end: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_id).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = extract(rule.group) if rule.group else matches
        spans = F.zip_with(
            F.zip_with(matches, secrets, get_valid_length),
            prefix_sums(deltas),
            make_span,
        )
        valid_spans = F.filter(spans, lambda s: s["start"].isNotNull())
        return F.when(F.size(matches) > 0, valid_spans)

    return let(extract(0), locate_matches)
