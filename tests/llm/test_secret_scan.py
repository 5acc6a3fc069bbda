"""Test secret scanning against a brute-force regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.llm import queries
from tallybridge.llm.secret_scan import FORMAT_RULES, RULES, find_secrets
from tallybridge.llm.trigram_index import MATCH_ALL, build_index, search, trigram_query
from tests.llm.corpora import corpus, make_doc, make_edge_case_docs
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", f"(?i){ASSIGNMENT_PATTERN}", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
    *[(rule.kind, rule.pattern, rule.group, rule.min_length) for rule in FORMAT_RULES],
]
FRAGMENTS = [
    *(
        "token",
        "ToKen: ",
        "to\u212aen=",
        "API_KEY = '",
        'apikey":"',
        "passwd=",
        "secret",
        "=",
        " ",
    ),
    *(
        "AKIA",
        "akia",
        "EXAMPLE0",
        "0123456789ab",
        "deadbeef",
        "short",
        "\U0001f600",
        "İ",
        "\n",
    ),
    *(
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
        "-----BEGIN TEST PRIVATE KEY-----",
        "a://me:pw@host",
    ),
    "eyJmadeup00.eyJmadeup00.madeup00",
]


def find_expected_spans(text):
    matches = [
        (
            match.start(0 if kind == "assign" else group),
            rule_index,
            kind,
            match.end(group),
        )
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_sample_document_spans_match_reference(spark, sample_dir, no_python_workers):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected, kinds = [], ("assign", "access", "hex")
    for row in read_table_rows(sample_dir, "documents"):
        spans = find_expected_spans(row["text"])
        digest = hashlib.sha256(
            format_spans(s for s in spans if s[0] in kinds).encode()
        ).hexdigest()
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append((row["doc_id"], *counts, digest, format_spans(spans)))
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    # These are fake test credentials.
    expected = {
        "password=abcdef": [("assign", 0, 15)],
        "password=abcde": [],
        "token=token: abcdefgh": [],
        "passwd=abc \U0001f600 API_KEY' : 'abcdef'": [("assign", 13, 31)],
        f'token = "{"f" * 24}"': [("assign", 0, 33), ("hex", 9, 33)],
        f"secret:AKIA{'Z' * 16}": [("assign", 0, 27), ("access", 7, 27)],
        f"{'0' * 23}apikey=uvwxyz": [("hex", 0, 24), ("assign", 23, 36)],
        "a://me:pw@host": [("url_password", 7, 9)],
    }
    actual = find_secrets(
        corpus(spark, [make_doc(i, text) for i, text in enumerate(expected)])
    )
    assert {
        row.text: list(map(tuple, row.spans)) for row in actual.collect()
    } == expected


@pytest.mark.parametrize(
    ("has_full_index", "max_broadcast_rows"),
    [(False, 1_000), (True, 1_000), (False, 0)],
)
def test_indexed_scan_finds_all_spans(
    spark, monkeypatch, has_full_index, max_broadcast_rows
):
    monkeypatch.setattr(
        "tallybridge.llm.secret_scan.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    rng = random.Random(7)
    rows = [
        make_doc(100 + i, "".join(rng.choices(FRAGMENTS, k=i % 40))) for i in range(400)
    ]
    rows += [make_doc(98, "token: token: abcdefgh AKIA" + "Z" * 16)]
    rows += [make_doc(99, f"token={'f' * 24} " * 5_000)]
    rows += (
        make_edge_case_docs()
        + [make_doc(None, "secret=repeated"), make_doc(10, "secret=repeated")] * 2
    )
    docs = corpus(spark, rows)
    actual = find_secrets(
        docs, index=build_index(docs) if has_full_index else None
    ).collect()
    expected = [(row["doc_id"], find_expected_spans(row["text"])) for row in rows]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual], expected
    )
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    {
        "AKIA[A-Z0-9]+": ["aki kia"],
        "api_?key": ["api pik ike key", "api pi_ i_k _ke key"],
        "abc.*(def|g[hi]j)+": ["abc def", "abc ghj", "abc gij"],
        "(abc)*def": ["def"],
    }.items(),
)
def test_trigram_query_extracts_required_trigrams(pattern, clauses):
    assert trigram_query(pattern) == {frozenset(clause.split()) for clause in clauses}


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "[^a]bc", r"\p{L}abc", "[a-z&&[^b]]cd", "(?!abc)x"],
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_every_regex_match_satisfies_its_trigram_query(data):
    atoms = st.sampled_from(["a", "Bc", "abc", "[abC]", "[^a]", "[a-c]", ".", r"\d"])
    templates = st.sampled_from(
        ["{}{}", "{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "{}({})*"]
    )
    pattern = data.draw(
        st.recursive(atoms, lambda p: st.builds(str.format, templates, p, p))
    )
    text = data.draw(st.from_regex(pattern, fullmatch=True)).lower()
    assert any(
        all(trigram in text for trigram in clause) for clause in trigram_query(pattern)
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    docs = corpus(
        spark,
        [
            make_doc(1, "kia aki"),
            make_doc(2, "akin"),
            make_doc(2, "akin"),
            make_doc(3, "none"),
        ],
    )
    candidates = search(build_index(docs), {7: trigram_query("AKIA")})
    assert to_sorted_tuples(candidates.select("row_key.doc_id", "queries")) == [
        (1, [7])
    ]
