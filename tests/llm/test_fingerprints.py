"""Tests for similarity digests, checked against naive per-window feature selection."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybridge.llm import fingerprints
from tallybridge.llm.fingerprints import MIN_VOTES, N_LEVELS, WINDOW, entropy_levels
from tests.llm.corpora import corpus, make_doc, make_edge_case_docs, generate_text
from tests.support import to_sorted_tuples

RARITY_RANKS = np.random.default_rng(0).permutation(N_LEVELS).astype(np.int32)


def compute_entropy_levels(text):
    return entropy_levels(np.frombuffer(text, np.uint8))


def test_levels_match_per_window_entropy():
    text = (
        generate_text(random.Random(11), 60, "cc").encode()
        + b"=" * 50
        + bytes(range(99))
    )
    histograms = [
        Counter(text[i : i + WINDOW]).values() for i in range(len(text) - WINDOW + 1)
    ]
    entropies = [
        sum(n * math.log(WINDOW / n, WINDOW) for n in counts) for counts in histograms
    ]
    assert compute_entropy_levels(text) == pytest.approx(
        np.array(entropies) * 1000 / WINDOW, abs=1.1
    )


@pytest.mark.parametrize("block", [2**7, 2**16])
def test_selects_windows_meeting_vote_threshold(monkeypatch, block):
    monkeypatch.setattr(fingerprints, "_BLOCK", block)
    rng = random.Random(12)
    texts = [generate_text(rng, n).encode() for n in (9, 300, 12, 40)]
    data, is_window, ends = fingerprints._concat_with_padding(texts)
    expected = []
    for text, end in zip(texts, ends):
        ranks = RARITY_RANKS[compute_entropy_levels(text)]
        runs = (
            range(len(ranks))[max(i - WINDOW, 0) : i]
            for i in range(1, len(ranks) + WINDOW)
        )
        votes = Counter(min(run, key=ranks.item) for run in runs)
        expected += [
            end - len(text) + start for start, n in votes.items() if n >= MIN_VOTES
        ]
    actual = np.concatenate(
        list(fingerprints._select_feature_windows(data, is_window, RARITY_RANKS))
    )
    assert actual.tolist() == expected


def test_digest_is_independent_of_other_texts_in_batch():
    texts = [(row["text"] or "").encode() for row in make_edge_case_docs()]
    unbatched_digests = [
        fingerprints.compute_digests([text], RARITY_RANKS)[0] for text in texts
    ]
    assert fingerprints.compute_digests(texts, RARITY_RANKS) == unbatched_digests
    assert [bool(digest) for digest in unbatched_digests] == [
        bool(text) for text in texts
    ]


def test_rarity_ranks_order_entropy_levels_by_frequency(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, n) for n in (20, 30_000, 500)]
    rarity_ranks = fingerprints.fit_rarity_ranks(
        corpus(spark, [make_doc(1, text) for text in [*texts, None]])
    )
    counts = sum(
        np.bincount(compute_entropy_levels(text.encode()), minlength=N_LEVELS)
        for text in texts
    )
    ranked_counts = counts[rarity_ranks.argsort()][: -fingerprints._WEAK_LEVEL]
    assert ranked_counts.tolist() == sorted(counts[fingerprints._WEAK_LEVEL :])


def test_similarity_approximates_text_overlap(spark):
    rng = random.Random(14)
    text = generate_text(rng, 4_000)[:20_000]
    other = generate_text(rng, 4_000)[:20_000]
    overlaps = [0, 0.25, 0.5, 0.75, 1]
    offsets = [int(overlap * len(text)) for overlap in overlaps]
    docs_df = corpus(
        spark, [make_doc(offset, text[:offset] + other[offset:]) for offset in offsets]
    )
    rarity_ranks = fingerprints.fit_rarity_ranks(docs_df)
    doc_digest, ref_digest = (
        fingerprints.fingerprint(c, rarity_ranks) for c in (F.col("text"), F.lit(text))
    )
    comparison = fingerprints.compare_texts(F.col("text"), [F.lit(text)], rarity_ranks)
    result_df = docs_df.select(
        "doc_id", fingerprints.likeness(ref_digest, doc_digest), doc_digest, comparison
    )
    rows = sorted(result_df.collect())
    assert [row[1] for row in rows] == pytest.approx(overlaps, abs=0.06)
    for _, similarity, digest, single_pass_result in rows:
        assert single_pass_result.fingerprints[0] == digest
        assert single_pass_result.likeness == pytest.approx([similarity])


def test_edge_case_similarity_to_self_and_to_empty_text(spark):
    assert fingerprints.fingerprint_documents(corpus(spark, [])).collect() == []
    docs_df = fingerprints.fingerprint_documents(corpus(spark, make_edge_case_docs()))
    digest = F.col("fingerprint")
    others = digest, F.lit(None).cast("string")
    result_df = docs_df.select(
        digest == "", *[fingerprints.likeness(digest, other) for other in others]
    )
    assert Counter(to_sorted_tuples(result_df)) == {
        (True, 1, 1): 3,
        (False, 1, 0): len(make_edge_case_docs()) - 3,
    }
