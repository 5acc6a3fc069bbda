"""Tests for near deduplication, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallybridge.llm import hyperminhash, near_dedup, queries
from tallybridge.llm.near_dedup import find_near_duplicates
from tallybridge.llm.queries_sql import NEAR_DUPLICATES
from tests.llm.corpora import (
    corpus,
    make_doc,
    query_documents,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width, threshold_percent):
    sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(sets[i]), label, i == label) for i, label in enumerate(labels)]


def generate_edge_case_texts():
    """Generate edge cases for near-duplicate detection.

    Covers a large duplicate cluster, a transitive chain, variants on either side of the
    similarity threshold, texts with a shared passage, and short texts.
    """
    rng = random.Random(3)

    def mutate_text(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        return " ".join(words)

    cluster_base, borderline_base, passage, *chain = (
        generate_text(rng, 150) for _ in range(4)
    )
    for _ in range(25):
        chain.append(mutate_text(chain[-1], 3))
    numbers = [str(n) for n in range(22)]
    texts = [
        *chain,
        *[mutate_text(cluster_base, rng.randrange(2)) for _ in range(120)],
        *[mutate_text(borderline_base, rng.randrange(2, 5)) for _ in range(90)],
        *[f"{passage} {generate_text(rng, rng.randrange(8, 70))}" for _ in range(50)],
        *[" ".join(numbers[:n]) for n in (22, 19, 16)],
        *[None, "", " ", "a", "A", "a b", "a\tB ", "b a", "É", "é", "a a a a", "a a a"],
    ]
    return rng.sample(texts, len(texts))


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"), [(3, 85, 20_000), (5, 80, 5_000)]
)
def test_groups_match_brute_force(spark, width, percent, block_weight):
    texts = generate_edge_case_texts()
    docs_df = corpus(spark, [make_doc(i, text) for i, text in enumerate(texts)])
    result_df = find_near_duplicates(docs_df, width, percent, block_weight).drop(
        "row_key", "keep_key"
    )
    assert to_sorted_tuples(result_df) == brute_force_duplicate_groups(
        texts, width, percent
    )


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_text(rng, 150)
    texts = [f"{passage} {generate_text(rng, 45)}" for _ in range(400)]
    texts += [f"{text} ka" for text in texts[:5]]
    links_spy = Mock(wraps=near_dedup.confirmed_links)
    monkeypatch.setattr(near_dedup, "confirmed_links", links_spy)
    docs_df = corpus(spark, [make_doc(i, text) for i, text in enumerate(texts)])
    result_df = find_near_duplicates(docs_df, block_weight=10_000).drop(
        "row_key", "keep_key"
    )
    assert to_sorted_tuples(result_df) == brute_force_duplicate_groups(texts, 5, 80)
    candidate_groups = links_spy.call_args.args[0].groupBy("meeting").count().collect()
    assert sum(size**2 for _, size in candidate_groups) < len(texts) ** 2 / 10


def test_returns_one_result_per_edge_case_row(spark, tiny_slices):
    rows = make_edge_case_docs()
    result_df = find_near_duplicates(corpus(spark, rows))
    shingle_counts = [(row["doc_id"], len(shingles(row["text"], 5))) for row in rows]
    assert_same_rows(result_df.select("doc_id", "n_shingles"), shingle_counts)
    assert to_sorted_tuples(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(None, 4)]


@pytest.mark.parametrize("size", [20, 300, 20_000])
@pytest.mark.parametrize("similarity", [0, 0.5, 0.9])
def test_estimates_are_unbiased_for_sets_of_any_size(size, similarity):
    rng = np.random.default_rng(size)
    estimates = []
    n_exclusive = round(size * (1 - similarity) / 2)
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        sets = [np.sort(union[n_exclusive:]), np.sort(union[:-n_exclusive])]
        left, right = hyperminhash.compute_registers(sets)
        probabilities = hyperminhash.leading_zero_probabilities(
            np.array([len(hashes) for hashes in sets])
        )
        estimates.append(
            hyperminhash.corrected_similarity((left == right).mean(), *probabilities)
        )
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.012 if similarity else 0.0005
    )
    assert np.std(estimates) < 0.05
