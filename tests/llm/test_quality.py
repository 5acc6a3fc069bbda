"""Tests for the pairwise quality ranker. Low-quality documents are corrupted synthetic text."""

import random
import zlib

import pytest

from tallybridge.llm import queries
from tallybridge.llm.quality import (
    PASS_SCORE,
    fit_quality_filter,
    fit_ranker,
    rank_score,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    make_doc,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples

TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:4] * 30),
)


def generate_labeled_docs(n):
    """Return ``n`` documents and their quality labels, corrupting every fifth document."""
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(60, 200), rng.choice(["aa", "cc"]))
        for _ in range(n)
    ]
    texts[::5] = [
        TEXT_CORRUPTORS[i % 3](text.split()) for i, text in enumerate(texts[::5])
    ]
    docs = [make_doc(100 + i, text) for i, text in enumerate(texts)]
    return docs, [(100 + i, int(i % 5 > 0)) for i in range(n)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_documents_meet_recall_thresholds(spark, large_sample_dir):
    scores = collect_by_doc_id(queries.quality_scores(spark, large_sample_dir))
    assert len(scores) == len(read_table_rows(large_sample_dir, "documents"))
    assert all(row.predicted == (row.score >= PASS_SCORE) for row in scores.values())
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores.values())
    held_out = [
        r
        for r in read_table_rows(large_sample_dir, "labels")
        if is_held_out(r["doc_id"])
    ]
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(docs, qualities):
        tables = corpus(spark, docs), create_labels_df(spark, qualities)
        return queries.quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("data"), *tables)
        )

    docs, qualities = generate_labeled_docs(100)
    flipped = [(doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in qualities]
    docs_without_metadata = [{**row, "lang": None, "source": None} for row in docs]
    assert_same_rows(
        compute_scores(docs_without_metadata, flipped), compute_scores(docs, qualities)
    )


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    rng = random.Random(2)
    texts = [
        " ".join(
            word + "#" * (rng.random() < i / 60)
            for word in generate_text(rng, 400).split()
        )
        for i in range(40)
    ]
    docs = corpus(spark, [make_doc(i, text) for i, text in enumerate(texts)])
    pairs = [(i, j) for i in range(0, 40, 2) for j in range(i + 2, 40, 2)] + [(999, 0)]
    ranker = fit_ranker(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    scores = dict(docs.select("doc_id", rank_score(ranker)).collect())
    assert scores[1] > scores[11] > scores[21] > scores[39]


def test_cutoff_matches_requested_quantile(spark):
    docs, qualities = generate_labeled_docs(200)
    quality_filter = fit_quality_filter(
        corpus(spark, docs), create_labels_df(spark, qualities), reject_share=0.5
    )
    assert quality_filter.scores().filter("accepted").count() == pytest.approx(
        100, abs=5
    )


def test_edge_case_rows_are_scored_and_filter_matches_scores(spark):
    docs, qualities = generate_labeled_docs(100)
    docs_df = corpus(spark, docs + make_edge_case_docs())
    noisy_labels = [(None, 1), (10, None), (4, 0), (4, 1), (7_777, 0), *qualities[:9]]
    quality_filter = fit_quality_filter(
        docs_df, create_labels_df(spark, qualities + noisy_labels), max_pairs=150
    )
    scores = quality_filter.scores()
    assert scores.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert (
        to_sorted_tuples(scores.filter("doc_id BETWEEN 100 AND 199").drop("score"))
        == qualities
    )
    accepted_df = quality_filter.keep_accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert to_sorted_tuples(accepted_df.select("doc_id")) == to_sorted_tuples(
        scores.filter("accepted").select("doc_id")
    )


@pytest.mark.parametrize("qualities", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, qualities):
    scores = fit_quality_filter(
        corpus(spark, make_edge_case_docs()), create_labels_df(spark, qualities)
    ).scores()
    assert {(row.score, row.accepted) for row in scores.collect()} == {(0.5, True)}
