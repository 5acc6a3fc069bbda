"""Tests for exact deduplication, checked against reference SQL."""

from pyspark.sql import functions as F

from tallybridge.llm import exact_dedup, queries
from tallybridge.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    make_doc,
    query_documents,
    create_labels_df,
    make_edge_case_docs,
    write_corpus,
)
from tests.support import assert_same_rows


def test_sample_documents_match_reference_sql(spark, sample_dir, no_python_workers):
    expected = query_documents(sample_dir, EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_edge_cases_and_hot_key_spanning_ranges_match_reference_sql(spark, tmp_path):
    variants = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a\x1fb",
    ]
    rows = make_edge_case_docs() + [
        make_doc(100 + i, variants[min(i % 20, 7 * (i % 2))]) for i in range(600)
    ]
    rows += [make_doc(1_000 + i, text) for i, text in enumerate(variants)]
    rows += [
        make_doc(2_000 + i, f"{'the same opening ' * 9}{i % 150}") for i in range(300)
    ]
    data_dir = write_corpus(tmp_path, corpus(spark, rows), create_labels_df(spark, []))
    expected = query_documents(data_dir, EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("0" * 64))
    rows = [make_doc(i, f"{'x' * 40}{i % 3}") for i in range(90)]
    actual = collect_by_doc_id(exact_dedup.find_exact_duplicates(corpus(spark, rows)))
    assert [actual[i][1:4] for i in range(90)] == [
        (i % 3, 30, i < 3) for i in range(90)
    ]


def test_hot_key_is_sorted_across_multiple_tasks(spark, monkeypatch):
    staged_dfs = []
    original_staged = exact_dedup.staged
    monkeypatch.setattr(
        exact_dedup,
        "staged",
        lambda *args: staged_dfs.append(original_staged(*args)) or staged_dfs[0],
    )
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 'hot', hex(id)) AS text"
    )
    assert (
        exact_dedup.find_exact_duplicates(docs_df)
        .filter("keep_id = 1 AND group_size = 6000")
        .count()
        == 6_000
    )
    assert staged_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0] < 2_000
