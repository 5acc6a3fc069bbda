"""Tests for the pipeline from raw documents to packed sequences.

The low-quality documents and duplicates are synthetic.
"""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallybridge.llm import queries
from tallybridge.llm.corpus import (
    filter_kept_rows,
    read_corpus_table,
    row_key,
    replicate_rows,
)
from tallybridge.plans.sieve import MAX_KEYS, sifted
from tallybridge.plans.storage import staged
from tests.llm.corpora import (
    corpus,
    make_doc,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_tuples


def ids_of(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    texts = [generate_text(rng, 200) for _ in range(90)]
    rows = [make_doc(i, text, source="abc"[i % 3]) for i, text in enumerate(texts)]
    rows += [
        make_doc(100 + i, generate_text(rng, 200).replace(" ", "### "))
        for i in range(20)
    ]
    rows += [make_doc(200 + i, texts[i % 3].replace(" ", "  ", i)) for i in range(10)]
    rows += [make_doc(300 + i, f"{texts[i]} ka") for i in range(10)]
    quality_labels = [(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(15)]
    docs_df = corpus(spark, rows)
    data_dir = write_corpus(tmp_path, docs_df, create_labels_df(spark, quality_labels))

    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir), name))
    _, filtered_df, exact_dedup_df, near_dedup_df, mixed_df, packed_df = results

    assert ids_of(filtered_df) == Counter(
        [*range(90), *range(200, 210), *range(300, 310)]
    )
    assert ids_of(exact_dedup_df) == Counter([*range(90), *range(300, 310)])
    assert ids_of(near_dedup_df) == Counter(range(90))
    assert set(to_sorted_tuples(mixed_df)) <= set(to_sorted_tuples(docs_df))
    counts_by_source = dict(mixed_df.groupBy("source").count().collect())
    assert counts_by_source == pytest.approx({"a": 60, "b": 25, "c": 50}, abs=1)
    assert ids_of(packed_df) == ids_of(mixed_df)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_docs()
    docs_df = corpus(spark, rows)
    data_dir = write_corpus(tmp_path, docs_df, create_labels_df(spark, []))
    *stage_dfs, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs)

    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = map(ids_of, stage_dfs)
    assert filtered_ids == ids_of(docs_df) == ids_of(packed_df.filter("piece = 0"))
    assert filtered_ids - exact_dedup_ids == {10: 2, None: 2, -2: 1}
    assert filtered_ids - near_dedup_ids == {10: 2, None: 1}
    non_blank_ids = Counter(row["doc_id"] for row in rows if split_words(row["text"]))
    assert mixed_ids <= non_blank_ids + non_blank_ids
    assert set(mixed_ids) == set(non_blank_ids)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.languages,
        queries.secret_spans,
        queries.shard_manifest,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    data_dir = write_corpus(tmp_path, corpus(spark, []), create_labels_df(spark, []))
    assert query(spark, data_dir).collect() == []


def test_replicate_rows_shuffles_texts_once(spark, sample_dir, tiny_slices, capsys):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    decisions_df = staged(
        docs_df.select(row_key(), F.lit(1).alias("copies")), "decisions"
    )
    replicate_rows(docs_df, decisions_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("max_keys", [0, MAX_KEYS])
def test_filter_kept_rows_matches_replicate_rows_with_or_without_prefilter(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(
        "tallybridge.llm.corpus.sifted", partial(sifted, max_keys=max_keys)
    )
    rows = make_edge_case_docs() + [
        make_doc(100 + i, f"text {i % 7}") for i in range(50)
    ]
    rows += [make_doc(200, "twice", source=source) for source in "ba"] + [
        make_doc(201, "twice")
    ] * 2
    docs_df = corpus(spark, rows)
    decisions_df = docs_df.select(
        row_key(), F.expr("nvl(doc_id % 3 <> 0, true) AS kept")
    )
    expected_df = replicate_rows(
        docs_df, decisions_df.distinct().withColumn("copies", F.col("kept").cast("int"))
    )
    result_df = filter_kept_rows(docs_df, decisions_df, F.col("kept"))
    assert_same_rows(result_df, expected_df)
    assert to_sorted_tuples(
        result_df.filter("doc_id IN (200, 201)").select("doc_id", "source")
    ) == [(200, "a")]
