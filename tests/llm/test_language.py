"""Tests for language identification and mixture proportions."""

import random

import pytest

from tallybridge.llm import queries
from tallybridge.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    corpus,
    make_doc,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        make_doc(i, generate_text(rng, 300, lang), lang)
        for i in range(10)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        corpus(spark, [*rows, make_doc(50, "123", "digits"), make_doc(51, "abc", None)])
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = collect_by_doc_id(queries.languages(spark, sample_dir))
    rows = [
        row
        for row in read_table_rows(sample_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in rows
    ) >= 0.99 * len(rows)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(5)
    # The checksum of doc_id 6 puts it in the held-out split.
    docs_df = corpus(
        spark,
        [
            make_doc(1, generate_text(rng, 50)),
            make_doc(6, generate_text(rng, 50, "cc"), "cc"),
        ],
    )
    result_df = queries.languages(
        spark, write_corpus(tmp_path, docs_df, create_labels_df(spark, []))
    )
    assert to_sorted_tuples(result_df.select("held_out", "lang_pred")) == [
        (False, "aa"),
        (True, "aa"),
    ]


def test_identifies_languages_and_proportions_in_mixed_texts(spark, model):
    rng = random.Random(6)
    word_counts = [
        {"aa": 200},
        {"bb": 300, "aa": 100},
        {"cc": 300, "aa": 300, "bb": 40},
    ]
    segments = [
        {lang: generate_text(rng, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    docs_df = corpus(
        spark,
        [make_doc(i, " ".join(texts.values())) for i, texts in enumerate(segments)],
    )
    for i, row in collect_by_doc_id(identify_languages(docs_df, model)).items():
        sizes = [len(text.encode()) for text in segments[i].values()]
        assert [lang for lang, _ in row.mixture] == list(segments[i])
        proportions = [proportion for _, proportion in row.mixture]
        assert proportions == pytest.approx(
            [size / sum(sizes) for size in sizes], abs=0.03
        )
        assert (row.lang_pred, row.score) == row.mixture[0]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    result_df = identify_languages(corpus(spark, make_edge_case_docs()), model)
    expected = [
        (row["doc_id"], any(map(str.isalpha, row["text"] or "")))
        for row in make_edge_case_docs()
    ]
    assert_same_rows(result_df.selectExpr("doc_id", "lang_pred <> 'und'"), expected)
    assert_same_rows(
        result_df.selectExpr("doc_id", "score > 0 AND score <= 1"), expected
    )


def test_empty_model_predicts_undetermined(spark):
    result_df = identify_languages(
        corpus(spark, make_edge_case_docs()), fit_language_model(corpus(spark, []))
    )
    assert to_sorted_tuples(result_df.select("lang_pred", "score").distinct()) == [
        ("und", 0)
    ]


def test_rejects_too_many_languages(spark):
    rows = [make_doc(i, "text", f"lang{i}") for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(corpus(spark, rows))
