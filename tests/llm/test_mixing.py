"""Tests for source mixing, checked against iterative allocation of words and blocks."""

import random
from collections import Counter

import pytest

from tallybridge.llm import queries
from tallybridge.llm.mixing import mix_sources, compute_shard_quotas, weights_by_name
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    make_doc,
    create_labels_df,
    make_edge_case_docs,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_mixed_to_targets(spark, data_dir):
    actual = collect_by_doc_id(queries.source_mix(spark, data_dir))
    docs = read_table_rows(data_dir, "documents")
    sizes, sampled_words = Counter(), Counter()
    for row in docs:
        sizes[row["source"]] += len(split_words(row["text"]))
        sampled_words[row["source"]] += actual[row["doc_id"]].taken
    targets = compute_expected_targets(sizes)
    assert sampled_words == pytest.approx(targets, rel=0.002, abs=1)
    for row in docs:
        mixed_row = actual[row["doc_id"]]
        source = row["source"]
        assert (mixed_row.size, mixed_row.source_size) == (
            len(split_words(row["text"])),
            sizes[source],
        )
        assert mixed_row.target == pytest.approx(targets[source])
        assert 0 <= mixed_row.taken <= 2 * mixed_row.size


def test_sample_sources_approximate_targets(spark, sample_dir, no_python_workers):
    assert_mixed_to_targets(spark, sample_dir)


def test_skewed_empty_null_and_high_cardinality_sources_approximate_targets(
    spark, tmp_path, any_slicing
):
    rng = random.Random(8)
    sources = ["hot"] * 40 + [
        None,
        "",
        "Z",
        "\uffff",
        "\U0001f600",
        *map(str, range(60)),
    ]
    rows = [
        make_doc(i, "w " * rng.randrange(40), source=rng.choice(sources))
        for i in range(900)
    ]
    rows += [
        make_doc(1_000, None, source="silent"),
        make_doc(1_001, " ", source="silent"),
    ]
    assert_mixed_to_targets(
        spark, write_corpus(tmp_path, corpus(spark, rows), create_labels_df(spark, []))
    )


@pytest.mark.parametrize(
    "targets", [[530, 240, 230], [50] * 7, [9_000, *range(1, 40)], [4]]
)
def test_quotas_match_highest_quotient_allocation(spark, targets):
    n_blocks = round(sum(targets) / 10)
    allocated = [0] * len(targets)
    expected = []
    for shard in range(3):
        previous = list(allocated)
        while sum(allocated) < n_blocks * (shard + 1) // 3:
            allocated[
                max(
                    range(len(allocated)),
                    key=lambda i: targets[i] / (2 * allocated[i] + 1),
                )
            ] += 1
        expected += [
            (i, shard, previous[i], allocated[i] - previous[i])
            for i in range(len(allocated))
        ]
    sources_df = spark.createDataFrame(
        enumerate(map(float, targets)), "source_no long, target double"
    )
    assert_same_rows(
        compute_shard_quotas(sources_df, block_words=10, n_shards=3), expected
    )


def test_shards_preserve_proportions_and_sampling_is_deterministic_per_seed(spark):
    docs_df = corpus(
        spark, [make_doc(i, "w " * 10, source="abc"[i % 3]) for i in range(360)]
    )

    def run_mix(df, seed):
        return mix_sources(
            df, weights_by_name({"a": 3, "b": 1}), 1 / 3, n_shards=3, seed=seed
        )

    spans_df = run_mix(docs_df, 0).selectExpr("doc_id", "inline(spans)").cache()
    grouped = spans_df.selectExpr(
        "doc_id % 3 AS s", "shard", "end - start AS n"
    ).groupBy("s", "shard")
    assert to_sorted_tuples(grouped.sum("n")) == [
        (s, k, n) for s, n in enumerate((300, 100)) for k in range(3)
    ]
    for seed in (0, 1):
        rerun_df = run_mix(docs_df.repartition(5), seed).selectExpr(
            "doc_id", "inline(spans)"
        )
        assert (to_sorted_tuples(rerun_df) == to_sorted_tuples(spans_df)) == (seed == 0)


def test_edge_case_rows_are_sampled_twice_when_budget_exceeds_epoch_cap(spark):
    rows = make_edge_case_docs()
    mixed_df = mix_sources(
        corpus(spark, rows), weights_by_name({}, 1), total_share=5, max_epochs=2
    )
    sizes = [(row["doc_id"], len(split_words(row["text"]))) for row in rows]
    expected = [(doc_id, 2 * size, 2 * (size > 0)) for doc_id, size in sizes]
    assert_same_rows(mixed_df.select("doc_id", "taken", "copies"), expected)
