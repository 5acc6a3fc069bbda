"""Tests for sharding with virtual slots."""

import zlib
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from tallybridge.llm import queries, sharding
from tests.llm.corpora import corpus, make_edge_case_docs
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples


@pytest.fixture
def records(spark):
    """Return skewed records: one third share a single text and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot', 30), concat(id DIV 3, repeat('x', id DIV 3 % 170)))"
    return sharding.with_size_and_hash(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def compute_skew_ratio(records, slot_map):
    shard_sizes = dict(
        sharding.assign_shards(records, slot_map).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(slot_map.n_shards))
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_manifest_assigns_contiguous_positions_to_all_documents(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    shards = defaultdict(list)
    for row in manifest.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(records):
    slot_map = sharding.plan_shards(records, 8)
    assert compute_skew_ratio(records, slot_map) < 1.01
    assignments = (
        sharding.assign_shards(records, slot_map).select("text", "shard").distinct()
    )
    assert assignments.groupBy("text").count().filter("count > 1").count() < 10


@pytest.mark.parametrize("n_shards", [7, 8, 9])
def test_rebalancing_moves_few_slots_and_retains_all_map_versions(
    spark, records, tmp_path, n_shards
):
    initial_map = sharding.plan_shards(records, 8)
    rebalanced_map = sharding.rebalance(initial_map, records, n_shards)
    assert compute_skew_ratio(records, rebalanced_map) < 1.02
    n_moved = sum(
        old != new for old, new in zip(initial_map.shard_of, rebalanced_map.shard_of)
    )
    assert n_moved <= abs(n_shards - 8) * sharding.N_SLOTS / 7

    for slot_map in (initial_map, rebalanced_map):
        sharding.save_map(spark, slot_map, str(tmp_path))
    assert sharding.load_map(spark, str(tmp_path)) == rebalanced_map
    assert sharding.load_map(spark, str(tmp_path), version=1) == initial_map
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.save_map(spark, initial_map, str(tmp_path))


def test_edge_case_rows_are_all_written_and_assigned_positions(spark, tmp_path):
    docs = corpus(spark, make_edge_case_docs())
    slot_map = sharding.plan_shards(sharding.with_size_and_hash(docs), 3)
    sharding.write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text", "row"), docs.select("doc_id", "text", "row")
    )

    positions_df = sharding.with_positions(
        sharding.assign_shards(sharding.with_size_and_hash(docs), slot_map)
    )
    row_counts = written_df.groupBy("shard").count().collect()
    expected = [
        (shard, position)
        for shard, n_rows in sorted(row_counts)
        for position in range(n_rows)
    ]
    assert to_sorted_tuples(positions_df.select("shard", "position")) == expected
