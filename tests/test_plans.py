"""Test that skew-aware operators match native Spark results and distribute work across tasks."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybridge.plans import hot_keys, joins, sieve, storage
from tallybridge.plans import sequences as seq
from tallybridge.plans.components import connected_components
from tallybridge.plans.copies import deduplicate_within_batches
from tests.support import assert_same_rows, setting, to_sorted_tuples

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows share one key and time; a sixth have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN string(id % 997) END AS key",
        "if(id % 3 = 0, 0, nullif(pmod(hash(id), 50), 7)) AS time",
        "if(id % 5 = 0 OR id BETWEEN 9000 AND 21000, NULL, hash(id, 1) % 100) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def largest_share_of_hot_key(df):
    rows_with_partition = to_sorted_tuples(df.select(F.spark_partition_id(), "*"))
    hot_partition_ids = [row[0] for row in rows_with_partition if "hot" in row]
    return max(map(hot_partition_ids.count, set(hot_partition_ids))) / len(
        hot_partition_ids
    )


def test_scans_match_native_window_functions(skewed, any_slicing):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    desc_window = Window.partitionBy("key").orderBy(F.desc("time"), F.desc("id"))
    preceding_frame = (Window.unboundedPreceding, -1)
    cases = [
        (seq.running_sum(value), F.sum(value).over(window)),
        (seq.running_min(value), F.min(value).over(window)),
        (seq.running_max(value), F.max(value).over(window)),
        (seq.running_count(), F.row_number().over(window)),
        (seq.running_count(value > 0), F.count_if(value > 0).over(window)),
        (
            seq.group_aggregate(F.sum, value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        (
            seq.previous_non_null(value),
            F.last(value, True).over(window.rowsBetween(*preceding_frame)),
        ),
        (
            seq.next_non_null(value),
            F.last(value, True).over(desc_window.rowsBetween(*preceding_frame)),
        ),
    ]
    scans = {f"c{i}": scan for i, (scan, _) in enumerate(cases)}
    actual_df = seq.build_sequences(skewed, ["key"], ["time", "id"]).scan(**scans).rows
    assert_same_rows(actual_df, skewed.select("*", *[column for _, column in cases]))


def test_with_next_matches_native_lead(skewed, any_slicing):
    next_row = F.lead(F.struct("value")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    actual_df = seq.with_next(skewed, ["key"], ["time", "id"], ["value"])
    assert_same_rows(actual_df, skewed.withColumn("next", next_row))


def test_scans_can_be_chained_and_reordered(skewed, any_slicing):
    ascending = seq.build_sequences(skewed, ["key"], ["id"]).scan(
        up=seq.running_count()
    )
    descending = ascending.reorder(-F.col("up")).scan(down=seq.running_count())
    result_df = descending.scan(size=seq.group_aggregate(F.max, F.col("down"))).rows
    assert result_df.filter("up + down = size + 1").count() == N_ROWS


def test_scan_distributes_hot_key_duplicates_across_partitions(
    skewed, tiny_slices, fixed_partitions
):
    result_df = (
        seq.build_sequences(skewed, ["key"], ["time", "id"])
        .scan(n=seq.running_count())
        .rows
    )
    assert largest_share_of_hot_key(result_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(skewed, tiny_slices, how):
    lookup_df = skewed.filter("id < 600").groupBy("key").agg(F.max("id").alias("found"))
    actual_df = joins.lookup_join(skewed, lookup_df, ["key"], how, row_id="id")
    assert_same_rows(actual_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("n_left", "n_right"), [(300, 300), (3_000, 5), (5, 3_000), (300, 0)]
)
def test_many_to_many_join_matches_native_join(
    skewed, tiny_slices, how, n_left, n_right
):
    left_df = skewed.filter(F.col("id") < n_left).select("key", "id")
    right_df = skewed.filter(F.col("id") < n_right).select(
        "key", F.col("id").alias("other")
    )
    actual_df = joins.join_many_to_many(
        left_df, right_df, ["key"], how, left_id="id", right_id="other"
    )
    assert_same_rows(actual_df, left_df.join(right_df, "key", how))


def test_join_distributes_key_skewed_on_either_side(
    skewed, tiny_slices, fixed_partitions
):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        largest_share_of_hot_key(
            joins.lookup_join(skewed, lookup_df, ["key"], row_id="id")
        )
        < 0.5
    )
    joined_df = joins.join_many_to_many(
        lookup_df, skewed, ["key"], left_id="last", right_id="id"
    )
    assert largest_share_of_hot_key(joined_df) < 0.5


def test_join_distributes_key_skewed_on_both_sides(spark):
    def create_skewed_df(id_col):
        return spark.range(200_000).selectExpr(
            f"id AS {id_col}", "greatest(id, 2999) AS key"
        )

    joined_df = joins.join_many_to_many(
        create_skewed_df("a"), create_skewed_df("b"), ["key"], left_id="a", right_id="b"
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash("a", "b"))
    )
    _, counts, checksums = zip(*partition_stats_df.collect())
    expected_df = (
        create_skewed_df("a")
        .join(create_skewed_df("b"), "key")
        .agg(F.count("*"), F.sum(F.hash("a", "b")))
    )
    assert (sum(counts), sum(checksums)) == expected_df.first()
    assert max(counts) < sum(counts) / 4


def test_only_small_tables_are_broadcast(spark, tiny_slices, capsys):
    for n_rows, is_broadcast in ((10, True), (11, False)):
        spark.range(99).join(
            joins.broadcast_if_small(spark.range(n_rows), 10), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_prefilter_keeps_all_matching_rows(spark, skewed):
    keys_df = skewed.filter("id IN (0, 1)")
    expected_df = skewed.filter("key IS NULL OR key = 'hot'")
    assert_same_rows(joins.prefilter_by_keys(skewed, keys_df, ["key"]), expected_df)
    oversized_keys_df = spark.range(-joins.MAX_BROADCAST_ROWS, 100)
    retained_ids = {
        row.id
        for row in joins.prefilter_by_keys(skewed, oversized_keys_df, ["id"]).collect()
    }
    assert retained_ids >= set(range(100))
    assert len(retained_ids) < 150


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(sieve.MAX_KEYS // 4)
    filtered_df = sieve.sifted(
        spark.range(-100_000, 100_000), keys_df, ["id"], "passes"
    ).filter("passes")
    counts = dict(filtered_df.groupBy(F.col("id") >= 0).count().collect())
    assert counts[True] == 100_000
    assert counts[False] < 1_000


def test_bloom_filter_handles_null_keys_empty_key_set_and_overflow(skewed):
    def apply_filter(keys_df, max_keys):
        return (
            sieve.sifted(skewed, keys_df, ["key"], "ok", max_keys)
            .filter("ok")
            .drop("ok")
        )

    keys_df = skewed.filter("id IN (0, 1)")
    assert_same_rows(
        apply_filter(keys_df, 2), skewed.filter("key IS NULL OR key = 'hot'")
    )
    assert apply_filter(keys_df, 1).count() == N_ROWS
    assert apply_filter(keys_df.limit(0), 1).isEmpty()


def test_batch_deduplication_reduces_duplicates_before_shuffle(skewed):
    deduplicated_df = deduplicate_within_batches(skewed.coalesce(1), "key")
    assert deduplicated_df.filter("key = 'hot'").count() <= 3
    assert_same_rows(
        deduplicated_df.select("key").distinct(), skewed.select("key").distinct()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, any_slicing):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(2_000)] + [
        (3_000, i) for i in range(3_001, 5_000)
    ]
    edges += [
        (rng.randrange(6_000, 6_500), rng.randrange(6_500, 7_000)) for _ in range(500)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    actual_df = labels_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    expected = {
        id(component): (sorted(component),) for component in component_by_node.values()
    }
    assert_same_rows(actual_df.drop("component"), expected.values())


def test_checkpoints_use_configured_directory(spark):
    storage.checkpoint_to_storage(spark.range(3))
    assert spark.conf.get(storage.CHECKPOINT_SETTING, "") in storage.shared_folder(
        spark
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_hot_key_detection_is_skipped_only_for_small_row_bounds(skewed, tiny_slices):
    failing_df = skewed.filter("raise_error(string(id)) IS NULL")
    with hot_keys.rows_at_most(10):
        assert hot_keys.find_hot_keys(failing_df, ["key"], F.lit(0)) is None
        assert hot_keys.find_salt_grids(failing_df, failing_df, ["key"]) is None
    assert hot_keys.find_hot_keys(skewed, ["key"], F.lit(0))
    with hot_keys.rows_at_most(N_ROWS):
        assert hot_keys.find_hot_keys(skewed, ["key"], F.lit(0))
