"""Near-duplicate detection using LSH banding of HyperMinHash registers.

Documents with identical shingle sets collapse into one *node*. Nodes that match on a whole band of
registers share a *bucket*. Two nodes in a bucket are linked if their collision-corrected Jaccard
estimate passes a prefilter and their full shingle sets then confirm the match.

Pairs within a bucket are never materialised, and bucket sizes are not capped:

1. Each node is compared only with its bucket's pivot (the smallest node id), which connects large
   clusters of near duplicates in linear time.
2. In buckets that still contain several components, nodes outside the largest component are
   compared with all other nodes.
3. If there are thousands of such nodes, as when unrelated texts share boilerplate, they are compared
   only with nodes that share a rare shingle with them. This prefix filter has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.llm.batches import make_text_udf
from tallybridge.llm.corpus import row_key, text_or_empty
from tallybridge.llm.hyperminhash import (
    N_REGISTERS,
    REGISTER,
    SKETCH_TYPE,
    build_shingle_sets,
    build_sketches,
)
from tallybridge.llm.tiles import BLOCK_WEIGHT, NODE_WEIGHT, Similarity, confirmed_links
from tallybridge.plans.components import connected_components
from tallybridge.plans.joins import lookup_join, prefilter_by_keys
from tallybridge.plans.storage import staged

_HOT_GROUP_BLOCKS = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the rows to keep.

    Returns one row per input row: doc_id, n_shingles, component_id, kept, row_key and keep_key.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component (nulls last), and
    rows with that id are ``kept``. ``keep_key`` identifies one row even with duplicate ids. Null
    texts and texts without words are never linked. Empty input gives empty output.
    """
    similarity = Similarity(shingle_words, min_percent)
    sketch = make_text_udf(
        lambda texts: build_sketches(texts, shingle_words), SKETCH_TYPE
    )(text_or_empty())
    sketches = staged(
        docs.select(row_key(), sketch.alias("s")).select("row_key", "s.*"), "sketches"
    )
    nodes = staged(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "registers")
        .agg(_first_key().alias("row_key"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    members = _find_shared_buckets(nodes, similarity.band_width)
    candidates = _with_texts(
        nodes.join(members.select("node").distinct(), "node"), docs
    )

    def find_components(groups: DataFrame) -> DataFrame:
        edges = confirmed_links(groups, candidates, similarity, block_weight)
        return staged(connected_components(edges), "components")

    pivot_components = find_components(_build_pivot_groups(members))
    remaining = _with_component_labels(
        members.filter("node <> pivot AND n_nodes > 2"), pivot_components
    )
    groups = _build_cross_component_groups(staged(remaining, "members"))
    merged = find_components(
        _split_hot_groups(groups, candidates, similarity, block_weight)
    )
    labelled = _with_component_labels(
        nodes.select("set_digest", "row_key", "node"), pivot_components, merged
    )
    return _build_dedup_decisions(sketches, staged(labelled, "labels"))


def _first_key() -> Column:
    return F.min_by("row_key", F.struct(F.col("row_key.doc_id").isNull(), "row_key"))


def _find_shared_buckets(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return the members of multi-node buckets: bucket, band, node, weight, pivot, n_nodes."""
    band_bytes = band_width * REGISTER.itemsize
    bands = F.explode(F.sequence(F.lit(0), F.lit(N_REGISTERS // band_width - 1)))
    band_registers = F.substring(
        "registers", F.col("band") * band_bytes + 1, band_bytes
    )
    entries = nodes.withColumn("band", bands).select(
        F.xxhash64("band", band_registers).alias("bucket"),
        "band",
        "node",
        (F.col("n_shingles") + NODE_WEIGHT).alias("weight"),
    )
    shared_buckets = staged(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1"),
        "buckets",
    )
    return staged(
        lookup_join(entries, shared_buckets, ["bucket"], "inner", row_id="node"),
        "members",
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the given nodes and their sketches to their texts. Later stages read only these texts."""
    nodes = staged(
        nodes.select("node", "row_key", "n_shingles", "registers"), "candidates"
    )
    texts = prefilter_by_keys(
        docs.select(row_key(), text_or_empty().alias("text")), nodes, ["row_key"]
    )
    return staged(
        texts.dropDuplicates(["row_key"]).join(nodes, "row_key"), "candidates"
    )


def _with_component_labels(df: DataFrame, *component_maps: DataFrame) -> DataFrame:
    """Add ``label``, starting from the node id and applying each component mapping in order."""
    df = df.withColumn("label", F.col("node"))
    for components in component_maps:
        joined = lookup_join(
            df, components.toDF("label", "component"), ["label"], row_id="node"
        )
        df = joined.withColumn("label", F.coalesce("component", "label")).drop(
            "component"
        )
    return df


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, in which it probes the other nodes of all its buckets."""
    groups = members.select(
        F.col("pivot").alias("meeting"),
        F.lit(0).alias("band"),
        "node",
        F.col("node").alias("label"),
        "weight",
        (F.col("node") == F.col("pivot")).alias("is_probe"),
    )
    return staged(groups.distinct(), "meetings")


def _build_cross_component_groups(members: DataFrame) -> DataFrame:
    """Build comparison groups whose probes are the nodes outside a bucket's largest component."""
    mixed_buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    mixed_members = lookup_join(
        members, staged(mixed_buckets, "buckets"), ["bucket"], "inner", row_id="node"
    )
    groups = mixed_members.select(
        F.col("bucket").alias("meeting"),
        "band",
        "node",
        "label",
        "weight",
        (F.col("label") != F.col("largest")).alias("is_probe"),
    )
    return staged(groups, "meetings")


def _split_hot_groups(
    groups: DataFrame, candidates: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Split skewed groups (high total probe weight) by regrouping their nodes on rare shingles."""
    probe_weights = (
        groups.filter("is_probe")
        .groupBy("meeting")
        .agg(F.sum("weight").alias("probing"))
    )
    hot_keys = staged(
        probe_weights.filter(F.col("probing") > _HOT_GROUP_BLOCKS * block_weight),
        "crowds",
    )
    if hot_keys.isEmpty():
        return groups
    hot_groups, regular_groups = (
        lookup_join(groups, hot_keys, ["meeting"], how, row_id="node")
        for how in ("semi", "anti")
    )
    nodes = (
        hot_groups.select("node", "label", "weight").distinct().join(candidates, "node")
    )
    shingle_groups = _build_cross_component_groups(
        _bucket_by_rare_shingles(nodes, similarity)
    )
    return regular_groups.unionByName(shingle_groups)


def _bucket_by_rare_shingles(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each node to one bucket for each of its rarest shingles (prefix filtering).

    A node that needs k shared shingles to match cannot do so with its k - 1 most frequent ones
    alone. Two matching nodes therefore always land in the bucket of their rarest shared shingle,
    while common boilerplate that is too short to produce a match creates no bucket entries.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    shingles = F.explode(make_text_udf(hash_shingles, "array<long>")("text")).alias(
        "bucket"
    )
    postings = staged(
        nodes.select("node", "label", "weight", "n_shingles", shingles), "shingles"
    )
    mixed_buckets = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("n_nodes"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_nodes"), "bucket")
    return staged(
        lookup_join(postings, mixed_buckets, ["bucket"], "inner", row_id="node")
        .withColumns(
            {
                "rank": F.row_number().over(frequency_window).cast("long"),
                "band": F.lit(0),
            }
        )
        .filter(100 * F.col("rank") >= similarity.min_percent * F.col("n_shingles")),
        "members",
    )


def _build_dedup_decisions(sketches: DataFrame, labelled: DataFrame) -> DataFrame:
    """Propagate each component's canonical (smallest) row key to its nodes and their documents."""
    canonical = staged(
        labelled.groupBy("label").agg(_first_key().alias("keep_key")), "keepers"
    )
    digest_keys = lookup_join(labelled, canonical, ["label"], row_id="node").select(
        "set_digest", "keep_key"
    )
    joined = lookup_join(
        sketches.drop("registers"), digest_keys, ["set_digest"], row_id="row_key"
    )
    keep_key = F.coalesce("keep_key", "row_key")
    return joined.select(
        "row_key.doc_id",
        "n_shingles",
        keep_key["doc_id"].alias("component_id"),
        keep_key["doc_id"].eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
        "row_key",
        keep_key.alias("keep_key"),
    )
