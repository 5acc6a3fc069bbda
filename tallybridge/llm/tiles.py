"""Compare near-duplicate candidates in bounded-size tiles: sketches first, then full shingle sets.

A candidate group (the ``meeting`` column) holds potentially similar nodes, each a distinct shingle
set. Probe nodes are compared with every node in the group that has a different label; non-probe
nodes are not compared with each other.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.batches import is_run_start
from tallybridge.llm.hyperminhash import (
    N_REGISTERS,
    REGISTER,
    corrected_similarity,
    build_shingle_sets,
    leading_zero_probabilities,
)
from tallybridge.plans.hot_keys import target_parallelism
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import staged

register_pickle_by_value(__name__)

# For a pair exactly at the threshold: the maximum probability of sharing no LSH band, and how many
# standard deviations its estimate may fall short. More similar pairs are missed far less often.
MAX_FALSE_NEGATIVE_RATE = 1e-5
_ESTIMATE_MARGIN = 6

# A tile compares two blocks of about this weight: a million shingles, or 512 short documents.
BLOCK_WEIGHT = 2**20
NODE_WEIGHT = 2**11


class Similarity(NamedTuple):
    """Shingle size and Jaccard threshold for a match, plus the derived sketch parameters."""

    shingle_words: int
    min_percent: int

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
        threshold = self.min_percent / 100
        widths = range(1, N_REGISTERS + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - threshold**w) ** (N_REGISTERS // w) <= MAX_FALSE_NEGATIVE_RATE
        )
        return max(valid_widths, default=1)

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact verification."""
        threshold = self.min_percent / 100
        return threshold - _ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / N_REGISTERS
        )


def confirmed_links(
    meetings: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    block_weight: int,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between labels to connect each group's similar nodes.

    ``meetings`` has meeting, band, node, label, weight and is_probe, and ``candidates`` has each
    node's sketch and text. Text is joined only for nodes that pass sketch screening.
    """
    band_width = similarity.band_width
    min_estimate = similarity.min_estimate

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_candidates(tile, band_width, min_estimate)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, similarity)

    def group_by_tile(df: DataFrame, *candidate_cols: str):
        joined_df = df.join(candidates.select("node", *candidate_cols), "node")
        return joined_df.repartition(
            target_parallelism(df.sparkSession), "tile"
        ).groupBy("tile")

    screened_df = group_by_tile(
        _build_tiles(meetings, block_weight), "n_shingles", "registers"
    ).applyInArrow(screen, "tile string, node long, label long, partners array<long>")
    return staged(
        group_by_tile(screened_df, "text").applyInArrow(verify, "a long, b long"),
        "links",
    )


def _build_tiles(meetings: DataFrame, block_weight: int) -> DataFrame:
    """Split groups into blocks, and pair each probe block with itself and every later block.

    A group that fits in one block becomes a single tile. Within a tile, ``on_left`` nodes are
    paired with ``on_right`` nodes.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    is_probe = F.col("is_probe")
    n_probing = F.col("n_probing")
    n_passive = F.col("n_passive")
    block_counts = meetings.groupBy("meeting").agg(
        count_blocks(is_probe).alias("n_probing"),
        F.when(F.sum("weight") > block_weight, count_blocks(~is_probe))
        .otherwise(0)
        .alias("n_passive"),
    )
    node_hash = F.xxhash64("node")
    node_block = F.when(
        is_probe | (n_passive == 0), F.pmod(node_hash, n_probing)
    ).otherwise(n_probing + F.pmod(node_hash, n_passive))
    last_partner = n_probing + F.when(is_probe, n_passive).otherwise(0) - 1
    block, partner = F.col("block"), F.col("partner")
    tile_coords = F.least(block, partner), F.greatest(block, partner)
    return (
        lookup_join(
            meetings,
            staged(block_counts, "blocks"),
            ["meeting"],
            "inner",
            row_id="node",
        )
        .withColumn("block", node_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .select(
            F.concat_ws("/", "meeting", *tile_coords).alias("tile"),
            "band",
            "node",
            "label",
            (is_probe & (block <= partner)).alias("on_left"),
            (block >= partner).alias("on_right"),
        )
    )


def _screen_candidates(
    tile: pa.Table, band_width: int, min_estimate: float
) -> pa.Table:
    """Filter a tile to the nodes in pairs with an estimated similarity of ``min_estimate`` or more.

    The left node of each pair lists the right node in ``partners``. Pairs that also share an
    earlier band are skipped, since that band's bucket handles them.
    """
    nodes, labels, on_left, on_right, sizes = (
        tile[name].to_numpy()
        for name in ("node", "label", "on_left", "on_right", "n_shingles")
    )
    register_bytes = b"".join(tile["registers"].to_pylist())
    registers = np.frombuffer(register_bytes, REGISTER).reshape(len(tile), N_REGISTERS)
    probs = leading_zero_probabilities(sizes)
    band = tile["band"][0].as_py()
    partners = [nodes[:0]] * len(tile)
    is_candidate = np.zeros(len(tile), bool)
    for i in np.flatnonzero(on_left):
        right_idx = np.flatnonzero(
            on_right & (labels != labels[i]) & (~on_left | (nodes > nodes[i]))
        )
        is_equal = registers[right_idx] == registers[i]
        is_similar = (
            corrected_similarity(is_equal.mean(1), probs[i], probs[right_idx])
            >= min_estimate
        )
        if is_similar.any():
            earlier_bands = is_equal[is_similar, : band * band_width].reshape(
                is_similar.sum(), band, band_width
            )
            match_idx = right_idx[is_similar][~earlier_bands.all(2).any(1)]
            partners[i], is_candidate[match_idx] = nodes[match_idx], True
            is_candidate[i] |= match_idx.size > 0
    partners_array = pa.array(partners, pa.list_(pa.int64()))
    screened = tile.select(["tile", "node", "label"]).append_column(
        "partners", partners_array
    )
    return screened.filter(is_candidate)


def _verify_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify pairs by exact Jaccard similarity, using union-find to skip already connected ones."""
    nodes = tile["node"].to_pylist()
    shingles = dict(
        zip(
            nodes,
            build_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words),
        )
    )
    label_by_node = dict(zip(nodes, tile["label"].to_pylist()))
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while label_by_node[node] in parents:
            label_by_node[node] = parents[label_by_node[node]]
        return label_by_node[node]

    for node, partners in zip(nodes, tile["partners"].to_pylist()):
        for partner in partners:
            low, high = sorted((find_root(node), find_root(partner)))
            if low != high:
                merged = np.sort(np.concatenate([shingles[node], shingles[partner]]))
                union_size = np.count_nonzero(is_run_start(merged))
                if (
                    100 * (len(merged) - union_size)
                    >= similarity.min_percent * union_size
                ):
                    parents[high] = low
    endpoints = pa.array(parents.values(), pa.int64()), pa.array(
        parents.keys(), pa.int64()
    )
    return pa.table(endpoints, ["a", "b"])
