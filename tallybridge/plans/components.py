"""Connected components of a graph of any size and diameter."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.plans.joins import lookup_join
from tallybridge.plans.storage import checkpoint_to_storage, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``.

    A component is identified by one of its nodes. In each iteration, every node picks the member
    of its neighbourhood with the lowest hash as its leader, and the edges are contracted.
    Reseeding the hash shrinks even a long chain by a constant fraction, so the iteration count is
    logarithmic in the size of the largest component (randomised contraction; Bögeholz et al.,
    ICDE 2020). Every other iteration, starting with the first, ranks by node id instead of hash.
    This collapses a star centred on its smallest node in a single iteration.
    """
    edges = checkpoint_to_storage(edges.filter("a <> b"))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(checkpoint_to_storage(_choose_leaders(edges, seed)))
        edges = staged(_contract_edges(edges, leader_mappings[-1]), "edges")
        if edges.isEmpty():
            break

    # A node inherits its leader's component, or the leader's id if the leader had no edges left.
    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], row_id="node"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-ranked among itself and its neighbours."""

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"], row_id="b")
    joined = lookup_join(
        joined, leaders.toDF("b", "leader_b"), ["b"], row_id="a", distributed_like=edges
    )
    endpoints = F.least("leader_a", "leader_b").alias("a"), F.greatest(
        "leader_a", "leader_b"
    ).alias("b")
    return joined.select(*endpoints).filter("a <> b").distinct()
