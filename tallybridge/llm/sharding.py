"""Hash sharding with a fixed number of virtual slots.

Each record has a stable hash to one of a few thousand slots. A small, versioned map assigns slots
to shards. Rebalancing updates that map, so only records in reassigned slots have to move.

Records are hashed by text, which co-locates duplicates. A hot slot that would skew the shards is
listed in ``scattered``, and its records are rehashed with their ids as a salt.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.llm.corpus import text_or_empty
from tallybridge.llm.ordering import with_shuffled_offset

N_SLOTS = 4_096

# Rebalancing stops once the largest and smallest shard differ by at most this fraction of the mean.
_TOLERANCE = 0.01
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. Its size depends only on the number of slots."""

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    scattered: frozenset[int]


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus a newline) and ``text_hash`` to each document.

    Null text is treated as empty. Existing columns with these names are replaced.
    """
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    return docs.withColumns({"size": size, "text_hash": F.xxhash64(text)})


def plan_shards(records: DataFrame, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
    """Build version 1 of a slot map, balanced by bytes. Empty slots are assigned round-robin."""
    return rebalance(
        SlotMap(0, 0, (_UNASSIGNED,) * n_slots, frozenset()), records, n_shards
    )


def rebalance(slot_map: SlotMap, records: DataFrame, n_shards: int) -> SlotMap:
    """Build the next map version after data growth or a shard count change, moving few slots."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_slots = len(slot_map.shard_of)
    sizes = _bytes_per_slot(records, n_slots, frozenset())
    salted_slots = slot_map.scattered | set(
        np.flatnonzero(sizes > sizes.sum() / n_shards / 2).tolist()
    )
    if salted_slots:
        sizes = _bytes_per_slot(records, n_slots, salted_slots)
    slot_to_shard = _balance_slots(np.array(slot_map.shard_of), sizes, n_shards)
    return SlotMap(
        slot_map.version + 1, n_shards, tuple(slot_to_shard.tolist()), salted_slots
    )


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Save a slot map alongside its earlier versions. Existing versions are never overwritten."""
    _slot_map_to_df(spark, slot_map).coalesce(1).write.parquet(
        f"{path}/version={slot_map.version}"
    )


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """Load the given version of a slot map, or the latest by default."""
    maps_df = spark.read.parquet(path)
    version = version or maps_df.agg(F.max("version")).first()[0]
    slots = sorted(maps_df.filter(F.col("version") == version).collect())
    if not slots:
        raise ValueError(f"{path} has no version {version}")
    salted_slots = frozenset(slot.virtual_slot for slot in slots if slot.is_scattered)
    return SlotMap(
        version, slots[0].n_shards, tuple(slot.shard for slot in slots), salted_slots
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard``, including for null ids and duplicate rows."""
    shards = _slot_map_to_df(records.sparkSession, slot_map).select(
        "virtual_slot", "shard"
    )
    slot = _virtual_slot(len(slot_map.shard_of), slot_map.scattered)
    records_with_slot = records.drop("shard").withColumn("virtual_slot", slot)
    return records_with_slot.join(F.broadcast(shards), "virtual_slot")


def with_positions(sharded_df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` within each shard, in deterministic pseudorandom order."""
    df = sharded_df.drop("position")
    return with_shuffled_offset(
        df, "shard", F.lit(1), ["doc_id", "text_hash"], "position"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write documents to a new Parquet dataset partitioned by shard, with many tasks per shard."""
    sharded_df = assign_shards(with_size_and_hash(docs), slot_map).drop(
        "size", "text_hash"
    )
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _virtual_slot(n_slots: int, salted_slots: frozenset[int]) -> Column:
    base_slot = F.pmod("text_hash", F.lit(n_slots))
    rehashed_slot = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(n_slots))
    return (
        F.when(base_slot.isin(sorted(salted_slots)), rehashed_slot)
        .otherwise(base_slot)
        .cast("int")
    )


def _bytes_per_slot(
    records: DataFrame, n_slots: int, salted_slots: frozenset[int]
) -> np.ndarray:
    sizes = np.zeros(n_slots, np.int64)
    for slot, size in (
        records.groupBy(_virtual_slot(n_slots, salted_slots)).sum("size").collect()
    ):
        sizes[slot] = size
    return sizes


def _balance_slots(
    slot_to_shard: np.ndarray, sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Place unassigned slots largest first, then move slots from the most to least loaded shard."""
    unassigned = (slot_to_shard == _UNASSIGNED) | (slot_to_shard >= n_shards)
    loads = np.bincount(slot_to_shard[~unassigned], sizes[~unassigned], n_shards)
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -sizes[slot]):
        slot_to_shard[slot] = loads.argmin() if sizes[slot] else slot % n_shards
        loads[slot_to_shard[slot]] += sizes[slot]

    while (imbalance := np.ptp(loads)) > _TOLERANCE * loads.mean():
        source, target = loads.argmax(), loads.argmin()
        movable = np.flatnonzero(
            (slot_to_shard == source) & (sizes > 0) & (sizes < imbalance)
        )
        if not movable.size:
            break
        # Moving more than the source's surplus or the target's deficit would be undone later.
        ideal_size = min(loads[source] - loads.mean(), loads.mean() - loads[target])
        slot = movable[np.abs(sizes[movable] - ideal_size).argmin()]
        slot_to_shard[slot] = target
        loads[[source, target]] += -sizes[slot], sizes[slot]
    return slot_to_shard


def _slot_map_to_df(spark: SparkSession, slot_map: SlotMap) -> DataFrame:
    slots = np.arange(len(slot_map.shard_of), dtype=np.int32)
    columns = {
        "virtual_slot": slots,
        "shard": np.array(slot_map.shard_of, np.int32),
        "is_scattered": np.isin(slots, list(slot_map.scattered)),
        "n_shards": np.full_like(slots, slot_map.n_shards),
    }
    return spark.createDataFrame(pa.table(columns))
