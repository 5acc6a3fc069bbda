"""Bin-pack document pieces into as few sequences as possible, without splitting them further.

Spark computes a length histogram, ``length_patterns`` plans which lengths share a sequence, and
Spark then assigns the n-th piece of each length to the n-th planned placement for that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.llm.length_patterns import MAX_CAPACITY, plan_runs
from tallybridge.llm.ordering import with_shuffled_offset
from tallybridge.plans.hot_keys import target_parallelism
from tallybridge.plans.storage import staged

_PLACEMENTS_PER_ROW = 4_096


def pack(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with doc_id, piece and length.

    Every row is packed, including duplicates and null ids, and each sequence is filled contiguously
    from offset 0. The seed breaks ties between pieces of equal length. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``. Empty input produces empty output.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    pieces = pieces.drop("sequence_id", "offset")
    staged_df = staged(pieces.select("length", F.struct("*").alias("row")), "pieces")
    placements = _expand_placements(
        staged_df.sparkSession, plan_runs(_length_histogram(staged_df, capacity))
    )
    id_cols = ["row.doc_id", "row.piece"]
    ranked_df = with_shuffled_offset(
        staged_df, "length", F.lit(1), id_cols, "rank", seed
    )
    # Force a sort-merge join. Spark would estimate the size of the placements from the few runs
    # they are exploded from, and broadcast them.
    packed_df = ranked_df.join(placements.hint("merge"), ["length", "rank"])
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, concatenated ``ids`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    offsets = F.col("parts.offset").alias("offsets")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), offsets)
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in df.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not from 1 to {capacity} tokens long"
        )
    return histogram


def _expand_placements(spark: SparkSession, runs: dict[str, np.ndarray]) -> DataFrame:
    """Explode runs to one row per placement. Long runs are chunked to expand them in parallel."""
    last = F.col("n_pieces") - 1
    chunk_starts = F.sequence(F.lit(0), last, F.lit(_PLACEMENTS_PER_ROW))
    chunk_indices = F.sequence(
        "first", F.least(F.col("first") + _PLACEMENTS_PER_ROW - 1, last)
    )
    return (
        spark.createDataFrame(pa.table(runs))
        .withColumn("first", F.explode(chunk_starts))
        .repartition(target_parallelism(spark), "first_sequence", "offset", "first")
        .withColumn("n", F.explode(chunk_indices))
        .selectExpr(
            "length",
            "first_rank + n AS rank",
            "first_sequence + n DIV each AS sequence_id",
            "offset + n % each * length AS offset",
        )
    )
