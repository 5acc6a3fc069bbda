"""Classify reconciliation breaks by the reason a credit failed to match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import MICROS_PER_SECOND, block_start, to_epoch_micros
from tallybridge.operators.matching import MATCH_KEY
from tallybridge.plans.sequences import running_min, build_sequences

# Maps each break reason to the mismatched key column, in order of precedence.
REASONS = {
    "amount": "amount",
    "client": "client_name",
    "provider": "provider_name",
    "currency": "currency",
    "time": "datetime",
}


def classify_breaks(items: DataFrame, max_hours: int = 48) -> DataFrame:
    """Find the single key column in which each unmatched credit differs from an unmatched entry.

    ``items`` is the output of ``matching.find_unmatched_items``. Each credit gets the first of
    ``REASONS`` that has a candidate entry, with the lowest ``entry_id``, or 'absent' if there is
    no candidate. For 'time', the credit and entry may be at most ``max_hours`` apart.

    To avoid a pairwise join, each item is exploded into one row per reason and partitioned by the
    four columns that must match. A credit takes the running minimum of the preceding entry ids.
    A time window spans the end of one block of the same width and the start of the next, so
    'time' needs two rows per item: sorted ascending in one block and descending in the other.
    """
    tolerance_micros = max_hours * 3600 * MICROS_PER_SECOND
    is_credit = F.col("is_credit")

    def build_reason_struct(reason: str, direction: int = 0) -> Column:
        match_cols = [name for name in MATCH_KEY if name != REASONS[reason]]
        position = F.lit(0).cast("long")
        if direction:
            position = F.col("at") * direction + F.when(
                is_credit, tolerance_micros
            ).otherwise(0)
        return F.struct(
            F.lit(list(REASONS).index(reason)).alias("reason_no"),
            F.lit(direction).alias("direction"),
            F.when(all_not_null(match_cols), position).alias("position"),
        )

    reason_structs = [
        build_reason_struct(reason) for reason in REASONS if reason != "time"
    ]
    masked_keys = {
        name: F.when(F.col("reason_no") != reason_no, F.col(name))
        for reason_no, name in enumerate(REASONS.values())
    }
    exploded = (
        items.withColumn("at", to_epoch_micros("datetime"))
        .select(
            "*",
            F.inline(
                F.array(
                    *reason_structs,
                    build_reason_struct("time", 1),
                    build_reason_struct("time", -1)
                )
            ),
        )
        .filter(F.col("position").isNotNull())
        .withColumns(
            {
                **masked_keys,
                "block": block_start(F.col("position"), 2 * tolerance_micros + 1),
            }
        )
    )
    candidate_groups = build_sequences(
        exploded,
        [*MATCH_KEY, "direction", "block"],
        ["position", "is_credit", "item_id"],
    )
    near_matches = (
        candidate_groups.scan(
            entry_id=running_min(F.when(~is_credit, F.col("item_id")))
        )
        .rows.filter(is_credit & F.col("entry_id").isNotNull())
        .select("item_id", F.struct("reason_no", "entry_id").alias("miss"))
    )
    reason = F.get(F.lit(list(REASONS)), F.col("miss.reason_no"))
    return (
        near_matches.unionByName(
            items.filter(is_credit).select("item_id"), allowMissingColumns=True
        )
        .groupBy(F.col("item_id").alias("posting_id"))
        .agg(F.min("miss").alias("miss"))
        .select(
            "posting_id",
            F.coalesce(reason, F.lit("absent")).alias("reason"),
            "miss.entry_id",
        )
    )
