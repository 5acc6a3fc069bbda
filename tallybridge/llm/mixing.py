"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

1. Each source gets a target in words: its weight's share of the mix, capped at a number of epochs.
2. The mix is a number of equal blocks of words. Each goes to the source with the highest quotient
   ``target / (2 * blocks won + 1)``. Shards take the blocks in that order, which gives every shard
   an integer quota per source, in the proportions of the whole.
3. The seed shuffles a source's documents into a ring of blocks and picks the block to start from.
   The quotas are read off the ring, so no document comes twice before all have come once.

The table of sources stays distributed too, so a source may be as fine as a web domain.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.llm.corpus import row_key, text_or_empty, word_count
from tallybridge.llm.ordering import with_shuffled_offset
from tallybridge.plans.joins import broadcast_if_small, lookup_join
from tallybridge.plans.sequences import (
    Scan,
    group_aggregate,
    running_count,
    running_sum,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage, staged

# Blocks shrink until the smallest target is this many, which bounds every source's rounding error.
_MIN_BLOCKS_PER_SOURCE = 1_000


def round_robin_weights(*weights: float) -> Column:
    """Deal the weights out again and again to the sources, by code point and with null last."""
    turn = (F.col("source_no") % len(weights)).cast("int")
    return F.get(F.lit([float(weight) for weight in weights]), turn)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight. A source of weight 0 is left out of the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    n_shards: int = 8,
    block_words: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Draw ``total_share`` times the corpus's words, none of them over ``max_epochs`` times.

    One row per input row: doc_id, size, source_size, target, ``taken`` (words, repeats counted),
    ``spans`` of (shard, start, end) in words, ``copies`` and the ``row_key`` made with "source".
    For users of whole documents, ``copies`` counts the spans that hold the middle word.

    Null is a source like any other. Null and empty texts have size 0 and are never taken. Repeated
    rows count as separate documents. If the caps allow less than is asked for, the mix is smaller.
    No rows give no rows, and the result depends neither on partitioning nor on the run.
    """
    sized = staged(
        docs.select(
            "doc_id",
            row_key("source"),
            F.struct(F.col("source").cast("string").alias("name")).alias("origin"),
            word_count(text_or_empty()).alias("size"),
        ),
        "sizes",
    )
    sizes = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = compute_source_targets(
        sizes.withColumn("source", F.col("origin.name")),
        weight,
        total_share,
        max_epochs,
    )
    smallest = sources.filter("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = max(1, min(block_words, int(smallest / _MIN_BLOCKS_PER_SOURCE)))
    quotas = compute_shard_quotas(sources, block_words, n_shards)
    draws = staged(
        _compute_sample_ranges(sources, quotas, block_words, max_epochs, seed), "draws"
    )

    lined_up = with_shuffled_offset(
        sized, "origin", F.col("size"), ["row_key"], "start", seed
    )
    placed = lookup_join(
        lined_up,
        broadcast_if_small(draws),
        ["origin"],
        row_id="row_key",
        distributed_like=sized,
    )
    middle = F.floor(F.col("size") / 2)
    with_middle = F.filter(
        "spans", lambda span: middle.between(span["start"], span["end"] - 1)
    )
    no_words = F.lit(0).cast("long")
    return placed.withColumn("spans", _sampled_spans(max_epochs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("spans", no_words, lambda n, s: n + s["end"] - s["start"]).alias(
            "taken"
        ),
        F.size(with_middle).alias("copies"),
        "spans",
        "row_key",
    )


def compute_source_targets(
    sizes: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``source_no`` and ``target`` to rows of ``source`` and ``source_size``.

    What a cap cuts off is shared out again by weight until no target is above its cap. That ends
    at one level of words per weight. With the sources in the order in which they reach their caps,
    it is the highest of the levels that result from capping the first k of them.
    """
    by_name = [F.col("source").isNull(), "source"]
    sources = (
        _apply_global_windows(sizes, by_name, source_no=running_count())
        .withColumn("source_no", F.col("source_no") - 1)
        .withColumns(
            {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
        )
    )
    sources = checkpoint_to_storage(sources)
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    cap, own_weight = F.col("cap"), F.col("weight")
    filling = _apply_global_windows(
        sources.filter("weight > 0"),
        [cap / own_weight, "source_no"],
        caps_so_far=running_sum(cap),
        weight_so_far=running_sum(own_weight),
        all_weight=group_aggregate(F.sum, own_weight),
    )
    words_left = total - (F.col("caps_so_far") - cap)
    weight_left = F.col("all_weight") - F.col("weight_so_far") + own_weight
    level = filling.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    target = F.when(own_weight > 0, F.least(cap, own_weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def compute_shard_quotas(
    sources: DataFrame, block_words: int, n_shards: int
) -> DataFrame:
    """Per ``source_no`` and ``shard``, the ``quota`` of blocks and the source's ``first_block``.

    Quotients are not listed block by block. Among the first h blocks of S sources, a source surely
    wins its rounded share of h - S/2, and at most that of h + S/2. Only those between are ranked.
    """
    sources = sources.filter("target > 0")
    exact_sum = F.sum(F.col("target").cast("decimal(38,9)"))
    n_sources, total = sources.agg(F.count("*"), F.nvl(exact_sum, F.lit(0))).first()
    n_blocks = round(total / block_words)
    ends = [n_blocks * (shard + 1) // n_shards for shard in range(n_shards)]

    def rounded_share(blocks: Column) -> Column:
        return F.floor(
            F.col("target") / float(total) * F.greatest(blocks, F.lit(0)) + 0.5
        )

    end, slack = F.col("end"), n_sources / 2 + 1
    contested = (
        sources.select(
            "source_no", "target", F.posexplode(F.lit(ends)).alias("shard", "end")
        )
        .withColumn("sure", rounded_share(end - slack))
        .withColumn("won", F.explode(F.sequence("sure", rounded_share(end + slack))))
    )
    highest_first = [-F.col("target") / (2 * F.col("won") + 1), "source_no"]
    ranked = build_sequences(
        checkpoint_to_storage(contested), ["shard"], highest_first
    ).scan(
        rank=running_count(),
        all_sure=group_aggregate(
            F.sum, F.when(F.col("won") == F.col("sure"), F.col("sure"))
        ),
    )
    earlier = F.lag("so_far", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return (
        ranked.rows.groupBy("source_no", "shard")
        .agg(
            (
                F.min("sure") + F.count_if(F.col("all_sure") + F.col("rank") <= end)
            ).alias("so_far")
        )
        .select(
            "source_no",
            "shard",
            earlier.alias("first_block"),
            (F.col("so_far") - earlier).alias("quota"),
        )
    )


def _apply_global_windows(
    rows: DataFrame, order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Window functions over all rows as one sequence, which is sliced if it is long."""
    as_one = checkpoint_to_storage(rows.withColumn("all", F.lit(0)))
    return build_sequences(as_one, ["all"], order).scan(**scans).rows.drop("all")


def _compute_sample_ranges(
    sources: DataFrame,
    quotas: DataFrame,
    block_words: int,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Each source with the stretches of its ring that the shards draw. The cap cuts the last."""
    per_source = quotas.groupBy("source_no").agg(
        F.sort_array(F.collect_list(F.struct("shard", "first_block", "quota"))).alias(
            "quotas"
        )
    )
    blocks_in_ring = F.greatest(F.floor(F.col("source_size") / block_words), F.lit(1))
    chosen_block = F.pmod(F.xxhash64(F.lit(seed), "source"), blocks_in_ring)

    def word_at(block: Column) -> Column:
        cap = F.floor(F.col("source_size") * float(max_epochs))
        return chosen_block * block_words + F.least(block * block_words, cap)

    def stretch(quota: Column) -> Column:
        return F.struct(
            quota["shard"].alias("shard"),
            word_at(quota["first_block"]).alias("start"),
            word_at(quota["first_block"] + quota["quota"]).alias("end"),
        )

    draws = F.coalesce(F.transform("quotas", stretch), F.array()).alias("draws")
    joined = sources.join(per_source, "source_no", "left")
    return joined.select("origin", "source_size", "target", draws)


def _sampled_spans(max_epochs: float) -> Column:
    """The parts of a document that the draws cover, on each lap of its source's ring."""

    def on_lap(lap: int) -> Column:
        start = F.col("start") + lap * F.col("source_size")

        def covered(draw: Column) -> Column:
            return F.struct(
                draw["shard"].alias("shard"),
                F.greatest(draw["start"] - start, F.lit(0)).alias("start"),
                F.least(draw["end"] - start, F.col("size")).alias("end"),
            )

        return F.filter(
            F.transform("draws", covered), lambda span: span["start"] < span["end"]
        )

    return F.concat(*map(on_lap, range(math.ceil(max_epochs) + 1)))
