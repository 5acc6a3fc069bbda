"""A Bloom filter for prefiltering rows against millions of keys without shuffling the rows.

The keys go into a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key's hash selects one
64-bit word and a few bits in it. The words form a table of bounded size, so it can be broadcast.
Only the rows that pass need an exact join, and wide rows that do not pass are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 2**20 words, or 16 MB including their indexes.
_WORD_BITS = 20
_BITS_PER_KEY = 3

# The false positive rate is about 1 in 6 with this many keys, and 1% with a quarter as many.
MAX_KEYS = 16 * 2**_WORD_BITS


def sifted(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    name: str,
    max_keys: int = MAX_KEYS,
) -> DataFrame:
    """Add the boolean column ``name``, true for rows whose key may occur in ``wanted`` (null-safe).

    False positives are possible, but false negatives are not. Above ``max_keys`` the filter would
    be saturated, so it is skipped and the flag is always true. ``wanted`` is read twice, and its
    key columns must have the same types as those of ``rows``.
    """
    if wanted.count() > max_keys:
        return rows.withColumn(name, F.lit(True))

    word_index, bitmask = _word_and_bits("_hash")
    key_hash = F.xxhash64(*keys).alias("_hash")
    bloom_filter = (
        wanted.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.select("*", key_hash)
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(name, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_hash", "_word", "_bits")
    )


def _word_and_bits(hash_col: str) -> tuple[Column, Column]:
    """Derive the word index from a hash's high bits and the bitmask from its low 6-bit groups."""
    bit_positions = [
        f"int(shiftright({hash_col}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    ]
    bitmask_sql = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    return F.shiftrightunsigned(hash_col, 64 - _WORD_BITS), F.expr(bitmask_sql)
