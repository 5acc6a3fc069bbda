"""Parse DataFrames with one CSV file per row into DataFrames with one record per row.

Files are first split into blocks of records, which are repartitioned across the cluster. This
balances the bulk of the work (splitting, validating and casting fields) even when file sizes are
skewed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.csv_text import record_after, split_fields, split_records
from tallybridge.plans.hot_keys import target_parallelism

_BLOCK_RECORDS = 2_000


def with_header(files: DataFrame, delimiter: Column, preamble: int) -> DataFrame:
    """Add ``delimiter`` and a ``header`` array of names, null if the header is missing or blank.

    The header follows the first ``preamble`` records; blank lines count as records.
    """
    record = F.col("header")
    return (
        files.withColumn("delimiter", delimiter)
        .withColumn(
            "header", record_after(F.col("csv_text"), F.col("delimiter"), preamble)
        )
        .withColumn(
            "header", F.when(record != "", split_fields(record, F.col("delimiter")))
        )
    )


def split_record_blocks(
    files: DataFrame, keys: Sequence[str], delimiter: Column, preamble: int
) -> DataFrame:
    """Split each file's non-blank data records into blocks. ``keys`` identify a file."""
    body = f"array_remove(slice(records, {preamble + 2}, size(records)), '')"
    offsets = f"sequence(0, greatest(size(records) - 1, 0), {_BLOCK_RECORDS})"
    block = f"struct(bigint(n) AS offset, slice(records, n + 1, {_BLOCK_RECORDS}) AS records)"
    blocks = F.expr(f"inline(transform({offsets}, n -> {block}))")
    # In streaming, the shuffle partition count is sized for the state store and may be very low.
    partition_args = (
        [target_parallelism(files.sparkSession)] if files.isStreaming else []
    )
    return (
        with_header(files, delimiter, preamble)
        .withColumn("records", split_records(F.col("csv_text"), F.col("delimiter")))
        .withColumn("records", F.expr(body))
        .select(
            *keys, "delimiter", F.expr("coalesce(header, array()) AS header"), blocks
        )
        .repartition(*partition_args, *keys, "offset")
    )


def explode_blocks(blocks: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per record, with its 1-based ``record_no`` in the file and its ``cells``.

    With ``keep_empty``, a file without records produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_cols = [
        name
        for name in blocks.columns
        if name not in ("delimiter", "offset", "records")
    ]
    return blocks.select("*", explode("records").alias("place", "record")).select(
        *passthrough_cols,
        F.expr("offset + place + 1 AS record_no"),
        split_fields(F.col("record"), F.col("delimiter")).alias("cells"),
    )


def extract_named_cells(
    blocks: DataFrame,
    names: Collection[str],
    *,
    last_wins: bool,
    keep_empty: bool = False,
) -> DataFrame:
    """Like ``explode_blocks``, but ``cells`` is a struct of the named fields (null if missing).

    Header indices are resolved once per block. For duplicate names, ``last_wins`` selects the last
    occurrence instead of the first.
    """
    first_index = "array_position(header, name) - 1"
    last_index = "size(header) - array_position(reverse(header), name)"
    name_literals = ", ".join(map(repr, names))
    index = f"cast({last_index if last_wins else first_index} AS int)"
    # A missing name resolves to -1 or size(header). Null the latter, as it could hit an extra cell.
    indices = (
        f"transform(array({name_literals}), name -> nullif({index}, size(header)))"
    )
    records = explode_blocks(
        blocks.withColumn("slots", F.expr(indices)), keep_empty=keep_empty
    )
    cells = ", ".join(
        f"get(cells, slots[{i}]) AS `{name}`" for i, name in enumerate(names)
    )
    return records.selectExpr("* EXCEPT (slots, cells)", f"struct({cells}) AS cells")
