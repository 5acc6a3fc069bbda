"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries, each range is sorted, and every text
is compared in full with the previous one. Equality is never decided by a hash.

A boundary consists of a text's prefix, digest and id, so it can fall among texts with a common
prefix or inside a large duplicate group, which prevents partition skew. Runs of duplicates that
touch a boundary are merged across ranges by passing their first rows through the same sort again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.llm.corpus import WHITE_SPACE, row_key, text_or_empty
from tallybridge.llm.ordering import (
    RangeBoundaries,
    to_sortable_bytes,
    sample_range_boundaries,
)
from tallybridge.plans.storage import staged

_LEADING_BYTES = 16
_DIGEST_BYTES = 8


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each input row.

    Texts are compared after collapsing runs of whitespace; null equals the empty string. Exactly
    one row per group is ``kept``: the one with the smallest id, with nulls sorting last. Repeated
    rows count as duplicates. Empty input produces empty output.
    """
    content = normalise_whitespace(text_or_empty()).cast("binary")
    boundaries = sample_range_boundaries(docs, _sort_key(content, F.sha2(content, 256)))
    rows = (
        docs.select(
            "doc_id", row_key(), content.alias("content"), F.lit(1).alias("group_size")
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", _sort_key(F.col("content"), F.col("text_sha256")))
        .withColumn("range", boundaries.range_of(F.col("key")))
        .withColumn("at_edge", _is_at_range_boundary(boundaries))
        .drop("key")
    )
    runs = staged(
        _group_duplicates(boundaries.partition(rows, "range"), "range"), "runs"
    )

    # Each range has at most two boundary runs, so ``MAX_RANGES`` bounds this table's row count.
    boundary_runs = runs.filter("kept AND at_edge").withColumnRenamed(
        "run", "run_in_range"
    )
    merged_runs = _group_duplicates(boundary_runs, "text_sha256").select(
        "range",
        F.col("run_in_range").alias("run"),
        F.struct("keep_id", "group_size", "kept").alias("whole"),
    )
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _sort_key(content: Column, sha256: Column) -> Column:
    return F.concat(
        F.rpad(content, _LEADING_BYTES, F.lit(b"\0")),
        F.unhex(F.substring(sha256, 1, 2 * _DIGEST_BYTES)),
        to_sortable_bytes(F.col("doc_id")),
    )


def _is_at_range_boundary(boundaries: RangeBoundaries) -> Column:
    """Return whether a row's text may have duplicates in an adjacent range."""

    def strip_doc_id(key: Column) -> Column:
        return F.substring(key, 1, _LEADING_BYTES + _DIGEST_BYTES)

    text_key = strip_doc_id(F.col("key"))
    lower, upper = (
        strip_doc_id(boundaries.at(F.col("range") + offset)) for offset in (-1, 0)
    )
    return text_key.eqNullSafe(lower) | text_key.eqNullSafe(upper)


def _group_duplicates(df: DataFrame, partition_col: str) -> DataFrame:
    """Sort each partition by content, and set ``run``, ``kept``, ``keep_id`` and ``group_size``.

    After comparison, content is set to null except on the first row of a run at a range boundary.
    """
    by_content = Window.partitionBy(partition_col).orderBy(
        "content", F.asc_nulls_last("doc_id"), "row_key"
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_run_start = ~F.lag("content").over(by_content).eqNullSafe(F.col("content"))
    first_in_run = F.last(
        F.when(F.col("kept"), F.struct("position", "doc_id")), ignorenulls=True
    )
    return (
        df.withColumns(
            {"kept": is_run_start, "position": F.row_number().over(by_content)}
        )
        .withColumn(
            "content", F.when(F.col("kept") & F.col("at_edge"), F.col("content"))
        )
        .withColumn("first", first_in_run.over(running_window))
        .withColumns({"run": F.col("first.position"), "keep_id": F.col("first.doc_id")})
        .withColumn(
            "group_size",
            F.sum("group_size").over(Window.partitionBy(partition_col, "run")),
        )
        .drop("first", "position")
    )
