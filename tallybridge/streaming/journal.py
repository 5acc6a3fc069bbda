"""Persist a streaming job's row history in a table instead of keyed state.

Keyed state sends all rows for a key to one task. A table allows joins and windows that distribute
hot keys across tasks, and each micro-batch reads only the months and key buckets it affects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybridge.functions.times import year_month
from tallybridge.plans.storage import read_marker, write_marker
from tallybridge.schemas import ID
from tallybridge.sinks.datasets import empty_dataframe

FAN_IN = 16

_N_BUCKETS = 4_096


def booking_month() -> Column:
    """Return the ``month`` partition column, derived from ``datetime``. Undated rows sort last."""
    return F.coalesce(year_month("datetime"), F.lit("undated")).alias("month")


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket that journal files are sorted by, so key lookups skip most pages."""
    return F.pmod(F.hash(*keys), F.lit(_N_BUCKETS)).alias("bucket")


def build_pushdown_filters(df: DataFrame) -> tuple[Column, Column]:
    """Build pushdown predicates for the months and for the buckets present in ``df``."""
    months, buckets = df.agg(F.collect_set("month"), F.collect_set("bucket")).first()
    return F.col("month").isin(months), F.expr(
        f"bucket IN ({', '.join(map(str, [-1, *buckets]))})"
    )


@dataclass(frozen=True)
class Journal:
    """A Parquet table where each micro-batch writes one directory and overwrites it on replay.

    Compaction is tiered: every 16th batch merges the previous 15 directories into its own, every
    256th also merges the 15 compacted ones, and so on. A million batches thus fit in under 80
    directories, and each row is rewritten four times. The first batch, usually a full backfill, is
    never rewritten.

    If ``key`` is set, writes are upserts: a row supersedes earlier batches' rows with the same key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None

    def record(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch's rows and return them as read back from storage."""
        target_dir, *retained_dirs = _list_batch_folders(batch_no)
        df = df.select(*self.schema.names, F.lit(batch_no).cast(ID).alias("batch"))
        if dirs_to_compact := [
            name
            for name in _list_batch_folders(batch_no - 1)
            if name not in retained_dirs
        ]:
            df = self._latest(df.unionByName(self._scan(dirs_to_compact)))
        partition_cols = [name for name in ("month",) if name in df.columns]
        if partition_cols:
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, "bucket"
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).parquet(f"{self.path}/{target_dir}")
        write_marker(self.spark, self._marker, str(batch_no))
        return self._scan([target_dir]).filter(F.col("batch") == batch_no).drop("batch")

    def before(self, batch_no: int) -> DataFrame:
        """Return a snapshot of the table as of the batch before ``batch_no``."""
        batch_dirs = _list_batch_folders(batch_no - 1)
        df = self._scan(batch_dirs)
        return (self._latest(df) if len(batch_dirs) > 1 else df).drop("batch")

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last written batch."""
        last_batch_no = read_marker(self.spark, self._marker)
        return self.before(0 if last_batch_no is None else int(last_batch_no) + 1)

    @property
    def _marker(self) -> str:
        return f"{self.path}/_last_batch"

    def _scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", ID)])
        if not batch_dirs:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in batch_dirs]).select(
            schema.names
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.key is None:
            return df
        latest = F.max_by(F.struct(*df.columns), "batch").alias("latest")
        return df.groupBy(self.key).agg(latest).select("latest.*")


def _list_batch_folders(batch_no: int) -> list[str]:
    """List the directories holding all batches through ``batch_no``, newest first.

    Each base-``FAN_IN`` digit of ``batch_no`` is the number of directories in that tier.
    """
    if batch_no < 0:
        return []
    batch_dirs, tier = [], 0
    while batch_no:
        batch_no, digit = divmod(batch_no, FAN_IN)
        batch_dirs += [f"part=tier{tier}-{index}" for index in range(digit, 0, -1)]
        tier += 1
    return [*batch_dirs, "part=first"]
