"""Plain partitioned Parquet tables, updated in place by dynamic partition overwrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybridge.plans.joins import broadcast_if_small
from tallybridge.plans.storage import (
    checkpoint_to_storage,
    exists,
    read_marker,
    write_marker,
)
from tallybridge.sinks.datasets import empty_dataframe, read_parquet


def distinct_periods(df: DataFrame, period_col: str) -> list[str]:
    """Collect a column's distinct non-null months or days, sorted, for partition pruning."""
    return sorted(row[0] for row in df.select(period_col).dropna().distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table partitioned by calendar period.

    Partition swaps are not atomic, so the new data is first staged in full under ``_pending``,
    which Parquet readers ignore. If a swap is interrupted, the next read or write completes it
    from the staged data, so no rows are lost. The initial write has no existing data to protect
    and skips staging; the table is treated as empty until that write completes.
    """

    spark: SparkSession
    output_dir: str
    name: str
    schema: StructType
    period: str

    def is_created(self) -> bool:
        """Return whether the initial write has completed."""
        state = read_marker(self.spark, self._state)
        return state not in (None, "creating") and exists(self.spark, self._path)

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given periods."""
        if not self.is_created():
            return empty_dataframe(self.spark, self.schema)
        self._finish_swap()
        df = read_parquet(self.spark, self.output_dir, self.name, self.schema)
        return (
            df if periods is None else df.filter(F.col(self.period).isin(list(periods)))
        )

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table."""
        clustered = df.select(self.schema.names).hint("rebalance", self.period)
        if self.is_created():
            self._finish_swap()
            clustered.write.mode("overwrite").parquet(self._pending)
            write_marker(self.spark, self._state, "swapping")
            self._finish_swap()
        elif exists(self.spark, self._path) and not exists(self.spark, self._state):
            raise FileExistsError(
                f"{self._path} is not a standing table: {self._state} is missing"
            )
        else:
            write_marker(self.spark, self._state, "creating")
            self._overwrite(clustered, "static")
            write_marker(self.spark, self._state, "ready")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key. Keys must be unique in ``df`` and never move between partitions."""
        if self.is_created():
            df = checkpoint_to_storage(df)
            periods = distinct_periods(df, self.period)
            if not periods:
                return
            upsert_keys = broadcast_if_small(df.select(*keys))
            df = (
                self.read(periods)
                .join(upsert_keys, list(keys), "left_anti")
                .unionByName(df)
            )
        self.replace_periods(df)

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/{self.name}"

    @property
    def _pending(self) -> str:
        return f"{self._path}/_pending/rows"

    @property
    def _state(self) -> str:
        return f"{self.output_dir}/_state/{self.name}"

    def _finish_swap(self) -> None:
        if read_marker(self.spark, self._state) == "swapping":
            self._overwrite(
                self.spark.read.schema(self.schema).parquet(self._pending), "dynamic"
            )
            write_marker(self.spark, self._state, "ready")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self.period).parquet(self._path)
