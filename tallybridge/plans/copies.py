"""Map-side deduplication for operators that lack it, such as streaming ``dropDuplicates``."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch, so that fewer duplicates are shuffled."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
