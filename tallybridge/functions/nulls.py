"""Column expressions for null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns that distinguishes null from any string."""
    values = F.struct(*[F.col(name).cast("string").alias(name) for name in columns])
    return F.unhex(F.sha2(F.to_json(values), 256))
