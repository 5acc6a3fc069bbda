"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, in O(n log n) steps for n elements."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def inclusive_scan(values: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), max_exponent), lambda k: F.pow(2, k).cast("int")
        )
        return F.aggregate(strides, values, scan_step)

    return let(numbers.cast("array<long>"), inclusive_scan)
