"""Estimate the rate and flat fee that each bank actually charges.

Least absolute deviations (LAD) regression is robust to a minority of incorrect charges, but has no
closed form. To avoid collecting a bank's debits in one task, each iteration aggregates them into a
bounded grid of bins, by amount and by residual, and refits the line to the bin means.

The bins also give a convergence test. No bin straddles the current line, so they yield its exact
error. Averaging points never increases their absolute error, so the error of the best binned fit is
a lower bound for any line. A group converges when the two are close, usually in two iterations.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_debit
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import year_month
from tallybridge.plans.hot_keys import python_task_count
from tallybridge.plans.joins import broadcast_if_small
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import checkpoint_to_storage

register_pickle_by_value(__name__)

SCHEDULE_KEY = ("provider_name", "currency", "year_month")

# A fit has converged once its mean absolute error is provably within the relative tolerance, plus
# the absolute tolerance, of the optimum.
RELATIVE_TOLERANCE = 0.02
ABSOLUTE_TOLERANCE = 0.001

# Growth rate of the bin widths for each iteration. Every iteration removes most of the excess
# error, so after the last one only rounding error from very large amounts can remain.
_CELL_GROWTH = (0.2, 0.2, 0.2, 0.1, 0.1, 0.05, 0.05, 0.025, 0.025, 0.025)


def fit_fee_schedules(postings: DataFrame, min_debits: int = 10) -> DataFrame:
    """Fit ``flat_fee + rate * debit`` to the commissions per bank, currency and month.

    Every returned fit is within tolerance. Raises ``ArithmeticError`` if any fails to converge.
    """
    x, y = F.col("x"), F.col("y")
    debits = postings.filter(
        is_debit()
        & all_not_null(["provider_name", "currency", "datetime", "commission"])
    ).withColumns(
        {
            "year_month": year_month("datetime"),
            "x": F.col("debit").cast("double"),
            "y": F.col("commission").cast("double"),
        }
    )
    estimates = checkpoint_to_storage(
        debits.groupBy(*SCHEDULE_KEY)
        .agg(
            F.count("*").alias("n_debits"),
            (F.min("debit") < F.max("debit")).alias("has_slope"),
            F.avg(x).alias("mean_x"),
            (F.stddev_pop(x) / F.sqrt(F.count("*"))).alias("x_unit"),
            (F.sum(y) / F.sum(x)).alias("rate"),
            F.lit(0.0).alias("flat_fee"),
        )
        .filter(F.col("has_slope") & (F.col("n_debits") >= min_debits))
    )

    error_bound = F.col("fit.error") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
    is_converged = F.col("mean_abs_error") <= error_bound
    updated_params = {"rate": F.col("fit.rate"), "flat_fee": F.col("fit.flat_fee")}
    converged = []
    for growth in _CELL_GROWTH:
        evaluated = checkpoint_to_storage(_refit(debits, estimates, growth))
        converged.append(evaluated.filter(is_converged))
        estimates = (
            evaluated.filter(~is_converged)
            .withColumns(updated_params)
            .select(estimates.columns)
        )
        if estimates.isEmpty():
            break
    else:
        raise ArithmeticError(
            f"no line is provably good for {estimates.select(*SCHEDULE_KEY).first()}"
        )
    schedules = reduce(DataFrame.union, converged)
    return schedules.select(
        *SCHEDULE_KEY, "n_debits", "rate", "flat_fee", "mean_abs_error"
    )


def _refit(debits: DataFrame, estimates: DataFrame, growth: float) -> DataFrame:
    """Add each estimate's exact ``mean_abs_error`` and the LAD ``fit`` to its binned debits."""
    offset = F.col("x") - F.col("mean_x")
    residual = F.col("y") - (F.col("flat_fee") + F.col("rate") * F.col("x"))
    correction_udf = F.arrow_udf(
        _fit_corrections, "slope double, shift double, error double"
    )
    slope, shift, error = (
        F.col("change")[name] for name in ("slope", "shift", "error")
    )
    fit = F.struct(
        (F.col("rate") + slope).alias("rate"),
        (F.col("flat_fee") + shift - slope * F.col("mean_x")).alias("flat_fee"),
        error.alias("error"),
    )
    mean_error = F.sum(F.col("weight") * F.abs("residual")) / F.sum("weight")
    bins = F.flatten(
        F.sort_array(F.collect_list(F.array("weight", "offset", "residual")))
    )
    return (
        debits.join(broadcast_if_small(estimates), list(SCHEDULE_KEY))
        .groupBy(
            *estimates.columns,
            _geometric_bin(offset, F.greatest("x_unit", F.lit(1e-6)), growth),
            _geometric_bin(residual, F.lit(ABSOLUTE_TOLERANCE), growth),
        )
        .agg(
            F.count("*").alias("weight"),
            F.avg(offset).alias("offset"),
            F.avg(residual).alias("residual"),
        )
        .repartition(python_task_count(estimates, rows_per_task=100), *SCHEDULE_KEY)
        .groupBy(*estimates.columns)
        .agg(mean_error.alias("mean_abs_error"), bins.alias("cells"))
        .withColumn("change", correction_udf("cells"))
        .select(*estimates.columns, "mean_abs_error", fit.alias("fit"))
    )


def _geometric_bin(value: Column, unit: Column, growth: float) -> Column:
    """Return a signed bin index. Bin widths increase at rate ``growth`` with distance from 0."""
    return F.signum(value) * F.ceil(F.log1p(F.abs(value) / unit) / math.log1p(growth))


def _fit_corrections(groups: pa.Array) -> pa.Array:
    """Fit a line to each group's flattened (weight, x, y) triples."""
    fits = [_fit_lad_line(*bins.values.to_numpy().reshape(-1, 3).T) for bins in groups]
    return pa.array(
        fits, pa.struct(dict.fromkeys(("slope", "shift", "error"), pa.float64()))
    )


def _fit_lad_line(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple:
    """Return the slope, intercept and mean absolute error of the weighted LAD line.

    For any slope the best intercept is a weighted median, and the error is convex in the slope.
    """
    norm_weights = weights / weights.sum()

    def median_and_deviation(values: np.ndarray) -> tuple[float, float]:
        order = values.argsort()
        median = values[order[norm_weights[order].cumsum().searchsorted(0.5)]]
        return float(median), float(norm_weights @ np.abs(values - median))

    def error_at(slope: float) -> float:
        return median_and_deviation(y - slope * x)[1]

    # Bound the search: any steeper slope has a larger error than a slope of zero.
    max_slope = 2 * error_at(0.0) / (median_and_deviation(x)[1] or math.inf)
    slope = min(
        0.0, _golden_section_search(error_at, -max_slope, max_slope), key=error_at
    )
    return slope, *median_and_deviation(y - slope * x)


def _golden_section_search(
    objective: Callable[[float], float], near: float, far: float
) -> float:
    """Find the minimiser of a convex function, to within a billionth of the search interval."""
    step_ratio = (3 - math.sqrt(5)) / 2
    best = near + step_ratio * (far - near)
    best_value = objective(best)
    for _ in range(45):
        probe = best + step_ratio * (far - best)
        value = objective(probe)
        if value < best_value:
            near, best, best_value = best, probe, value
        else:
            near, far = probe, near
    return best
