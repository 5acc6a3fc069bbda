"""Summarize audit results as high-level findings for sign-off."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_company_provider
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import year_month
from tallybridge.operators.fee_audit import (
    fee_difference,
    is_agreed_rate,
    is_within_tolerance,
)
from tallybridge.operators.pricing import with_tariff

# Wording for each question's conclusion: (what is checked, description of a passing case).
QUESTIONS = {
    "credits_booked": ("bank credits", "in the register"),
    "fees_right": ("bank fees", "as agreed"),
    "months_billed": ("active months per currency", "billed"),
}

_COUNT_COLUMNS = ("n_cases", "n_failed", "n_unchecked", "n_minor")


def summarize_findings(
    credits: DataFrame, entries: DataFrame, tariffs: DataFrame, company: str
) -> DataFrame:
    """Return exactly one row per audit question, with an ``answer`` of 'yes', 'no' or 'unknown'.

    ``credits`` is the output of ``reconciliation.reconcile_per_credit``. A fee passes if it is
    within half a cent of the tariff; ``n_minor`` counts fees that pass but are not at exactly the
    agreed rate. A fee with no entry, tariff or value is unchecked, and neither passes nor fails.
    """
    is_unchecked = fee_difference().isNull()
    is_correct = is_within_tolerance()
    credit_checks = F.array(
        _case_counts(
            "credits_booked", F.lit(1), n_failed=~F.col("is_present_in_register")
        ),
        _case_counts(
            "fees_right",
            F.col("n_rows"),
            n_failed=~is_correct & ~is_unchecked,
            n_unchecked=is_unchecked,
            n_minor=is_correct & ~is_agreed_rate(),
        ),
    )
    month = year_month("datetime").alias("month")
    credit_counts = with_tariff(credits, tariffs, "payout_price").select(
        month, F.inline(credit_checks)
    )
    billing_counts = (
        entries.filter(all_not_null(["datetime", "currency"]))
        .groupBy(month, "currency")
        .agg(
            _case_counts(
                "months_billed", F.lit(1), n_failed=~F.max(is_company_provider(company))
            ).alias("cases")
        )
        .select("month", "cases.*")
    )
    zero_counts = F.inline(
        F.array(*[_case_counts(question, F.lit(0)) for question in QUESTIONS])
    )
    placeholder_rows = entries.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), zero_counts
    )

    n_cases, n_failed, n_unchecked, _ = map(F.col, _COUNT_COLUMNS)
    failed_months = F.sort_array(F.collect_set(F.when(n_failed > 0, F.col("month"))))
    answer = F.when(n_failed > 0, "no").when(
        (n_unchecked > 0) | (n_cases == 0), "unknown"
    )
    return (
        credit_counts.union(billing_counts)
        .union(placeholder_rows)
        .groupBy("question")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            failed_months.alias("failed_months"),
        )
        .withColumn("answer", answer.otherwise("yes"))
        .select(
            "question",
            "answer",
            *_COUNT_COLUMNS,
            "failed_months",
            _format_finding().alias("conclusion"),
        )
    )


def _case_counts(question: str, weight: Column, **conditions: Column) -> Column:
    """Build a question's struct of counts: each is ``weight`` if its condition holds, else 0."""
    conditions["n_cases"] = F.lit(True)
    counts = [
        F.when(conditions.get(name, F.lit(False)), weight)
        .otherwise(0)
        .cast("long")
        .alias(name)
        for name in _COUNT_COLUMNS
    ]
    return F.struct(F.lit(question).alias("question"), *counts)


def _format_finding() -> Column:
    def build_message(subject: str, pass_description: str) -> Column:
        failure_message = F.format_string(
            f"%d of %d {subject} are not {pass_description}", "n_failed", "n_cases"
        )
        return (
            F.when(F.col("n_cases") == 0, f"There are no {subject} to check")
            .when(F.col("answer") == "yes", f"All {subject} are {pass_description}")
            .otherwise(failure_message)
        )

    messages = [
        F.when(F.col("question") == name, build_message(*QUESTIONS[name]))
        for name in QUESTIONS
    ]
    unchecked_suffix = F.format_string("; %d could not be checked.", "n_unchecked")
    return F.concat(
        F.coalesce(*messages),
        F.when(F.col("n_unchecked") > 0, unchecked_suffix).otherwise("."),
    )
