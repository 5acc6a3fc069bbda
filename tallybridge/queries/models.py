"""Fitted models and their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.learning import fee_schedules, forecast, predictions, segments
from tallybridge.queries.defaults import COMPANY, LEARN_BEFORE, read_accepted_currencies
from tallybridge.sources.tables import read_postings_and_entries, read_table


def learn_fee_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's rate and flat fee per month with a fit robust to incorrect charges."""
    return fee_schedules.fit_fee_schedules(read_table(spark, data_dir, "bank_postings"))


def forecast_daily_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily deposits per currency from trend and weekly seasonality."""
    postings = read_table(spark, data_dir, "bank_postings")
    return forecast.forecast_inflows(
        postings, read_accepted_currencies(spark, data_dir)
    )


def score_match_candidates(
    spark: SparkSession, data_dir: str, learn_before: str = LEARN_BEFORE
) -> DataFrame:
    """Predict the match probability of credit-entry pairs, training on manual review labels."""
    reviews = read_table(spark, data_dir, "match_reviews")
    return predictions.predict_match_scores(
        reviews, *read_postings_and_entries(spark, data_dir), learn_before
    )


def predict_reconciliation_breaks(
    spark: SparkSession, data_dir: str, learn_before: str = LEARN_BEFORE
) -> DataFrame:
    """Predict which credits will be unbooked or misbooked, using only statement features."""
    return predictions.predict_break_risks(
        *read_postings_and_entries(spark, data_dir), learn_before
    )


def suggest_operation_types(
    spark: SparkSession, data_dir: str, learn_before: str = LEARN_BEFORE
) -> DataFrame:
    """Suggest ``income`` or ``outcome`` for entries that are recent or have an invalid type."""
    entries = read_table(spark, data_dir, "register_entries")
    return predictions.operation_type_suggestions(entries, learn_before)


def segment_client_accounts(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Cluster accounts into four segments by deposit frequency, deposit size and payout pattern."""
    entries = read_table(spark, data_dir, "register_entries")
    return segments.with_segments(segments.build_account_features(entries, company))
