"""Test models against brute-force baselines and on held-out data."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallybridge.learning import fee_schedules, forecast, predictions, segments
from tallybridge.queries import models
from tallybridge.queries.defaults import LEARN_BEFORE
from tallybridge.queries.shared_sql import BOOKS_CTES, IS_INCOME, IS_PAYOUT
from tallybridge.sources.tables import read_postings_and_entries, read_table
from tests.support import (
    SECONDS_PER_DAY,
    assert_same_rows,
    entry,
    create_df,
    run_duckdb_sql,
    posting,
    read_table_rows,
)

TRAINING_CUTOFF = datetime.fromisoformat(LEARN_BEFORE)


def area_under_roc(scored_df, label_col, score_col):
    pdf = scored_df.select(label_col, score_col).dropna().toPandas()
    ranks = pdf[score_col].rank()
    is_positive = pdf[label_col].astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_probabilities(df, col_name):
    assert df.where(F.col(col_name).between(0, 1)).count() == df.count()


def brute_force_min_mean_error(x, y):
    """Return the minimum mean absolute error of any linear fit.

    At least one optimal line passes through two data points, so checking every pair is enough.
    """
    points = np.unique(np.column_stack([x, y]), axis=0)
    return min(
        np.abs(y - y1 - (y2 - y1) / (x2 - x1) * (x - x1)).mean()
        for (x1, y1), (x2, y2) in combinations(points, 2)
        if x1 != x2
    )


def assert_near_optimal_schedules(schedules_df, postings):
    points_by_key = defaultdict(list)
    for row in postings:
        key = (
            row["provider_name"],
            row["currency"],
            row["datetime"] and f"{row['datetime']:%Y-%m}",
        )
        if None not in (*key, row["commission"], row["debit"]) and row["debit"] > 0:
            points_by_key[key].append((float(row["debit"]), float(row["commission"])))
    schedules = {row[:3]: row for row in schedules_df.collect()}
    for key, points in points_by_key.items():
        x, y = np.array(points).T
        if len(x) >= 10 and x.min() < x.max():
            row = schedules.pop(key)
            mae = np.abs(y - (row.flat_fee + row.rate * x)).mean()
            assert row.n_debits == len(x)
            assert row.mean_abs_error == pytest.approx(mae, abs=1e-6, rel=1e-12)
            assert mae <= 1.02 * brute_force_min_mean_error(x, y) + 0.0011
    assert not schedules


def test_fee_schedules_are_near_optimal(spark, data_dir):
    postings = read_table_rows(data_dir, "bank_postings")
    assert_near_optimal_schedules(models.learn_fee_schedules(spark, data_dir), postings)


def test_fee_schedules_are_robust_to_outliers_and_ill_conditioned_debits(spark):
    rng = random.Random(0)
    debit_generators = {
        "spread": lambda: round(rng.lognormvariate(6, 2), 2) + 0.01,
        "narrow": lambda: 1_000_000 + rng.randrange(3) / 100,
        "one giant": lambda: rng.choice([rng.randrange(1, 100)] * 40 + [10**11]),
    }
    fee_functions = {
        "exact": lambda x: 2.5 + 0.013 * x,
        "some wrong": lambda x: rng.choice(
            [2.5 + 0.013 * x] * 3 + [rng.uniform(0, 10**7)]
        ),
        "capped": lambda x: min(0.02 * x, 25),
        "noise": lambda x: rng.gauss(0, 50),
    }
    rows = []
    for (bank, debit_fn), (currency, fee_fn) in product(
        debit_generators.items(), fee_functions.items()
    ):
        for x in [debit_fn() for _ in range(120)]:
            group_keys = {"provider_name": bank, "currency": currency}
            rows.append(
                posting(len(rows), 0, 0, f"{x:.2f}", f"{fee_fn(x):.6f}", **group_keys)
            )
    schedules_df = fee_schedules.fit_fee_schedules(
        create_df(spark, "bank_postings", rows)
    )
    assert_near_optimal_schedules(schedules_df, rows)
    schedule = schedules_df.where(
        "provider_name = 'spread' AND currency = 'exact'"
    ).first()
    assert (schedule.rate, schedule.flat_fee) == pytest.approx((0.013, 2.5), rel=1e-3)


def test_fee_schedule_fit_raises_when_error_bound_cannot_be_verified(
    spark, monkeypatch
):
    monkeypatch.setattr(fee_schedules, "_CELL_GROWTH", (0.2,))
    rows = [posting(i, 0, 0, 100 + i, 1 if i else 10**6) for i in range(20)]
    with pytest.raises(ArithmeticError, match="North Bank"):
        fee_schedules.fit_fee_schedules(create_df(spark, "bank_postings", rows))


def test_forecast_matches_least_squares_fit(spark, data_dir):
    currency_codes = {
        row["code"] for row in read_table_rows(data_dir, "currency_codes")
    }
    inflows = defaultdict(lambda: defaultdict(float))
    for row in read_table_rows(data_dir, "bank_postings"):
        if (
            row["currency"] in currency_codes
            and row["datetime"]
            and (row["credit"] or 0) > 0
        ):
            inflows[row["currency"]][row["datetime"].date()] += float(row["credit"])
    start_date = min(map(min, inflows.values()))
    end_date = max(map(max, inflows.values()))
    days = [
        start_date + timedelta(days=i)
        for i in range((end_date - start_date).days + 1 + 28)
    ]
    design_matrix = np.array(
        [[i, *np.eye(7)[day.weekday()]] for i, day in enumerate(days)]
    )

    expected = []
    for currency, daily_inflows in inflows.items():
        history = np.array([daily_inflows[day] for day in days[:-28]])
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:-28], history)[0]
        rmse = math.sqrt(((history - fitted[:-28]) ** 2).mean())
        expected += [
            (currency, day, max(y, 0.0), rmse)
            for day, y in zip(days[-28:], fitted[-28:])
        ]
    assert_same_rows(models.forecast_daily_inflow(spark, data_dir), expected)


@pytest.mark.parametrize(("history_days", "n_rows"), [(13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history_and_is_non_negative(
    spark, history_days, n_rows
):
    rows = [posting(1, 0, 1000), posting(2, (history_days - 1) * SECONDS_PER_DAY, 1)]
    forecast_df = forecast.forecast_inflows(
        create_df(spark, "bank_postings", rows), ["USD"]
    )
    assert (
        forecast_df.where("expected_inflow >= 0").count()
        == forecast_df.count()
        == n_rows
    )


def test_match_scores_cover_all_recent_or_unlabeled_reviews(
    spark, data_dir, any_slicing
):
    scored_df = models.score_match_candidates(spark, data_dir)
    sql = f"""
        SELECT * EXCLUDE (raised_at) FROM match_reviews
        WHERE raised_at >= '{LEARN_BEFORE}' OR is_same IS NULL
    """
    assert_same_rows(scored_df.drop("score"), run_duckdb_sql(data_dir, sql))
    assert_probabilities(scored_df, "score")
    pairs_df = scored_df.select("posting_id", "entry_id", "score").distinct()
    assert pairs_df.count() == pairs_df.drop("score").distinct().count()


def test_match_scores_meet_min_auc_on_holdout(spark, sample_dir, large_sample_dir):
    for data_dir, min_auc in ((sample_dir, 0.8), (large_sample_dir, 0.85)):
        scored_df = models.score_match_candidates(spark, data_dir)
        assert area_under_roc(scored_df, "is_same", "score") >= min_auc


def test_holdout_labels_do_not_leak_into_match_scores(spark, sample_dir):
    def score_reviews(reviews_df):
        scored_df = predictions.predict_match_scores(
            reviews_df, *read_postings_and_entries(spark, sample_dir), LEARN_BEFORE
        )
        return scored_df.select("review_id", "score")

    reviews_df = read_table(spark, sample_dir, "match_reviews")
    flipped_label = F.col("is_same") != F.expr(f"raised_at >= '{LEARN_BEFORE}'")
    assert_same_rows(
        score_reviews(reviews_df.withColumn("is_same", flipped_label)),
        score_reviews(reviews_df),
    )


def test_break_risks_cover_every_recent_credit(spark, data_dir):
    scored_df = models.predict_reconciliation_breaks(spark, data_dir)
    sql = f"""
        WITH {BOOKS_CTES} SELECT posting_id, posting_id IN (SELECT posting_id FROM open_credits)
        FROM credits WHERE datetime >= '{LEARN_BEFORE}'
    """
    assert_same_rows(scored_df.drop("risk"), run_duckdb_sql(data_dir, sql))
    assert_probabilities(scored_df, "risk")


def test_break_risks_meet_min_auc_without_data_leakage(spark, sample_dir):
    scored_df = models.predict_reconciliation_breaks(spark, sample_dir)
    assert area_under_roc(scored_df, "is_break", "risk") >= 0.8

    postings_df, entries_df = read_postings_and_entries(spark, sample_dir)
    training_entries_df = entries_df.where(f"datetime < '{LEARN_BEFORE}'")
    rescored_df = predictions.predict_break_risks(
        postings_df, training_entries_df, LEARN_BEFORE
    )
    assert_same_rows(rescored_df.drop("is_break"), scored_df.drop("is_break"))


def test_suggestions_cover_all_entries_outside_training_set(spark, data_dir):
    suggestions_df = models.suggest_operation_types(spark, data_dir)
    expected = [
        (row["entry_id"], row["operation_type"])
        for row in read_table_rows(data_dir, "register_entries")
        if row["loaded_at"] >= TRAINING_CUTOFF
        or row["operation_type"] not in ("income", "outcome")
    ]
    assert_same_rows(suggestions_df.select("entry_id", "operation_type"), expected)
    assert_probabilities(suggestions_df, "p_income")


def test_suggestions_meet_min_recall_on_holdout(spark, sample_dir):
    is_correct = (F.col("suggested_type") == F.col("operation_type")).cast("int")
    suggestions_df = models.suggest_operation_types(spark, sample_dir)
    recall = dict(
        suggestions_df.groupBy("operation_type").agg(F.avg(is_correct)).collect()
    )
    assert min(recall["income"], recall["outcome"]) >= 0.97


def test_model_trained_on_single_class_predicts_that_class(spark):
    entries_df = create_df(
        spark, "register_entries", [entry(1), entry(2, operation_type="refund")]
    )
    (row,) = predictions.operation_type_suggestions(entries_df, LEARN_BEFORE).collect()
    assert row.suggested_type == "income"


def scale_features(pdf):
    features = pdf[list(segments.FEATURES)].to_numpy()
    features = features[:, np.ptp(features, axis=0) > 0]
    return features / features.std(axis=0)


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_account_features_match_reference_sql(spark, data_dir):
    sql = f"""
        SELECT account_name, currency, ln(count_if({IS_INCOME})),
            ln(avg(amount) FILTER ({IS_INCOME})),
            count(*) FILTER ({IS_PAYOUT}) / count_if({IS_INCOME})
        FROM register_entries WHERE amount > 0 AND account_name || currency IS NOT NULL
        GROUP BY 1, 2 HAVING count_if({IS_INCOME}) >= 5
    """
    segments_df = models.segment_client_accounts(spark, data_dir)
    assert_same_rows(segments_df.drop("segment"), run_duckdb_sql(data_dir, sql))


def test_segment_wcss_is_close_to_best_kmeans_restart(spark, large_sample_dir):
    segments_pdf = models.segment_client_accounts(spark, large_sample_dir).toPandas()
    points = scale_features(segments_pdf)
    rng = np.random.default_rng(0)
    min_wcss = math.inf
    for _ in range(100):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == k].mean(0) for k in set(labels)])
        min_wcss = min(min_wcss, within_cluster_sum_of_squares(points, labels))
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, segments_pdf.segment.to_numpy())
        <= 1.05 * min_wcss
    )


@pytest.mark.parametrize(
    "sizes", [[1], [1, 1, 1], [1, 2, 1, 2], [1, 1.1, 2, 2.2, 7, 9, 50]]
)
def test_segments_are_optimal_for_small_inputs(spark, sizes):
    features_df = spark.createDataFrame(
        [(1.0, float(size), 0.0) for size in sizes], segments.FEATURES
    )
    segments_pdf = segments.with_segments(features_df).toPandas()
    points = scale_features(segments_pdf)
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in product(range(4), repeat=len(sizes))
    )
    assert within_cluster_sum_of_squares(
        points, segments_pdf.segment.to_numpy()
    ) == pytest.approx(min_wcss)
    assert segments_pdf.groupby("log_size").segment.nunique().max() == 1


@pytest.mark.parametrize(
    "query", [models.suggest_operation_types, models.segment_client_accounts]
)
def test_models_run_in_session_with_observed_metrics(spark, sample_dir, query):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert query(spark, sample_dir).toArrow().num_rows > 0
