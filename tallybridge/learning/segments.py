"""Segment client accounts by usage pattern."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_income, is_payout
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null
from tallybridge.operators.balances import REGISTER_ACCOUNT
from tallybridge.plans.storage import checkpoint_to_storage

FEATURES = ("log_count", "log_size", "payout_ratio")

_FINE_CLUSTERS_PER_SEGMENT = 25
_RESTARTS = 50


def build_account_features(
    entries: DataFrame, company: str, min_deposits: int = 5
) -> DataFrame:
    """Compute each account's log deposit count, log mean deposit size and payouts per deposit."""
    n_deposits = F.col("n_deposits")
    return (
        entries.filter((F.col("amount") > 0) & all_not_null(REGISTER_ACCOUNT))
        .groupBy(*REGISTER_ACCOUNT)
        .agg(
            F.count_if(is_income()).alias("n_deposits"),
            total("amount", is_income()).cast("double").alias("deposited"),
            F.count_if(is_payout(company)).alias("n_payouts"),
        )
        .filter(n_deposits >= min_deposits)
        .select(
            *REGISTER_ACCOUNT,
            F.log(n_deposits).alias("log_count"),
            F.log(F.col("deposited") / n_deposits).alias("log_size"),
            (F.col("n_payouts") / n_deposits).alias("payout_ratio"),
        )
    )


def with_segments(
    features_df: DataFrame, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` on the standardised features, ordered by rising deposit count.

    K-means can converge to a poor local optimum, and restarts over all accounts are expensive. A
    single run therefore reduces the accounts to fine clusters, and restarts use only the centroids.
    """
    features_df = checkpoint_to_storage(features_df)
    scaled_cols = _standardise_features(features_df)
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    fine_model = KMeans(
        k=n_segments * _FINE_CLUSTERS_PER_SEGMENT, maxIter=5, seed=seed
    ).fit(features_df.select(array_to_vector(F.array(*scaled_cols)).alias("features")))
    sizes = np.array(
        fine_model.summary.clusterSizes[: len(fine_model.clusterCenters())], dtype=float
    )
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_k_means(np.array(fine_model.clusterCenters()), sizes, n_segments, rng)
        for _ in range(_RESTARTS)
    ]
    _, centroids = min(runs)
    distances = F.array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(scaled_cols, centroid))
            for centroid in centroids
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return features_df.withColumn("segment", nearest.cast("int"))


def _standardise_features(features_df: DataFrame) -> list[Column]:
    """Return the non-constant features, each scaled to mean 0 and variance 1."""
    stats = features_df.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(FEATURES, stats)
        if varies and stddev > 0
    ]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means with k-means++ initialisation; return the cost and sorted centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, init_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < k and init_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
        cost = new_cost
        members = weights * (
            squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
        )
        members = members[members.sum(axis=1) > 0]
        centroids = members @ points / members.sum(axis=1, keepdims=True)
    return float(cost), sorted(centroids.tolist())
