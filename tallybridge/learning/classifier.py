"""Logistic regression on categorical features, stored as string tokens in the ``clues`` column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.plans.storage import checkpoint_to_storage, scratch_folder

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_HASHED_FEATURES = 1 << 14


def categorical_feature(name: str, *values: Column) -> Column:
    """Build a ``name=value`` feature token, treating null as its own category."""
    string_values = [F.coalesce(value.cast("string"), F.lit("?")) for value in values]
    return F.concat_ws("=", F.lit(name), *string_values)


def bucketize(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending thresholds exceeded; null for null input."""
    return sum((value > threshold).cast("int") for threshold in thresholds)


@dataclass(frozen=True)
class CategoricalClassifier:
    """A fitted classifier. Predicts the base rate unless it was trained on both classes."""

    model: LogisticRegressionModel | None
    base_rate: float

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the ``clues`` column with the predicted probability of the positive class."""
        passthrough_cols = df.drop("clues").columns
        if self.model is None:
            return df.select(*passthrough_cols, F.lit(self.base_rate).alias(output_col))
        predictions = self.model.transform(_hash_features(df))
        return predictions.select(
            *passthrough_cols,
            vector_to_array(F.col("probability"))[1].alias(output_col)
        )


def fit_classifier(
    train_df: DataFrame, label: Column, reg_param: float = 0.002
) -> CategoricalClassifier:
    """Fit a binary classifier that predicts ``label`` from the ``clues`` column.

    Duplicate examples are first aggregated into one weighted row, so each optimizer iteration
    scans only distinct examples.
    """
    weighted_df = checkpoint_to_storage(
        train_df.groupBy("clues", label.cast("double").alias("label")).agg(
            F.count("*").alias("weight")
        )
    )
    class_counts = dict(weighted_df.groupBy("label").sum("weight").collect())
    base_rate = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
    if len(class_counts) < 2:
        return CategoricalClassifier(None, base_rate)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Save and reload to drop the training summary. It references the session, which cannot be
    # serialized to executors with the model once any job has observed metrics in that session.
    path = scratch_folder(train_df.sparkSession, "model")
    estimator.fit(_hash_features(weighted_df)).save(path)
    return CategoricalClassifier(LogisticRegressionModel.load(path), base_rate)


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df)
