"""Classifiers that train on rows before a cut-off time and score the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_income
from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.text import extract_payment_numbers, extract_distinct_words
from tallybridge.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    timestamp_literal,
)
from tallybridge.learning.classifier import (
    bucketize,
    categorical_feature,
    fit_classifier,
)
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_matches,
    entries_with_match_key,
)
from tallybridge.operators.validation import OPERATION_TYPES
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.storage import checkpoint_to_storage


def predict_match_scores(
    reviews: DataFrame, postings: DataFrame, entries: DataFrame, train_cutoff: str
) -> DataFrame:
    """Predict the probability that the credit and entry match, for recent or undecided reviews."""

    def select_match_fields(
        df: DataFrame, id_col: str, text_col: str, alias: str
    ) -> DataFrame:
        fields = F.struct(
            *MATCH_KEY, extract_payment_numbers(text_col).alias("numbers")
        )
        return df.select(id_col, fields.alias(alias))

    postings = postings.withColumn("amount", F.col("credit"))
    posting_fields = select_match_fields(postings, "posting_id", "description", "bank")
    entry_fields = select_match_fields(
        entries_with_match_key(entries), "entry_id", "commentary", "book"
    )
    pairs = lookup_join(reviews, posting_fields, ["posting_id"], row_id="review_id")
    pairs = lookup_join(
        pairs, entry_fields, ["entry_id"], row_id="review_id", distributed_like=reviews
    )
    is_training = (F.col("raised_at") < timestamp_literal(train_cutoff)) & F.col(
        "is_same"
    ).isNotNull()
    features_df = checkpoint_to_storage(
        pairs.select(
            "review_id",
            "posting_id",
            "entry_id",
            "is_same",
            is_training.alias("is_example"),
            _pair_features().alias("clues"),
        )
    )
    classifier = fit_classifier(features_df.filter("is_example"), F.col("is_same"))
    scoring_df = features_df.filter("NOT is_example").drop("is_example")
    return classifier.with_probability(scoring_df, "score")


def predict_break_risks(
    postings: DataFrame, entries: DataFrame, train_cutoff: str
) -> DataFrame:
    """Predict the probability that each recent credit is missing or misbooked in the register.

    Features come only from the bank statement; ``is_break`` is the ground-truth label.
    """
    features = F.array(
        categorical_feature("currency", F.col("currency")),
        categorical_feature("office hours", F.hour("datetime").between(7, 18)),
        categorical_feature("weekend", F.weekday("datetime") >= 5),
        categorical_feature(
            "well formed",
            all_not_null(MATCH_KEY) & F.col("currency").rlike(r"\A[A-Z]{3}\z"),
        ),
        categorical_feature(
            "tidy name", F.col("client_name").rlike(r"\A\p{Lu}\p{Ll}.*\S\z")
        ),
    )
    credits = checkpoint_to_storage(
        credits_with_matches(postings, entries, F.count("*").alias("n_matches")).select(
            "posting_id",
            F.col("n_matches").isNull().alias("is_break"),
            (F.col("datetime") < timestamp_literal(train_cutoff)).alias("is_example"),
            F.concat(features, extract_distinct_words("description")).alias("clues"),
        )
    )
    classifier = fit_classifier(credits.filter("is_example"), F.col("is_break"))
    return classifier.with_probability(
        credits.filter("NOT is_example").drop("is_example"), "risk"
    )


def operation_type_suggestions(entries: DataFrame, train_cutoff: str) -> DataFrame:
    """Predict the most likely operation type for entries that are recent or have an invalid type."""
    features = F.array(
        categorical_feature("provider", F.col("provider_name")),
        categorical_feature("names a provider", F.col("provider_name").isNotNull()),
        categorical_feature("commission", F.signum("commission")),
        categorical_feature(
            "amount", bucketize(F.col("amount"), [0, 100, 1_000, 10_000])
        ),
    )
    features_df = entries.withColumn(
        "clues", F.concat(features, extract_distinct_words("commentary"))
    )
    is_valid = is_true(F.col("operation_type").isin(*OPERATION_TYPES))
    is_training = is_valid & (F.col("loaded_at") < timestamp_literal(train_cutoff))
    classifier = fit_classifier(features_df.filter(is_training), is_income())
    scoring_df = features_df.filter(~is_training).select(
        "entry_id", "operation_type", "clues"
    )
    suggestion = F.when(F.col("p_income") >= 0.5, "income").otherwise("outcome")
    return classifier.with_probability(scoring_df, "p_income").select(
        "entry_id", "operation_type", suggestion.alias("suggested_type"), "p_income"
    )


def _pair_features() -> Column:
    """Build field equality and distance features from the ``bank`` and ``book`` structs."""
    bank, book = F.col("bank"), F.col("book")
    field_matches = {name: bank[name] == book[name] for name in MATCH_KEY}
    seconds = (
        to_epoch_micros("book.datetime") - to_epoch_micros("bank.datetime")
    ) / MICROS_PER_SECOND
    delay = bucketize(
        F.abs(seconds), [0, 60, 300, 900, 1_800, 3_600, 4 * 3_600, 48 * 3_600]
    )
    amount_gap = F.try_divide(
        F.abs(bank["amount"] - book["amount"]), F.abs(bank["amount"])
    )
    both_have_numbers = (F.size(bank["numbers"]) > 0) & (F.size(book["numbers"]) > 0)
    same_number = F.when(
        both_have_numbers, F.arrays_overlap(bank["numbers"], book["numbers"])
    )
    return F.array(
        *[categorical_feature(name, value) for name, value in field_matches.items()],
        categorical_feature(
            "fields agreeing",
            sum(is_true(is_match).cast("int") for is_match in field_matches.values()),
        ),
        categorical_feature(
            "name edits", F.levenshtein(bank["client_name"], book["client_name"], 2)
        ),
        categorical_feature("amount gap", bucketize(amount_gap, [0, 0.02, 0.1])),
        categorical_feature("delay", delay),
        categorical_feature("delay and amount", delay, field_matches["amount"]),
        categorical_feature("booked later", seconds > 0),
        categorical_feature("number", same_number),
        categorical_feature("number and delay", same_number, delay),
    )
