"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory.
All but the last return input rows unchanged, with the input schema, so extra columns never collide
with a stage's internal columns. Null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.llm.corpus import filter_kept_rows, read_corpus_table, replicate_rows
from tallybridge.llm.exact_dedup import find_exact_duplicates
from tallybridge.llm.near_dedup import find_near_duplicates
from tallybridge.llm.queries import (
    build_packing_manifest,
    train_quality_filter,
    build_training_mix,
)
from tallybridge.plans.storage import staged


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the pairwise ranker, or all if the labels are uninformative."""
    return train_quality_filter(spark, sf_dir).keep_accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return filter_kept_rows(docs, find_exact_duplicates(docs), kept=F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle overlap)."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs), kept=F.col("row_key") == F.col("keep_key")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the training mix; each appears zero, one or two times.

    Repeated documents keep their id. Documents without words are never sampled.
    """
    return replicate_rows(docs, build_training_mix(docs), "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, to positions in 4,096-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
