"""Corpus queries that run the operators with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.llm import sharding
from tallybridge.llm.corpus import (
    is_held_out,
    read_corpus_table,
    text_or_empty,
    get_training_rows,
)
from tallybridge.llm.exact_dedup import find_exact_duplicates
from tallybridge.llm.language import fit_language_model, identify_languages
from tallybridge.llm.mixing import mix_sources, round_robin_weights
from tallybridge.llm.near_dedup import find_near_duplicates
from tallybridge.llm.packing import pack
from tallybridge.llm.quality import QualityFilter, fit_quality_filter
from tallybridge.llm.secret_scan import BASE_RULES, find_secrets
from tallybridge.llm.tokens import tokenize, tokenizer_path
from tallybridge.plans.storage import scratch_folder, staged

N_SHARDS = 8
SEQUENCE_LENGTH = 4_096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    scores = train_quality_filter(spark, data_dir).scores()
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalised text."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 85% Jaccard similarity."""
    clusters = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, min_percent=85
    )
    return clusters.drop("row_key", "keep_key")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, training without the held-out rows."""
    docs = _read_documents(spark, data_dir)
    return identify_languages(docs, fit_language_model(get_training_rows(docs))).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, with a digest of the base-rule spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of eight size-balanced shards and a position (``slot``) in it.

    The slot map is saved to ``map_dir``, which defaults to a new directory in shared storage.
    """
    docs = sharding.with_size_and_hash(_read_documents(spark, data_dir))
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    records = staged(docs.select("doc_id", "size", "text_hash", checksum), "records")
    map_dir = map_dir or scratch_folder(spark, "slot-map")
    sharding.save_map(spark, sharding.plan_shards(records, N_SHARDS), map_dir)
    sharded_df = sharding.assign_shards(records, sharding.load_map(spark, map_dir))
    return sharding.with_positions(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(_read_documents(spark, data_dir)).drop("spans", "row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document, or piece of a long one, in 4,096-token sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def train_quality_filter(spark: SparkSession, data_dir: str) -> QualityFilter:
    """Fit a quality filter on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_filter(
        _read_documents(spark, data_dir), get_training_rows(labels)
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 1.5x the corpus size, with round-robin weights 3, 1, 2 and a two-epoch cap."""
    return mix_sources(
        docs,
        round_robin_weights(3, 1, 2),
        total_share=1.5,
        max_epochs=2,
        n_shards=N_SHARDS,
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing token ids with a checksum to avoid shuffling them."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize(docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
