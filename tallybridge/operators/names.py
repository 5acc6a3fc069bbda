"""Cluster spelling variants of client names by edit distance."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import account_holder
from tallybridge.plans.components import connected_components
from tallybridge.plans.sequences import group_aggregate, group_count, build_sequences
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import checkpoint_to_storage

register_pickle_by_value(__name__)

_DIGEST_LENGTH = 64


def cluster_client_names(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Map each client name spelling in either source to the most frequent one in its cluster.

    Two spellings are linked if their normalized forms (NFC, lowercased and trimmed) differ by at
    most one insertion, deletion or substitution. Clusters are the connected components.
    """
    normalize_udf = F.arrow_udf(_normalize_names, "string")
    spellings = checkpoint_to_storage(
        postings.select(F.col("client_name").alias("spelling"))
        .union(entries.select(account_holder()))
        .filter(F.col("spelling") != "")
        .groupBy("spelling")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("plain", normalize_udf("spelling"))
    )
    components = connected_components(
        _one_edit_edges(spellings.select("plain").distinct())
    )
    clustered = checkpoint_to_storage(
        spellings.withColumn("node", _hash_if_long(F.col("plain")))
        .join(components, "node", "left")
        .select("spelling", "n_rows", F.coalesce("component", "node").alias("cluster"))
    )
    most_frequent_first = F.struct((-F.col("n_rows")).alias("rarity"), "spelling")
    return (
        build_sequences(clustered, ["cluster"], ["spelling"])
        .scan(
            best=group_aggregate(F.min, most_frequent_first), n_spellings=group_count()
        )
        .rows.select(
            "spelling",
            "n_rows",
            F.col("best.spelling").alias("canonical_name"),
            "n_spellings",
        )
    )


def _one_edit_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name is exploded into its single-character deletion variants. Names with the same variant
    at the same position differ by a substitution; such a group is bounded by the alphabet size,
    and all its names are linked to the first. A variant that is itself a name indicates a deletion.
    """
    name, position = F.col("plain"), F.col("position")
    variant = F.concat(F.left(name, position - 1), F.substr(name, position + 1))
    # Position 0 deletes nothing, so the full name is included among the variants.
    positions = F.sequence(F.lit(0), F.length(name))
    deletion_variants = names.withColumn("position", F.explode(positions)).select(
        _hash_if_long(name).alias("a"),
        "position",
        _hash_if_long(variant).alias("remainder"),
    )
    variant_window = Window.partitionBy("remainder")
    position_window = Window.partitionBy("remainder", "position")
    return (
        deletion_variants.withColumn(
            "whole", F.max(F.when(position == 0, F.col("a"))).over(variant_window)
        )
        .withColumn("b", F.coalesce("whole", F.min("a").over(position_window)))
        .select("a", "b")
    )


def _hash_if_long(text: Column) -> Column:
    """Return the text if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def _normalize_names(spellings: pa.Array) -> pa.Array:
    nfc_names = [
        unicodedata.normalize("NFC", spelling) for spelling in spellings.to_pylist()
    ]
    return pa.array([text.lower().strip(" ") for text in nfc_names], pa.string())
