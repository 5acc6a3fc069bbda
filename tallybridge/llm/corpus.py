"""Corpus table access and definitions shared by all operators: words, folds and row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.plans.sieve import sifted
from tallybridge.plans.storage import staged
from tallybridge.sources.tables import table_path

# Regex character class body: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def is_held_out() -> Column:
    """Return whether a row is in the 20% evaluation fold. False for rows with a null id."""
    return _fold().eqNullSafe(0)


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split: rows that have an id and are not held out."""
    return df.filter(_fold() != 0)


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id and a text hash, to distinguish rows with null or reused ids.

    ``extra_cols`` are also hashed. The key is never null, so it is safe to use as a join key.
    """
    return F.struct(
        "doc_id", key_digest(F.col("text").cast("string"), *extra_cols)
    ).alias("row_key")


def key_digest(*values: Column | str) -> Column:
    """Hash values for use in a key, declared nullable to match the schema read from Parquet.

    Otherwise, joining to a stored key would require a cast, which causes an extra shuffle.
    """
    return F.try_add(F.xxhash64(*values), F.lit(0)).alias("digest")


def replicate_rows(
    docs: DataFrame, decisions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Repeat each document, with all its columns, by its total ``copies`` in ``decisions``.

    ``decisions`` has ``copies`` and a ``row_key`` built with ``extra_cols``. Documents are first
    deduplicated by key, keeping the row whose non-text columns sort first as JSON.
    """
    copy_counts = (
        decisions.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        _deduplicate_by_key(_with_row_key(docs, *extra_cols))
        .join(copy_counts, "row_key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame, kept: Column) -> DataFrame:
    """Return the ``kept`` documents with all their columns, deduplicated as in ``replicate_rows``.

    ``decisions`` has a ``row_key`` for each row of ``docs``. Most documents are kept and unique.
    Prefiltering on the dropped or duplicated keys lets that majority skip the shuffle.
    """
    exception_keys = staged(
        decisions.groupBy("row_key")
        .agg(F.count("*").alias("n_rows"), F.bool_or(kept).alias("stays"))
        .filter("n_rows > 1 OR NOT stays"),
        "exceptions",
    )
    flagged = sifted(_with_row_key(docs), exception_keys, ["row_key"], "is_suspect")
    candidates = _deduplicate_by_key(flagged.filter("is_suspect"))
    retained = candidates.join(exception_keys.filter("NOT stays"), "row_key", "anti")
    return (
        flagged.filter("NOT is_suspect")
        .select("row")
        .union(retained.select("row"))
        .select("row.*")
    )


def _with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))


def _deduplicate_by_key(keyed: DataFrame) -> DataFrame:
    tie_break = F.to_json(F.col("row").dropFields("text"))
    return keyed.groupBy("row_key").agg(F.min_by("row", tie_break).alias("row"))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
