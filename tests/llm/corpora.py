"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallybridge.sources.tables import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

SYLLABLES = {
    "aa": "ka ri to mu sen pol ne da vi ot".split(),
    "bb": "sch ung ö ber eit lich wa zü ig pf".split(),
    "cc": "жи ло ва нь ску пре то ль ям ы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key content key range run score merit size start spans copies kept node label shard "
    "virtual_slot position text_hash weight length mixture queries s _bucket"
).split()


def generate_text(rng, n_words, lang="aa"):
    def generate_word():
        letters = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return letters + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(n_words)).strip().capitalize()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc(doc_id, text, lang="aa", source="web"):
    return dict(
        zip(
            DOCUMENTS_SCHEMA.names,
            (doc_id, text, lang, source, text and len(text) or None),
        )
    )


def make_edge_case_docs():
    """Build rows covering nulls in each column, empty and very long texts, duplicate ids and rows."""
    rng = random.Random(0)
    shared_text = generate_text(rng, 80)
    texts = [None, "", " \t\n", "x", "12 34 !", "\U0001f600\u00a0é\x00"]
    texts += [generate_text(rng, 40_000), shared_text]
    return [
        *[make_doc(i - 3, text) for i, text in enumerate(texts)],
        *[make_doc(10, generate_text(rng, 50))] * 3,
        make_doc(10, generate_text(rng, 50)),
        make_doc(None, shared_text),
        make_doc(None, generate_text(rng, 30)),
        make_doc(None, None, None, None),
        make_doc(2**62, generate_text(rng, 60, "bb"), None, None),
    ]


def corpus(spark, rows):
    """Create a documents DataFrame with extra columns that conflict with internal column names."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table)


def create_labels_df(spark, quality_labels):
    rows = [
        {"doc_id": doc_id, "quality": quality} for doc_id, quality in quality_labels
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABELS_SCHEMA))


def write_corpus(data_dir, docs_df, labels_df):
    """Write the ``documents`` and ``labels`` tables as Parquet and return the directory path."""
    for name, df in (("documents", docs_df), ("labels", labels_df)):
        pq.write_table(df.toArrow(), table_path(data_dir, name))
    return str(data_dir)


def query_documents(data_dir, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
