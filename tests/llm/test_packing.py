"""Tests for tokenization and packing, checked against the tokenizer and minimum sequence count."""

import math
import random
import zlib
from array import array
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallybridge.llm import length_patterns, queries
from tallybridge.llm.packing import assemble_sequences, pack
from tallybridge.llm.tokens import tokenize, tokenizer_path
from tests.llm.corpora import corpus, make_doc, make_edge_case_docs
from tests.support import assert_same_rows, read_table_rows


def compute_expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    texts = [row["text"] or "" for row in rows]
    for row, encoding in zip(
        rows, tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        ids = array("I", [*encoding.ids, 1])
        for piece_no, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            yield row["doc_id"], piece_no, start, len(piece), piece.tobytes()


def validate_and_count_excess_sequences(packed_rows, capacity):
    """Assert no sequence has gaps or overflows; return the sequence count minus its lower bound."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


def test_sample_documents_are_packed_tightly(spark, sample_dir):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    pieces = compute_expected_pieces(
        read_table_rows(sample_dir, "documents"), queries.SEQUENCE_LENGTH
    )
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    assert (
        validate_and_count_excess_sequences(packed_rows, queries.SEQUENCE_LENGTH) <= 1
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, by_word):
    rng = random.Random(15)
    fragments = [
        "it's",
        "'S",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\u0301",
        "e",
        "Σ",
        "<|endoftext|>",
        "42",
    ]
    rows = make_edge_case_docs() + [
        make_doc(100 + i, "".join(rng.choices(fragments, k=30))) for i in range(200)
    ]
    rows += [make_doc(98, "a " * 63), make_doc(99, "a " * 64)]
    path = tokenizer_path(queries.TOKENIZER_FILE)
    packed_df = pack(tokenize(corpus(spark, rows), path, 1, 64, by_word), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        assert row.offset in sequences[row.sequence_id].offsets
        ids = sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
        actual.append((*row[:4], bytes(ids)))
    assert_same_rows(actual, compute_expected_pieces(rows, 64))


@pytest.mark.parametrize(
    ("length", "most_excess"),
    [
        ("if(id % 3 = 0, 1, 1 + pmod(hash(id), 60))", 2),
        ("array(51, 27, 22)[id % 3]", 0),
    ],
    ids=["hot length", "exact triples"],
)
def test_each_piece_is_packed_exactly_once(spark, length, most_excess):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        f"{length} AS length",
        "'x' AS rank",
        "'x' AS offset",
    )
    packed_rows = pack(spark.range(30_000).selectExpr(*columns), 100).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(30_000))
    assert validate_and_count_excess_sequences(packed_rows, 100) <= most_excess


def test_enumerates_all_exact_fit_patterns_of_up_to_three_lengths():
    lengths = [30, 25, 20, 15, 10, 7, 5, 3]
    expected = [
        p for p in combinations_with_replacement([*lengths, 0], 3) if sum(p) == 30
    ]
    actual = length_patterns.enumerate_full_patterns(np.bincount(lengths))
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)


def test_pattern_fitting_outperforms_best_fit_decreasing():
    histogram = 1_000 * np.bincount([45, 30, 25, 40, 33, 27], minlength=101)
    patterns = length_patterns.enumerate_full_patterns(histogram)
    repeats = length_patterns.fit_repeats(patterns, histogram)
    assert length_patterns.count_used_pieces(patterns, repeats, 101) == pytest.approx(
        histogram, rel=0.03
    )
    runs = length_patterns.plan_runs(histogram)
    n_sequences = max(runs["first_sequence"] + runs["n_pieces"] // runs["each"])
    assert (
        n_sequences
        < 2_010
        < 2_200
        < sum(n for _, n in length_patterns.best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 100"):
        pack(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            ),
            100,
        )
