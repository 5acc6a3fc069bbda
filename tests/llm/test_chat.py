"""Tests for reply tree formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tallybridge.llm import chat
from tallybridge.llm.corpus import read_corpus_table
from tests.support import assert_same_rows, read_table_rows, to_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<text>",
    "&lt;",
    "&amp;lt;",
    "<",
    "\\",
    "é\U0001f600",
    "",
    "\n",
]


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(["node", "leaf", "digest", "said", "height"], F.lit("x"))
    )


def parse_chat_output(output_df):
    formatted = F.col("formatted")
    parsed_df = output_df.select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_loss_texts(formatted, F.col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss)
        for conv_id, turns, loss in parsed_df.collect()
    }


def test_renders_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "2 < 3?", None),
        (1, 2, 1, "assistant", "No", 0.1),
        (1, 3, 1, "assistant", "Sí", 0.9),
    ]
    (row,) = chat.format_reply_trees(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == "<turn>user<text>2 &lt; 3?</turn>\n<turn>assistant<text>Sí</turn>\n"
    )
    assert [
        row.formatted.encode()[start:end].decode() for start, end in row.loss_spans
    ] == ["Sí"]
    assert (row.leaf_id, row.branch_rank, row.branch_score) == (3, 1, 0.9)


def test_sample_conversations_round_trip(spark, sample_dir, no_python_workers):
    turns_by_conv = defaultdict(list)
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    actual = parse_chat_output(
        chat.format_turns(read_corpus_table(spark, sample_dir, "conversations"))
    )
    assert {conv_id: turns for conv_id, (turns, _) in actual.items()} == turns_by_conv


def test_all_branches_match_leaf_to_root_traversal(spark, any_slicing):
    rng = random.Random(9)
    messages, expected = [], []
    for conv_id, size in enumerate([1, 2, 9, 30, 120]):
        parents = [None] + [
            rng.choice([i - 1] * 6 + [0, rng.randrange(i)]) for i in range(1, size)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[i] for i in p) / len(p), -len(p), p[-1]))
        for rank, path in enumerate(paths, start=1):
            expected.append(
                (conv_id, rank, "".join(f"<turn>user<text>{i}</turn>\n" for i in path))
            )
    messages_df = with_conflicting_columns(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    )
    result_df = chat.format_reply_trees(messages_df, branches=None)
    assert_same_rows(result_df.select("conv_id", "branch_rank", "formatted"), expected)


def test_adversarial_turns_round_trip(spark, any_slicing):
    rng = random.Random(10)
    turns_by_conv = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "<text>"]),
                "".join(rng.choices(ADVERSARIAL_TEXTS, k=3)),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in ((1, 1), (2, 16), (None, 17))
    }
    turns_by_conv[3] = [("assistant", "long " * 200_000)]
    rows = [
        (c, 10 * i, *turn)
        for c, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    rows += [
        (4, None, "user", "last"),
        (4, 1, None, None),
        *[(4, 0, "assistant", "twice")] * 2,
    ]
    turns_by_conv[4] = [
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("", ""),
        ("user", "last"),
    ]

    turns_df = with_conflicting_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert parse_chat_output(chat.format_turns(turns_df)) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in turns_by_conv.items()
    }


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    orphan = [(1, 5, 99, "user", "a", None), (1, None, 5, "user", "b", None)]
    cycle = [
        (2, 1, 2, "user", "", 1.0),
        (2, 2, 1, "user", "", 1.0),
        (2, 3, 1, "user", "", 1.0),
    ]
    duplicate_id = [
        (3, 1, None, "user", "worse", 0.0),
        (3, 1, None, "user", "better", 1.0),
    ]
    result_df = chat.format_reply_trees(
        spark.createDataFrame(orphan + cycle + duplicate_id, MESSAGES_SCHEMA)
    )
    assert parse_chat_output(result_df) == {
        1: ([("user", "a"), ("user", "b")], []),
        3: ([("user", "better")], []),
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        to_sorted_tuples(chat.format_turns(spark.createDataFrame([], TURNS_SCHEMA)))
        == []
    )


def test_texts_are_shuffled_once(spark, capsys):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")], TURNS_SCHEMA
    )
    chat.format_turns(turns_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert [bool(re.search("said|buf", columns)) for columns in exchange_inputs].count(
        True
    ) == 1
