"""Format reply trees as training conversations, using only built-in Spark functions.

Self-joins enumerate every root-to-leaf path, each tree's paths are ranked by score, and the best
are rendered with a template. Each turn is ``<turn>role<text>content</turn>`` followed by a line
feed. ``&`` and ``<`` in roles and texts are XML-escaped to prevent marker injection.

Earlier stages represent message content by its digest, so texts are shuffled only for rendering.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.llm.arrays import let, prefix_sums
from tallybridge.llm.corpus import key_digest, text_or_empty
from tallybridge.plans.hot_keys import find_hot_keys
from tallybridge.plans.joins import broadcast_if_small, lookup_join
from tallybridge.plans.sequences import running_count, build_sequences
from tallybridge.plans.storage import staged

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_BRANCH = ("conv_id", "leaf_id", "branch_rank", "branch_score")


def escape(text: Column) -> Column:
    """Escape ``&`` and ``<`` so the text cannot contain a template marker."""
    return F.replace(
        F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` paths of each tree (all if None) as one conversation each.

    ``messages`` has conv_id, message_id, parent_id, role, text and score. The result has conv_id,
    leaf_id, branch_rank (1-based), branch_score, ``formatted`` and ``loss_spans``: the (start, end)
    of each ``loss_role`` text, as UTF-8 byte offsets into ``formatted``.

    A path's score is the mean of its non-null message scores. Ties go to the longer path, then to
    the smaller leaf id. Null roles and texts are treated as empty, and null is a valid id. A
    message whose parent is missing is a root. Messages are deduplicated by id, keeping the highest
    score. Reply cycles have no root and produce no path. Empty input produces empty output.
    """
    return _format_paths(_messages_to_nodes(messages), messages, branches, loss_role)


def format_turns(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) like ``format_reply_trees``.

    Every row is a message, including duplicates, and ids start at 1. Null turns sort last, and
    rows with the same turn are ordered by role, then text.
    """
    return _format_paths(_turns_to_nodes(turns), turns, None, loss_role)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_span(utf8: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return unescape(F.substring(utf8, start, length).cast("string"))

    return let(
        formatted.cast("binary"),
        lambda utf8: F.transform(loss_spans, lambda s: extract_span(utf8, s)),
    )


def _format_paths(
    nodes: DataFrame, messages: DataFrame, branches: int | None, loss_role: str
) -> DataFrame:
    """Render the top-ranked paths in ``nodes`` with the roles and texts from ``messages``."""
    nodes = staged(nodes, "messages")
    path_nodes = lookup_join(
        _build_ancestor_paths(nodes), nodes, ["node"], "inner", row_id="leaf"
    )
    path_nodes = staged(path_nodes.select("leaf", "height", "score", "digest"), "paths")
    ranked = _rank_branches(path_nodes, branches)
    selected = path_nodes.join(ranked, "leaf").select(*_BRANCH, "height", "digest")
    contents = messages.select(
        "conv_id", key_digest(_message_content()), _message_content().alias("said")
    )
    turn = F.struct(
        (-F.col("height")).alias("position"),
        F.concat(
            F.lit(TURN_START), escape(F.col("said.role")), F.lit(TEXT_START)
        ).alias("head"),
        escape(F.col("said.text")).alias("body"),
        (F.col("said.role") == loss_role).alias("in_loss"),
    )
    tree_rows = messages.select("conv_id").union(path_nodes.select("leaf.conv_id"))
    grouped_dfs = [
        df.groupBy(*_BRANCH).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        for df in _with_contents(selected, contents, tree_rows)
    ]
    return reduce(DataFrame.union, grouped_dfs).select(
        *_BRANCH,
        F.array_join(F.transform("turns", _render_turn), "").alias("formatted"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _message_content() -> Column:
    return F.struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))


def _turns_to_nodes(turns: DataFrame) -> DataFrame:
    """Convert turns to the ``_messages_to_nodes`` schema. Only tied turns are sorted by content."""
    turn_key = F.struct("conv_id", "turn").alias("place")
    keyed = turns.select(
        turn_key, key_digest(_message_content()), _message_content().alias("said")
    )
    ties = staged(keyed.groupBy("place").count().filter("count > 1"), "ties")
    tie_break = F.when(F.col("count").isNotNull(), F.col("said")).alias("tie_break")
    flagged = lookup_join(keyed, broadcast_if_small(ties), ["place"], row_id="digest")
    projected = staged(flagged.select("place.*", "digest", tie_break), "turns")
    ordered = build_sequences(
        projected, ["conv_id"], [F.col("turn").isNull(), "turn", "tie_break"]
    )
    message_id = F.col("id")
    return ordered.scan(id=running_count()).rows.select(
        F.struct("conv_id", message_id).alias("node"),
        F.lit(None).cast("double").alias("score"),
        F.when(message_id > 1, F.struct("conv_id", (message_id - 1).alias("id"))).alias(
            "parent"
        ),
        "digest",
    )


def _messages_to_nodes(messages: DataFrame) -> DataFrame:
    """Return one row per message with node, score, parent and digest, but no text."""
    id_type = messages.schema["message_id"].dataType

    def node_key(id_column: str) -> Column:
        return F.struct("conv_id", F.col(id_column).cast(id_type).alias("id"))

    parent = F.when(F.col("parent_id").isNotNull(), node_key("parent_id")).alias(
        "parent"
    )
    attrs = F.struct(
        F.col("score").cast("double").alias("score"),
        parent,
        key_digest(_message_content()),
    )
    return (
        messages.select(node_key("message_id").alias("node"), attrs.alias("facts"))
        .groupBy("node")
        .agg(F.max("facts").alias("facts"))
        .select("node", "facts.*")
    )


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with every ``node`` on its path to the root, and that node's ``height``.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor ``stride`` levels up. Each join
    doubles the length of both the paths and the jumps, so depth d takes log2(d) joins. Jumps end
    at the roots; if their count stops decreasing, the remaining ones lead into cycles.
    """

    def init_walks(df: DataFrame, target_col: str, is_jump: bool) -> DataFrame:
        endpoints = F.col("node").alias("origin"), F.col(target_col).alias("node")
        return df.select(
            *endpoints, F.lit(0).alias("height"), F.lit(is_jump).alias("is_jump")
        )

    replies = nodes.filter("parent IS NOT NULL")
    leaves = nodes.join(
        replies.select(F.col("parent").alias("node")).distinct(), "node", "anti"
    )
    walks = [
        staged(
            init_walks(leaves, "node", False).union(
                init_walks(replies, "parent", True)
            ),
            "walks",
        )
    ]
    stride, prev_n_jumps = 1, None
    while True:
        paths = reduce(DataFrame.union, walks).filter("NOT is_jump")
        jumps = walks[-1].filter("is_jump")
        n_jumps = jumps.count()
        if n_jumps in (0, prev_n_jumps):
            break
        ancestors = jumps.select(
            F.col("origin").alias("node"), F.col("node").alias("ancestor")
        )
        extended = lookup_join(
            paths.union(jumps), ancestors, ["node"], "inner", row_id="origin"
        )
        extended = extended.withColumns(
            {"node": F.col("ancestor"), "height": F.col("height") + stride}
        )
        walks.append(staged(extended.select(*paths.columns), "walks"))
        stride, prev_n_jumps = 2 * stride, n_jumps
    if n_jumps:
        paths = paths.join(jumps, "origin", "anti")
    return paths.select(F.col("origin").alias("leaf"), "node", "height")


def _rank_branches(path_nodes: DataFrame, branches: int | None) -> DataFrame:
    # Round so that floating-point summation order cannot break ties between equal scores.
    mean_score = F.round(F.avg("score"), 9).alias("branch_score")
    scored = path_nodes.groupBy("leaf").agg(mean_score, F.count("*").alias("length"))
    leaves = staged(
        scored.selectExpr("*", "leaf.conv_id", "leaf.id AS leaf_id"), "leaves"
    )
    score = F.col("branch_score")
    rank_order = [score.isNull(), -score, -F.col("length"), "leaf_id"]
    ranked = (
        build_sequences(leaves, ["conv_id"], rank_order)
        .scan(branch_rank=running_count())
        .rows
    )
    return (
        ranked if branches is None else ranked.filter(F.col("branch_rank") <= branches)
    )


def _with_contents(
    path_nodes: DataFrame, contents: DataFrame, tree_rows: DataFrame
) -> list[DataFrame]:
    """Join in the ``said`` column; return a DataFrame of regular trees, then one of any hot trees.

    A regular tree is co-partitioned with its texts, so its paths can be aggregated without another
    shuffle. A hot tree has too many ``tree_rows`` for one partition and is distributed by message.
    """
    hot_keys = find_hot_keys(tree_rows, ["conv_id"], F.lit(0))
    if not hot_keys:
        return [_join_contents_by_tree(path_nodes, contents)]

    def filter_trees(condition: str) -> list[DataFrame]:
        counted = [
            hot_keys.with_slice_count(df, "n_slices") for df in (path_nodes, contents)
        ]
        return [df.filter(condition).drop("n_slices") for df in counted]

    return [
        _join_contents_by_tree(*filter_trees("n_slices = 1")),
        _join_contents_by_message(*filter_trees("n_slices > 1")),
    ]


def _join_contents_by_tree(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    content_first = Window.partitionBy("conv_id", "digest").orderBy("height")
    content = F.first("said").over(
        content_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = path_nodes.unionByName(contents, allowMissingColumns=True).repartition(
        "conv_id"
    )
    return combined.withColumn("said", content).filter("height IS NOT NULL")


def _join_contents_by_message(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    join_key = F.struct("conv_id", "digest").alias("content_key")
    distinct_contents = contents.select(join_key, "said").dropDuplicates(
        ["content_key"]
    )
    keyed = staged(path_nodes.select("*", join_key), "paths")
    return lookup_join(
        keyed, distinct_contents, ["content_key"], "inner", row_id="leaf_id"
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(turn["head"], turn["body"], F.lit(TURN_END))


def _loss_spans(turns: Column) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        start = end - F.octet_length(turn["body"])
        return F.when(turn["in_loss"], F.struct(start.alias("start"), end.alias("end")))

    turn_ends = prefix_sums(
        F.transform(turns, lambda turn: F.octet_length(_render_turn(turn)))
    )
    return F.array_compact(F.zip_with(turns, turn_ends, build_span))
