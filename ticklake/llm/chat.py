r"""Format the selected paths of reply trees as training conversations with a loss mask.

Each turn is rendered as ``<|start|>role<|text|>text<|end|>``. Anything in a role or text that
resembles a control token is escaped with a backslash after its first character: ``</s>`` becomes
``<\/s>``, which in turn becomes ``<\\/s>``. Other text is unchanged, so formatting is reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lag,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from ticklake.llm.reply_trees import find_best_paths
from ticklake.llm.text import let, null_to_empty
from ticklake.operators.rows import union_all
from ticklake.session import checkpoint

START = "<|start|>"
TEXT = "<|text|>"
END = "<|end|>"

# Matches after the opening bracket of this template's control tokens and common reserved tokens.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\||/?s>|/?INST\]|/?SYS>>)"

_MAX_TURN = 2**63 - 1


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]\\*+){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}", "$1$2")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return one conversation for each of the top ``branches`` paths in each tree.

    ``messages`` needs ``role`` and ``text`` plus the columns required by ``find_best_paths``, which
    documents how invalid links, scores and ties are handled. The output has ``conv_id``,
    ``branch``, ``path_score``, ``formatted`` and ``loss_spans``. The spans hold the zero-based
    UTF-8 byte offsets (``start`` and ``end``) of each text from ``trained_role``.

    A null role or text is treated as empty. Rows with a duplicate message id each become a turn,
    ordered by role and text. Text is never truncated, so each path must fit in a single row,
    although the whole tree does not have to.
    """
    paths = checkpoint(find_best_paths(messages, branches))
    join_key = struct("conv_id", "message_id").alias("key")
    path_messages = messages.select(join_key, "role", "text").join(
        paths.select(join_key), "key", "left_semi"
    )
    return _format_conversations(
        paths, path_messages.select("key.*", "role", "text"), trained_role
    )


def format_transcripts(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format linear transcripts in the same way as ``format_reply_trees``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is treated as a reply to
    the previous one, regardless of gaps in the numbering. Null turn numbers sort last.
    """
    position = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    messages = turns.select("conv_id", position.alias("message_id"), "role", "text")
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    message_keys = messages.select("conv_id", "message_id").distinct()
    reply_chains = message_keys.withColumns(
        {"parent_id": previous_id, "score": lit(0.0)}
    )
    return _format_conversations(find_best_paths(reply_chains), messages, trained_role)


def _join_messages_to_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each message to its paths, using one shuffle that also co-locates each path's rows."""
    message_texts = messages.select(
        "conv_id",
        "message_id",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    path_positions = paths.select(
        "conv_id", "message_id", struct("branch", "path_score", "depth").alias("place")
    )
    message_positions = collect_list("place").over(
        Window.partitionBy("conv_id", "message_id")
    )
    return (
        union_all([message_texts, path_positions])
        .repartition("conv_id")
        .withColumn("places", message_positions)
        .filter(isnull("place"))
        .select("conv_id", "role", "text", inline("places"))
    )


def _format_conversations(
    paths: DataFrame, messages: DataFrame, trained_role: str
) -> DataFrame:
    """Format each path and compute its loss spans.

    ``messages`` must already be filtered to ``paths`` to bound the data shuffled per conversation.
    """
    path_keys = ["conv_id", "branch", "path_score"]
    cumulative_window = (
        Window.partitionBy(*path_keys)
        .orderBy("depth", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body = escape(col("text"))
    turn = concat(lit(START), escape(col("role")), lit(TEXT), body, lit(END))
    span = struct((col("end") - octet_length(body)).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("end", turn.alias("turn"))))
    loss_spans = sort_array(collect_list(when(col("role") == trained_role, span)))
    return (
        _join_messages_to_paths(paths, messages)
        .withColumn("end", F.sum(octet_length(turn)).over(cumulative_window) - len(END))
        .groupBy(*path_keys)
        .agg(
            array_join(sorted_turns["turn"], "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT, 1), lit(len(START) + 1))
        text = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(encoded, span["start"] + 1, span["end"] - span["start"])
        return unescape(span_bytes.cast("string"))

    encoded = formatted.cast("binary")
    return let(
        encoded,
        lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
    )
