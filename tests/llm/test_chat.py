"""Tests for chat formatting and reply trees. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from ticklake.llm import chat
from ticklake.llm.queries import chat_digests, sql
from ticklake.llm.reply_trees import find_best_paths

TURNS_SCHEMA = "conv_id int64, turn int64, role string, text string"
LINKS_SCHEMA = "conv_id int64, message_id int64, parent_id int64, score double"


def generate_adversarial_texts(count):
    rng = random.Random(1)
    parts = [
        chat.START,
        chat.TEXT,
        chat.END,
        "</s>",
        "[INST]",
        "<<SYS>>",
        *"<|[\\/s>é😀\n",
        "INST]",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(count)]


def test_best_paths_match_leaf_to_root_traversal(spark):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            node,
            rng.randrange(max(node - 4, 0), node) if node else None,
            rng.randrange(3),
        )
        for conv_id, size in enumerate([1, 2, 9, 30, 120])
        for node in range(size)
    ]
    links = {row[:2]: row[2:] for row in rows}
    expected = []
    for conv_id in range(5):
        paths = [
            [node]
            for cid, node in links
            if cid == conv_id and not any(r[0::2] == (cid, node) for r in rows)
        ]
        for path in paths:
            while (parent := links[conv_id, path[0]][0]) is not None:
                path.insert(0, parent)
        ranked = sorted(
            (
                -sum(links[conv_id, node][1] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for branch, (*_, path) in enumerate(ranked[:3], 1):
            expected += [
                (conv_id, branch, depth, node) for depth, node in enumerate(path)
            ]
    result_df = find_best_paths(table(spark, LINKS_SCHEMA, rows), branches=3)
    assert values(result_df, "conv_id", "branch", "depth", "message_id") == expected


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    orphan_rows = [
        (None, 1, 99, None),
        (None, 2, 1, 4),
        (None, 2, 1, 4),
        (None, None, 2, 1),
    ]
    cycle_rows = [(2, 1, 2, 1), (2, 2, 3, 1), (2, 3, 1, 1), (2, 4, 3, 1), (3, 5, 5, 1)]
    result_df = find_best_paths(table(spark, LINKS_SCHEMA, orphan_rows + cycle_rows))
    assert values(result_df) == [(None, 1, 2.0, 0, 1), (None, 1, 2.0, 1, 2)]


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, 0, "user", "é?"),
        (1, 2, 1, 1, "assistant", "no"),
        (1, 3, 1, 5, "assistant", "</s>"),
    ]
    messages_df = with_conflicting_columns(
        table(spark, f"{LINKS_SCHEMA}, role string, text string", rows)
    )
    (row,) = chat.format_reply_trees(messages_df).collect()
    assert (
        row.formatted
        == r"<|start|>user<|text|>é?<|end|><|start|>assistant<|text|><\/s><|end|>"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        rb"<\/s>"
    ]


def test_escape_removes_control_tokens_and_is_reversible(spark):
    df = table(
        spark,
        "text string",
        [(text,) for text in generate_adversarial_texts(2_000) + ["a[0] < b\\n"]],
    )
    escaped_col = chat.escape(col("text"))
    for text, escaped, restored in df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(
            token in escaped
            for token in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>")
        )
    assert escaped == "a[0] < b\\n"


def test_transcripts_round_trip(spark):
    adversarial_texts = generate_adversarial_texts(90)
    rows = [
        (i % 2, 3 * i, ("user", "assistant", text)[i % 3], text)
        for i, text in enumerate(adversarial_texts)
    ]
    rows += [
        (5, i // 2, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    ]
    rows += [
        (6, None, "user", "last"),
        (6, 1, None, "first"),
        *[(None, None, None, None)] * 2,
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows)
    digests_df = chat_digests(with_conflicting_columns(turns_df))
    expected = run_sql(sql("chat_digests"), conversations=turns_df)
    assert_same_rows(digests_df, expected)
    assert "Python" not in get_physical_plan(digests_df)


def test_empty_table(spark):
    assert chat.format_transcripts(table(spark, TURNS_SCHEMA, [])).collect() == []
