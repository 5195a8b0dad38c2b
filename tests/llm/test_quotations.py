"""All chat turns here are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscan.llm.quotations import TASK_BYTES, build_conversations, split_quote_blocks
from shelfscan.llm.reply_order import compute_depth_first_order
from tests.support import assert_rows, final_plan, rows_of

parametrize_task_bytes = pytest.mark.parametrize("task_bytes", [TASK_BYTES, 0])


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def test_splits_by_quote_depth_and_strips_attribution_lines():
    text = "Ann wrote:\n\n> Bob wrote:\n> > Old.\n>>Older.\n> New.\nI wrote this:\nMine > yours."
    assert split_quote_blocks(text) == [
        (0, ""),
        (2, "Old.\nOlder."),
        (1, "New."),
        (0, "I wrote this:\nMine > yours."),
    ]


@parametrize_task_bytes
def test_threads_replies_under_quoted_messages(spark, task_bytes):
    rows = [
        (1, 0, "user", "Which oven is best for bread? I bake daily."),
        (
            1,
            1,
            "assistant",
            "> Which oven is best for bread?\nA stone one holds the heat.",
        ),
        (1, 2, "user", "Ann wrote:\n> i BAKE\n> daily\nSo do I."),
        (
            1,
            3,
            "user",
            "> > Which oven is best for bread? I bake daily.\n> A stone one holds the heat.\nIs it dear?",
        ),
        (1, 4, "assistant", "> Words that nobody said.\nRather."),
        (2, 0, "user", "> Which oven is best for bread?\nFrom another thread."),
    ]
    actual = (
        build_conversations(make_messages_df(spark, rows), task_bytes=task_bytes)
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [
        (row.turn, row.parent_turn, row.depth, row.by_quote, row.quote_levels, row.text)
        for row in actual
    ] == [
        (0, None, 0, False, 0, "Which oven is best for bread? I bake daily."),
        (1, 0, 1, True, 1, "A stone one holds the heat."),
        (3, 1, 2, True, 2, "Is it dear?"),
        (4, 3, 3, False, 1, "Rather."),
        (2, 0, 1, True, 1, "So do I."),
        (0, None, 0, False, 1, "From another thread."),
    ]
    assert actual[3].chat == "<|assistant|>\nRather.<|end|>\n"


@parametrize_task_bytes
def test_handles_nulls_duplicates_ties_long_texts_and_column_collisions(
    spark, as_if_large, task_bytes
):
    long_text = "Word after word. " * 50_000 + "The last one."
    rows = [
        (None, 0, None, None),
        (None, 0, None, ""),
        (None, None, "user", "> Only a quote."),
    ]
    rows += [
        (1, 0, "b", long_text),
        (1, 0, "a", "First."),
        (1, 1, "c", "Aside."),
        (1, 2, "a", "> the last one\nYes."),
    ] * 2
    messages_df = make_messages_df(spark, rows).withColumn("node", F.lit("mine"))
    result_df = build_conversations(messages_df, task_bytes=task_bytes).orderBy(
        "conv_id", "position"
    )
    assert result_df.select(
        "conv_id", "position", "turn", "parent_turn", "chat"
    ).collect() == [
        (None, 0, 0, None, "<|unknown|>\n<|end|>\n"),
        (None, 1, None, 0, "<|user|>\n<|end|>\n"),
        (1, 0, 0, None, "<|a|>\nFirst.<|end|>\n"),
        (1, 1, 0, 0, f"<|b|>\n{long_text}<|end|>\n"),
        (1, 2, 1, 0, "<|c|>\nAside.<|end|>\n"),
        (1, 3, 2, 0, "<|a|>\nYes.<|end|>\n"),
    ]


def test_result_is_independent_of_task_size(spark):
    rng = random.Random(0)

    def generate_message():
        return "\n".join(
            f"{'> ' * rng.randrange(3)}Remark {rng.randrange(5, 25)}."
            for _ in range(rng.randrange(6))
        )

    conv_ids = [None] * 150 + [0] * 200 + [rng.randrange(1, 30) for _ in range(250)]
    messages_df = make_messages_df(
        spark,
        [
            (conv_id, rng.choice([None, *range(60)]), "user", generate_message())
            for conv_id in conv_ids
        ],
    )
    assert_rows(
        build_conversations(messages_df, task_bytes=5000),
        rows_of(build_conversations(messages_df)),
    )


def test_small_conversations_are_shuffled_once(spark, capsys):
    messages_df = make_messages_df(
        spark, [(conv_id, 0, "user", "Hello.") for conv_id in range(4)]
    )
    assert final_plan(build_conversations(messages_df), capsys).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(make_messages_df(spark, [])).collect() == []


def test_traverses_trees_depth_first_across_tasks(spark):
    rng = random.Random(0)
    children = defaultdict(list)
    parents = []
    for node in range(600):
        root = 0 if node < 500 else node - node % 10
        parents.append(
            None
            if node == root
            else rng.choice((root, node - 1, rng.randrange(root, node)))
        )
        children[parents[-1]].append(node)

    def traverse(node, depth):
        yield node, depth
        for child in children[node]:
            yield from traverse(child, depth + 1)

    expected = [
        (node, position, depth)
        for root in children[None]
        for position, (node, depth) in enumerate(traverse(root, 0))
    ]
    tree_df = spark.createDataFrame(list(enumerate(parents)), "node long, parent long")
    assert sorted(
        compute_depth_first_order(tree_df, steps_per_task=128).collect()
    ) == sorted(expected)
