"""Tests for threading messages by quoted text. All messages are synthetic."""

import random
import textwrap

from sheettrail.llm import queries, quotes
from tests.llm.support import by_id, prose, read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, make_df, sample_folder

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    "Where shall we meet? I can do Monday\nor any later day.",
    "Is anyone bringing food?",
    "On Friday, Kim wrote:\r\n\r\n> WHERE shall we\r\n> meet?\r\n\r\nAt the harbour.\r\nIt is quiet there.",
    "I have a tent to spare\nand two chairs",
    "> Kim wrote:\n> > Where shall we meet?\n> At the harbour.\nToo far.\n> It is quiet there.\nTrue, and 2 > 1.",
    ">> I can do Monday or any later day.\n> I have a tent to spare\nThanks!",
    "> Is anyone bringing food?\nAs the cook wrote:\nyes.",
    "> Nobody ever said this.\nWho did?",
]


def test_threads_nested_rewrapped_and_partial_quotes(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, None)
        for turn, text in enumerate(THREAD)
    ]
    threaded_df = quotes.thread_messages(
        with_conflicting_columns(
            make_df(spark, MESSAGE_SCHEMA, rows), "message", "lines", "depth"
        )
    )
    expected = [
        (0, None, None, 0, THREAD[0]),
        (1, 0, "order", 1, THREAD[1]),
        (6, 1, "quote", 2, "As the cook wrote:\nyes."),
        (7, 6, "order", 3, "Who did?"),
        (2, 0, "quote", 1, "At the harbour.\nIt is quiet there."),
        (4, 2, "quote", 2, "Too far.\nTrue, and 2 > 1."),
        (3, 0, "nested quote", 1, THREAD[3]),
        (5, 3, "quote", 2, "Thanks!"),
    ]
    actual = to_multiset(
        threaded_df,
        "conv_id",
        "position",
        "turn",
        "parent_turn",
        "evidence",
        "depth",
        "text",
    )
    assert actual == to_multiset(
        (conv_id, position, *row)
        for conv_id in (1, None)
        for position, row in enumerate(expected)
    )


def test_large_thread_matches_depth_first_traversal(spark):
    rng = random.Random(0)
    texts = [f"{prose(25, turn)}." for turn in range(600)]
    parents = [
        None,
        *(rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 400)),
    ]
    parents += range(399, 599)

    def walk(turn, depth):
        yield turn, parents[turn], depth, texts[turn]
        for child in (child for child, parent in enumerate(parents) if parent == turn):
            yield from walk(child, depth + 1)

    def format_quote(parent):
        return (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(texts[parent], 40), "> ") + "\n"
        )

    rows = [
        (7, turn, "user", format_quote(parent) + texts[turn])
        for turn, parent in enumerate(parents)
    ]
    parts = by_id(
        quotes.render_chats(
            quotes.thread_messages(make_df(spark, MESSAGE_SCHEMA, rows).repartition(5))
        ),
        "part",
    )
    messages = [message for part in sorted(parts) for message in parts[part].messages]
    assert [
        (message.turn, message.parent_turn, message.depth, message.text)
        for message in messages
    ] == list(walk(0, 0))
    assert max(part.n_messages for part in parts.values()) == 64


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "\n".join(prose(10, seed) for seed in range(5000))
    rows = [
        (1, 0, "user", "Hi."),
        (1, 0, "user", "Hi."),
        (1, 0, "system", ""),
        (1, None, None, None),
    ]
    rows += [
        (2, 0, "user", long_text),
        (2, 1, "user", ">"),
        (2, 2, "user", textwrap.indent(long_text, ">") + "\nNo."),
    ]
    chats = by_id(
        quotes.render_chats(
            quotes.thread_messages(make_df(spark, MESSAGE_SCHEMA, rows))
        ),
        "conv_id",
    )
    assert (
        chats[1].chat
        == "<|system|>\n<|end|>\n<|user|>\nHi.<|end|>\n<|unknown|>\n<|end|>"
    )
    assert [(message.parent_turn, message.text) for message in chats[2].messages] == [
        (None, long_text),
        (0, ""),
        (0, "No."),
    ]


def test_preserves_order_and_text_of_sample_conversations(spark):
    messages_df = queries.chats(spark, sample_folder("sf0.001")).selectExpr(
        "conv_id", "inline(messages)"
    )
    expected = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_sample_rows("conversations")
    ]
    assert to_multiset(
        messages_df, "conv_id", "position", "role", "text"
    ) == to_multiset(expected)


def test_empty_input_returns_no_chats(spark):
    assert (
        quotes.render_chats(
            quotes.thread_messages(make_df(spark, MESSAGE_SCHEMA, []))
        ).count()
        == 0
    )
