"""All chat messages in this file are synthetic test data."""

import random

import pytest

from shelfcast.llm.corpus import TABLES, read
from shelfcast.llm.quotes import parse_quote_levels, strip_quotes
from shelfcast.llm.threads import build_conversations, link_replies
from tests.llm.support import get_executed_plan, random_text, with_clashing_columns
from tests.support import frame

ORIGINAL_MESSAGE = "Shall we have the picnic on Sunday? The park is free all day."
LONG_MESSAGE = random_text(random.Random(0), 40_000)

MESSAGES = [
    (1, 0, "ann", ORIGINAL_MESSAGE),
    (
        1,
        1,
        "bob",
        "Ann wrote:\n\n> shall we have the\n> PICNIC on Sunday?\nSunday is too soon for me.",
    ),
    (1, 2, "cy", "> The park is free all day.\r\nOnly until six, I checked."),
    (
        1,
        3,
        "ann",
        f"> Ann wrote:\n> > {ORIGINAL_MESSAGE}\n> Sunday is too soon for me.\nThen the week after.",
    ),
    (
        1,
        4,
        "dee",
        ">> Only until six, I checked.\n> A message that is not in the table.\nSix will do.",
    ),
    (1, 5, "bob", "> This is only written later on.\nA new topic."),
    (1, 6, "cy", "This is only written later on."),
    (2, 9, "eve", f"> {ORIGINAL_MESSAGE}\nQuoted from another conversation."),
    (None, 0, None, LONG_MESSAGE),
    (None, None, "fay", f"> {LONG_MESSAGE}"),
    (3, 0, "gus", None),
    (3, 1, "gus", "the same turn"),
    (3, 1, "gus", "twice over"),
]


@pytest.fixture(
    scope="module", params=[1024, 3, 0], ids=["all short", "short and long", "all long"]
)
def conversations(spark, request) -> dict:
    messages_df = with_clashing_columns(
        frame(spark, TABLES["conversations"], [*MESSAGES, MESSAGES[1]])
    )
    conversations_df = build_conversations(
        messages_df, max_messages=5, task_messages=request.param
    )
    return {(row.conv_id, row.part): row.messages for row in conversations_df.collect()}


def test_parses_quote_levels_and_strips_quotes_with_attributions():
    text = "Bob wrote:\n > > a\n>b\n  c > d\nas I wrote:"
    assert parse_quote_levels(text) == [
        (2, "a"),
        (1, "b"),
        (0, "  c > d"),
        (0, "as I wrote:"),
    ]
    assert strip_quotes(text) == "c > d\nas I wrote:"


def test_links_replies_to_quoted_messages_and_strips_quotes(conversations):
    assert conversations[1, 0] == [
        (0, 0, None, 0, "ann", ORIGINAL_MESSAGE),
        (1, 1, 0, 1, "bob", "Sunday is too soon for me."),
        (2, 3, 1, 2, "ann", "Then the week after."),
        (3, 2, 0, 1, "cy", "Only until six, I checked."),
        (4, 4, 2, 2, "dee", "Six will do."),
    ]


def test_parent_must_be_earlier_message_in_same_conversation(conversations):
    assert [message[:4] for message in conversations[1, 1]] == [
        (5, 5, None, 0),
        (6, 6, None, 0),
    ]
    assert conversations[2, 0] == [
        (0, 9, None, 0, "eve", "Quoted from another conversation.")
    ]


def test_handles_nulls_tied_turns_and_long_texts(conversations):
    assert conversations[None, 0] == [
        (0, 0, None, 0, None, LONG_MESSAGE),
        (1, None, 0, 1, "fay", ""),
    ]
    assert [(message.position, message.turn) for message in conversations[3, 0]] == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("task_messages", [50, 49])
def test_orders_random_tree_depth_first_across_wide_turn_range(spark, task_messages):
    rng = random.Random(1)
    turns = sorted(rng.sample(range(40_000), 50))
    texts = {turn: random_text(rng, 8) for turn in turns}
    parents = {
        turn: rng.choice([None, *turns[:index]][:6] + turns[:index][-3:])
        for index, turn in enumerate(turns)
    }
    rows = [
        (7, turn, "user", f"> {texts.get(parents[turn], '')}\n{texts[turn]}")
        for turn in turns
    ]

    def traverse(parent: int | None, depth: int) -> list[tuple]:
        replies = [turn for turn in turns if parents[turn] == parent]
        return [
            node
            for turn in replies
            for node in [(turn, parent, depth), *traverse(turn, depth + 1)]
        ]

    messages_df = frame(spark, TABLES["conversations"], rows)
    linked_rows = (
        link_replies(messages_df, task_messages=task_messages)
        .orderBy("position")
        .collect()
    )
    assert [row[1:5] for row in linked_rows] == [
        (position, *node) for position, node in enumerate(traverse(None, 0))
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        build_conversations(frame(spark, TABLES["conversations"], [])).collect() == []
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, tiny):
    messages_df = read(spark, tiny, "conversations")
    linked_df = (
        link_replies(messages_df)
        .orderBy("conv_id", "position")
        .select(messages_df.columns)
    )
    assert linked_df.collect() == messages_df.orderBy("conv_id", "turn").collect()


def test_short_conversations_shuffle_hashes_trees_and_texts_once_each(spark, tiny):
    assert (
        get_executed_plan(
            build_conversations(read(spark, tiny, "conversations"))
        ).count("Exchange ")
        == 3
    )
