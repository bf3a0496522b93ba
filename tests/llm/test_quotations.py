"""Tests for quotation linking and reply ordering. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import generate_text, read_table_rows, add_conflicting_columns
from tests.support import rows
from waypost.llm.quotations import format_chats, link_quotations, thread_messages
from waypost.llm.reply_order import depth_first_positions
from waypost.llm.reports import chat_transcripts
from waypost.sources.tables import create_literal_table

THREAD = [
    "Shall we paint the boat on Sunday? I have two brushes.",
    "> Shall we paint\r\n> the BOAT on sunday\r\n\r\nYes, if it stays dry.",
    "On Monday, Sam wrote:\n> I have two brushes.\nBring a third.",
    "> > Shall we paint the boat on Sunday?\n> Yes, if it stays dry.\nIt will.\n```\n>>> 1\n```",
    "Fine.",
    "> From some book.\n>> Bring a third.\nDone.",
    "> Said only later.\nWho says so?",
    "Said only later.",
]
LONG_TEXT = generate_text(1, 30_000)
EDGE_CASE_MESSAGES = [
    (None, 0, "user", "No conversation."),
    (2, None, None, None),
    (2, 5, "user", "Bring a third."),
    (2, 5, "user", "Bring a third."),
    (2, 7, "assistant", LONG_TEXT),
    (3, 0, "user", "One."),
    (3, 0, "user", "Other."),
]


@pytest.fixture(scope="module")
def messages(spark):
    data = [
        (1, turn, "user", text) for turn, text in enumerate(THREAD)
    ] + EDGE_CASE_MESSAGES
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(create_literal_table(spark, data, schema))


@pytest.fixture(scope="module", params=[256, 2])
def threaded(messages, request):
    return thread_messages(messages, row_messages=request.param)


def test_each_quote_level_links_to_its_source_message(messages):
    links = rows(link_quotations(messages), "conv_id", "turn", "level", "source_turn")
    assert links == [
        (1, 1, 1, 0),
        (1, 2, 1, 0),
        (1, 3, 1, 1),
        (1, 3, 2, 0),
        (1, 5, 2, 2),
    ]


def test_linking_splits_on_full_width_punctuation_and_ignores_deeply_indented_lines(
    spark,
):
    texts = [
        "船を塗ろう。刷毛は二本ある！いつ？",
        "Soon.",
        "   > 刷毛は二本ある\nGood.",
        "    > Soon.",
    ]
    data = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    thread_df = create_literal_table(
        spark, data, "conv_id long, turn long, role string, text string"
    )
    assert rows(link_quotations(thread_df)) == [(1, 2, 1, 0, 7)]


def test_threading_orders_replies_under_their_source_and_strips_quotations(threaded):
    columns = ["position", "depth", "turn", "reply_to_turn", "is_linked", "text"]
    assert rows(threaded.filter("conv_id = 1"), *columns) == [
        (0, 0, 0, None, False, THREAD[0]),
        (1, 1, 1, 0, True, "Yes, if it stays dry."),
        (2, 2, 3, 1, True, "It will.\n```\n>>> 1\n```"),
        (3, 3, 4, 3, False, "Fine."),
        (4, 1, 2, 0, True, "Bring a third."),
        (5, 2, 5, 2, True, "Done."),
        (6, 3, 6, 5, False, "Who says so?"),
        (7, 4, 7, 6, False, "Said only later."),
    ]


def test_edge_case_messages_are_formatted_in_parts(threaded):
    first_part, second_part, tied_turns_part = rows(
        format_chats(threaded.filter("conv_id != 1"), part_messages=2)
    )
    expected_text = f"<|im_start|>user\nBring a third.<|im_end|>\n<|im_start|>assistant\n{LONG_TEXT}<|im_end|>\n"
    assert first_part == (2, 0, 2, 0, [5, 7], [None, 5], expected_text)
    assert second_part == (2, 1, 1, 0, [None], [7], "<|im_start|>unknown\n<|im_end|>\n")
    assert tied_turns_part[:6] == (3, 0, 2, 0, [0, 0], [None, 0])


def test_positions_match_depth_first_traversal(spark, many_ranges):
    rng = random.Random(0)
    parents_by_conv = {
        1: [None],
        2: [None, *range(31)],
        3: [None, *[0] * 31],
        4: [None, *[rng.randrange(n) for n in range(1, 32)]],
    }

    def traverse(conv_id, node=0, depth=0):
        yield node, depth
        for child, parent in enumerate(parents_by_conv[conv_id]):
            if parent == node:
                yield from traverse(conv_id, child, depth + 1)

    data = [
        (c, n, parent)
        for c, parents in parents_by_conv.items()
        for n, parent in enumerate(parents)
    ]
    trees_df = create_literal_table(
        spark, data, "conv_id long, number long, parent long"
    )
    expected = [
        (c, n, pos, depth)
        for c in parents_by_conv
        for pos, (n, depth) in enumerate(traverse(c))
    ]
    assert rows(depth_first_positions(trees_df)) == sorted(expected)


def test_conversations_without_quotations_keep_their_order(spark, tiny_dir):
    expected = defaultdict(str)
    turns = read_table_rows(
        tiny_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        expected[conv_id] += f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert dict(rows(chat_transcripts(spark, tiny_dir), "conv_id", "text")) == expected


def test_empty_input_returns_no_transcripts(messages):
    assert format_chats(thread_messages(messages.limit(0))).collect() == []
