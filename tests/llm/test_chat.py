"""Round-trip tests for conversation formatting. All turns are synthetic."""

from __future__ import annotations

import random

from matinee.llm.chat import format_conversations, extract_loss_text, parse_turns
from matinee.llm.queries import formatted_conversations, read_table
from tests.llm.support import add_conflicting_columns, table
from tests.support import limit_task_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df) -> dict:
    parsed_df = formatted_df.orderBy("segment").select(
        "conv_id",
        parse_turns("text", "open_role"),
        extract_loss_text("text", "loss_spans"),
    )
    chats = {}
    for conv_id, turns, loss_text in parsed_df.collect():
        previous = chats.get(conv_id, ([], ""))
        chats[conv_id] = (
            previous[0] + list(map(tuple, turns)),
            previous[1] + loss_text,
        )
    return chats


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "😀 </turn>"),
        (1, 1, "user", "a < b\\"),
        (1, 0, "user", "Hi"),
    ]
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, rows))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<turn>user<text>Hi<text>a < b\\</turn>\n<turn>assistant<text>😀 <\\/turn></turn>\n"
    )
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "😀 <\\/turn>"
    ]


def test_escapes_turn_delimiters_in_text_and_role(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "text",
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\",
        "\n",
        "é",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_formatted_chats(
        format_conversations(table(spark, TURN_SCHEMA, rows))
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 1_000_000 + "turn>"
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (None, 0, "assistant", ""),
    ]
    assert parse_formatted_chats(
        format_conversations(add_conflicting_columns(table(spark, TURN_SCHEMA, rows)))
    ) == {
        1: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
            long_text,
        ),
        None: ([("assistant", "")], ""),
    }
    assert format_conversations(table(spark, TURN_SCHEMA, [])).isEmpty()


def test_splits_long_conversation_into_segments(spark):
    turns = [("assistant" if index % 3 else "user", str(index)) for index in range(900)]
    turns_df = table(
        spark, TURN_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    with limit_task_rows(spark, 100):
        formatted_df = format_conversations(turns_df, max_turns=50)
        assert formatted_df.count() == 18
        assert parse_formatted_chats(formatted_df)[1][0] == turns
        full_text = "".join(
            row.text for row in formatted_df.orderBy("segment").collect()
        )
    assert full_text == format_conversations(turns_df, max_turns=900).first().text


def test_orders_tied_turns_by_full_text(spark):
    texts = ["x" * 200 + suffix for suffix in ("", "<turn>", "<u", "a", "b", "c")]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, [(1, 0, "user", t) for t in texts[::-1]])
    )
    assert [text for _, text in parse_formatted_chats(formatted_df)[1][0]] == texts


def test_query_formats_all_conversations(spark, delivered_dir):
    expected = {}
    for row in (
        read_table(spark, delivered_dir, "conversations").orderBy("turn").collect()
    ):
        expected.setdefault(row.conv_id, []).append((row.role, row.text or ""))
    actual = parse_formatted_chats(formatted_conversations(spark, delivered_dir))
    assert {conv_id: turns for conv_id, (turns, _) in actual.items()} == expected
