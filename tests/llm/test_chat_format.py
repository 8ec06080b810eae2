"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest

from cardflow.llm.chat_format import ChatTemplate, digest_chats, format_chats, unescape
from tests.support import collect_sorted_rows

FRAGMENTS = (
    "<s>",
    "</s>",
    "[TEXT]",
    "[INST]",
    "[/INST]",
    "\\",
    "<",
    "s>",
    "[",
    "\n",
    "é",
    "\U0001f6d2",
    "\0",
    "ok",
)


def make_turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    ).coalesce(2)
    return df.selectExpr("*", "1 AS formatted", "2 AS part")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark):
    [chat] = format_chats(make_turns(spark, [(1, 0, "assistant", "é</s>\\")])).collect()
    assert chat.formatted == r"<s>assistant[TEXT]é<\/s>\\</s>"
    assert list(map(tuple, chat.loss_spans)) == [(18, 8)]


def test_arbitrary_turns_round_trip_including_split_conversations(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)

    def random_content():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    turn_counts = {None: 3, -1: 400, **dict.fromkeys(range(60), 4)}
    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", random_content()]), random_content())
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in turn_counts.items()
    }
    chats[99] = [("assistant", "<s>x" * 100_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    parts_df = format_chats(
        make_turns(spark, rng.sample(rows, len(rows))), part_bytes=200
    )

    result_rows = sorted(parts_df.collect(), key=lambda row: row.part)
    expected = {}
    for conv_id, chat in chats.items():
        chat_parts = [row for row in result_rows if row.conv_id == conv_id]
        formatted, responses = "".join(row.formatted for row in chat_parts), [
            text for role, text in chat if role == "assistant"
        ]
        assert ChatTemplate().parse(formatted) == chat
        assert [formatted.count(control) for control in ChatTemplate().controls] == [
            len(chat)
        ] * 3 + [0, 0]
        assert [
            unescape(row.formatted[start : start + size])
            for row in chat_parts
            for start, size in row.loss_spans
        ] == responses
        assert len(chat_parts) == 1 or not any(row.whole for row in chat_parts)
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(responses)
        expected[conv_id] = (
            len(chat),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(formatted),
        )
    assert len({row.part >> 33 for row in result_rows if row.conv_id == -1}) > 1
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(digest_chats(parts_df))
    } == expected


def test_null_strings_become_empty_null_turns_sort_last_and_ties_are_kept(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    formatted = "".join(
        text
        for _, text in collect_sorted_rows(
            format_chats(make_turns(spark, rows)), "part", "formatted"
        )
    )
    assert ChatTemplate().parse(formatted) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]


@pytest.mark.parametrize("marker", ["x", "<s>x", "s>!", "\\e", "[[["])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end=marker)


def test_empty_input(spark):
    assert digest_chats(format_chats(make_turns(spark, []))).collect() == []
