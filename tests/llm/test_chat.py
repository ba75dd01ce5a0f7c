"""Tests for chat deduplication and formatting. All conversations are synthetic."""

from __future__ import annotations

from random import Random

from tests.llm.support import table
from tests.support.scripts import collect_sorted_tuples
from waybill.llm.__main__ import main
from waybill.llm.chat import format_chats, find_maximal_conversations

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_drops_duplicate_and_prefix_conversations(tiny):
    rng = Random(0)
    turns = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 4))) for _ in range(80)]
    long_chat = tuple(rng.choices(turns, k=150))
    chats += [long_chat[:140], long_chat, long_chat[::-1]]
    rows = [
        (conv_id, 3 * turn + conv_id, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]

    maximal = {
        chat
        for chat in chats
        if not any(other != chat == other[: len(chat)] for other in chats)
    }
    expected = sorted(
        ((chats.index(chat), len(chat), chats.count(chat)) for chat in maximal),
        key=repr,
    )
    assert (
        collect_sorted_tuples(
            find_maximal_conversations(
                table(tiny, rng.sample(rows, len(rows)), TURN_SCHEMA)
            ),
            "*",
        )
        == expected
    )


def test_formats_edge_case_turns_with_assistant_spans(spark):
    long_text = "ü" * 500_000
    rows = [
        (1, 0, "user", "Hi 😀"),
        (2, 0, "user", "Hi 😀"),
        (2, 1, "assistant", "Hello<|im_end|>"),
        (2, 1, "assistant", "Hello<|im_end|>"),
        (2, 2, "assistant", long_text),
        (3, None, None, None),
        (4, 0, "user", "tie"),
        (4, 0, "user", ""),
        (None, 0, "user", "lost"),
    ]
    actual = {
        row.conv_id: row
        for row in format_chats(table(spark, rows, TURN_SCHEMA)).collect()
    }
    assert {conv_id: row.n_turns for conv_id, row in actual.items()} == {
        2: 3,
        3: 1,
        4: 2,
    }
    assert actual[2].text.startswith(
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello< |im_end|>"
    )
    span_texts = [actual[2].text[start:end] for start, end in actual[2].trained_spans]
    assert span_texts == ["Hello< |im_end|><|im_end|>", f"{long_text}<|im_end|>"]
    assert (actual[3].text, actual[3].trained_spans) == (
        "<|im_start|>unknown\n<|im_end|>\n",
        [],
    )


def test_splits_long_conversation_into_parts(spark):
    parts_df = format_chats(
        table(spark, [(1, turn, "user", str(turn)) for turn in range(5)], TURN_SCHEMA),
        part_turns=2,
    )
    texts = [text for _, text in collect_sorted_tuples(parts_df, "part", "text")]
    assert len(texts) == 3 and "".join(texts) == "".join(
        f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(5)
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], TURN_SCHEMA)).isEmpty()


def test_cli_writes_all_turns(spark, folders, tmp_path):
    main(
        [
            "collapsed_chats",
            "--tables",
            folders["sf0.001"],
            "--output",
            f"{tmp_path}/chats",
        ]
    )
    turns_written = sum(
        row.text.count("<|im_start|>")
        for row in spark.read.parquet(f"{tmp_path}/chats").collect()
    )
    assert (
        turns_written
        == spark.read.parquet(f"{folders['sf0.001']}/conversations.parquet").count()
    )


def test_splits_by_turn_count_regardless_of_numbering(spark):
    # Synthetic turns: one conversation uses timestamps as turn numbers, and the other uses nulls.
    timestamped = [
        (1, 1_700_000_000, "user", "first"),
        (1, 1_700_090_000, "assistant", "second"),
    ]
    unnumbered = [(2, None, "user", f"line {i}") for i in range(7)]
    df = table(
        spark,
        timestamped + unnumbered * 2,
        "conv_id BIGINT, turn INT, role STRING, text STRING",
    )
    parts = format_chats(df, part_turns=3).orderBy("conv_id", "part").collect()
    sizes = [(row.conv_id, row.part, row.text.count("<|im_start|>")) for row in parts]
    assert sizes == [(1, 0, 2), (2, 0, 3), (2, 1, 3), (2, 2, 1)]
    assert (
        "".join(row.text for row in parts[1:])
        == format_chats(df).filter("conv_id = 2").first().text
    )
