"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from platewise.llm import chat, queries
from platewise.placement import create_local_df
from tests.llm.support import digest, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts {chat.PARTS_SCHEMA}"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), digest(loss_text)


def assert_round_trip(spark, rows, *size_limit):
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TEXT_TURNS_SCHEMA).repartition(3),
        "parts",
        "segment",
        "index",
    )
    assert_same_rows(
        queries.conversation_digests(turns_df, *size_limit).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_attachments_become_numbered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "What is <|image_1|> \U0001f355?"},
        {"type": "image", "uri": "dish.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "order.wav", "seconds": 1.5},
    ]
    reply = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "menu.pdf", "pages": 2},
        {"text": "</s>"},
    ]
    turns_df = create_local_df(
        spark,
        [(1, 1, "assistant", reply), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = chat.parse_conversations(chat.format_conversations(turns_df)).collect()
    assert row.formatted == (
        "<s>user<|sep|>What is <\\|image_1|> \U0001f355?\n<|image_1|>\n<|audio_2|></s>"
        "<s>assistant<|sep|>See\n<|document_3|>\n<\\/s></s>"
    )
    assert [tuple(attachment)[:4] for attachment in row.attachments] == [
        (1, "image", "dish.png", 3),
        (2, "audio", "order.wav", 38),
        (3, "document", "menu.pdf", 512),
    ]
    assert all(
        row.formatted.startswith(f"<|{a.type}_{a.number}|>", a.start)
        for a in row.attachments
    )
    assert row.attachment_tokens == 553
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "See",
        "<\\/s>",
    ]
    assert row.loss_text == "See</s>"


def test_handles_null_malformed_and_oversized_parts(spark):
    max_int = 2**31 - 1
    parts = [
        None,
        {"type": "video", "text": "as text"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
    ]
    parts += [
        {"type": "image", "width": max_int, "height": max_int},
        {"type": "audio", "seconds": float("inf")},
    ]
    turns_df = create_local_df(
        spark,
        [(1, 0, None, None), (1, 1, "user", []), (1, 2, "user", parts)],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = chat.format_conversations(
        turns_df, chat.AttachmentTokenCounter(most=9)
    ).collect()
    assert row.formatted.startswith(
        "<s><|sep|></s><s>user<|sep|></s><s>user<|sep|>\nas text\n<|image_1|>"
    )
    assert [(a.uri, a.tokens) for a in row.attachments] == [
        (None, 1),
        (None, 1),
        (None, 9),
        (None, 9),
    ]


def test_token_counts_are_uncapped_by_default(spark):
    infinite_audio = {"type": "audio", "seconds": float("inf")}
    rows = [
        (1, 0, "user", [{"type": "document", "pages": 5000}]),
        (2, 0, "user", [infinite_audio, infinite_audio]),
    ]
    formatted_df = chat.format_conversations(
        create_local_df(spark, rows, TYPED_TURNS_SCHEMA)
    )
    expected = [([1_280_000], 1_280_000), ([2**63 - 1] * 2, None)]
    assert_same_rows(
        formatted_df.select("attachments.tokens", "attachment_tokens"), expected
    )


def test_escaping_covers_all_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.ROLE_END,
        "\\",
        "\\",
        "<",
        "[",
        "/",
        "s>",
        "INST]",
        "|",
        "$1",
        "é",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)
    ] + ["a < b \\ [c]"]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    rows = collect_rows(
        df.select(
            "text", chat.escape(col("text")), chat.unescape(chat.escape(col("text")))
        )
    )
    for text, escaped, restored in rows:
        assert restored == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )
    assert rows[-1][1] == texts[-1]
    roles = ["user", "assistant", "<|sep|></s>"]
    assert_round_trip(
        spark, [(i % 70, i, roles[i % 3], text) for i, text in enumerate(texts)]
    )


def test_round_trip_with_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, None, "assistant", "last"),
        (1, 2, None, "who"),
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "assistant", "é</s>" * 200_000)] + [
        (4, turn, "assistant", f"é{turn}") for turn in range(20_000)
    ]
    assert_round_trip(spark, rows)


def test_splits_long_conversation_into_segments(spark):
    turns_df = chat.as_text_parts(
        create_local_df(
            spark,
            [(1, turn, "assistant", str(turn)) for turn in range(5)],
            TEXT_TURNS_SCHEMA,
        )
    )
    segments_df = chat.parse_conversations(
        chat.format_conversations(turns_df, turns_per_segment=2)
    )
    assert_same_rows(
        segments_df.select("segment", "loss_text"), [(0, "01"), (1, "23"), (2, "4")]
    )


def test_segmented_conversations_round_trip_with_any_turn_numbering(spark):
    turns_by_conv_id = {
        1: range(400),
        2: [None] * 400,
        None: range(0, 4 * 10**12, 10**10),
        4: range(3),
    }
    rows = [
        (conv_id, turn, ["user", "assistant"][i % 2], f"é</s>{i % 150}")
        for conv_id, turns in turns_by_conv_id.items()
        for i, turn in enumerate(turns)
    ]
    assert_round_trip(spark, rows, 5000)
    turns_df = create_local_df(spark, rows, TEXT_TURNS_SCHEMA)
    digests_df = queries.conversation_digests(turns_df, 5000)
    assert "Python" not in get_physical_plan(
        digests_df
    ) and "Arrow" not in get_physical_plan(digests_df)
    assert_same_rows(digests_df, queries.conversation_digests(turns_df))
    short_df, long_df = chat.split_by_size(chat.as_text_parts(turns_df), 5000)
    segments_df = chat.format_conversations(
        long_df, turns_per_segment=col("turns_per_segment")
    )
    assert (
        short_df.count() == 3
        and segments_df.agg(F.max(size("turn_starts"))).first()[0] <= 25
    )


def test_empty_table(spark):
    assert (
        queries.conversation_digests(
            create_local_df(spark, [], TEXT_TURNS_SCHEMA)
        ).count()
        == 0
    )


def test_query_uses_one_shuffle_and_no_python_udfs(spark, medium_dir):
    result_df = queries.conversation_digests(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    )
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = read_parquet_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(result_df.drop("formatted_chars"), expected_digests(rows))
