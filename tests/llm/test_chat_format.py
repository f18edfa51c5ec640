"""All conversations, addresses and attack strings in this module are synthetic test data."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import get_data_dir, create_df
from zonalog.llm import queries
from zonalog.llm.chat_format import (
    ChatTemplate,
    format_chats,
    load_vocabulary,
    parse_turns,
    extract_training_text,
    with_token_counts,
)
from zonalog.llm.content_parts import PART_TYPE, TokenExpansion, parts_from_json

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
BRACKET_TEMPLATE = ChatTemplate(
    "[[go]", "[say]", "[end]", "[img]", "[snd]", "[doc]", reserved=("aaa",)
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        training_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(training_text),
            sha256(training_text),
        )
    return digests


def collect_digests(df):
    rows = df.collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: tuple(row[1:5]) for row in rows}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is 😀 "},
        {
            "type": "image",
            "uri": "heron.png",
            "width": 56,
            "height": 29,
            "text": "a bird",
        },
        {"type": "text", "text": " in <audio>"},
        {"type": "audio", "uri": "call.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "key.pdf", "pages": 2},
        {"text": "."},
    ]
    turns_df = create_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TYPED_TURN_SCHEMA,
    )
    vocabulary = load_vocabulary()
    (chat,) = with_token_counts(
        format_chats(turns_df, col("parts")), vocabulary
    ).collect()

    assert chat.text == (
        r"<turn>user</role>Is 😀 <image> in <\&audio><audio></turn><turn>assistant</role>See<document>.</turn>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["See", "."]
    assert [
        (chat.text[attachment.start : attachment.end], *attachment[2:])
        for attachment in chat.attachments
    ] == [
        ("<image>", 0, 1, "image", "heron.png", "a bird", 4),
        ("<audio>", 0, 3, "audio", "call.wav", None, 38),
        ("<document>", 1, 1, "document", "key.pdf", None, 512),
    ]
    expanded = []
    starts = []
    sizes = iter([4, 38, 512])
    for token in vocabulary.encode(chat.text, allowed_special="all"):
        is_placeholder = vocabulary.decode([token]) in ChatTemplate().placeholders
        starts += [len(expanded)] * is_placeholder
        expanded += [token] * (next(sizes) if is_placeholder else 1)
    assert (chat.n_tokens, chat.token_starts, chat.n_turns, chat.is_whole) == (
        len(expanded),
        starts,
        2,
        True,
    )


def test_token_expansion_handles_edge_case_sizes_and_types(spark):
    cases = [
        ({"type": "image", "width": 1792, "height": 896}, 32 * 16),
        ({"type": "image", "width": 2**31 - 1, "height": 1}, 32),
        ({"type": "image", "width": -3}, 32 * 32),
        ({"type": "audio", "seconds": float("nan")}, 750),
        ({"type": "audio", "seconds": float("inf")}, 750),
        ({"type": "audio", "seconds": 0.001}, 1),
        ({"type": "document"}, 256),
        ({"type": "video", "uri": "clip.mp4"}, 256),
        ({"type": "text", "uri": "ignored"}, 0),
        ({"text": "no type"}, 0),
        (None, 0),
    ]
    parts_df = create_df(spark, cases, f"part {PART_TYPE}, tokens long")
    assert [
        row[0] for row in parts_df.select(TokenExpansion().visit(col("part"))).collect()
    ] == [n for _, n in cases]


def test_parses_json_part_arrays_and_treats_other_content_as_text(spark):
    parts_json = json.dumps(
        [{"type": "text", "text": "Look:"}, {"type": "image", "uri": "a.png"}]
    )
    other_texts = [
        "plain",
        "[1, 2]",
        "[]",
        '{"type": "image"}',
        '[{"size": 3}]',
        '[{"type": "image"}] and more',
        None,
    ]
    turns_df = create_df(
        spark,
        [(i, 0, "user", text) for i, text in enumerate([parts_json, *other_texts])],
        TURN_SCHEMA,
    )
    chats = (
        format_chats(turns_df, parts_from_json(col("text")))
        .orderBy("conv_id")
        .collect()
    )
    bodies = [
        chat.text.removeprefix("<turn>user</role>").removesuffix("</turn>")
        for chat in chats
    ]
    assert bodies == ["Look:<image>", *(text or "" for text in other_texts)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_escaping_prevents_control_string_injection_and_round_trips(spark, template):
    rng = random.Random(3)
    fragments = ["\\", "&", "\\&", "$1", "\n", "é😀", "a", *template.controls]
    fragments += [
        piece
        for control in template.controls
        for i in (1, 2)
        for piece in (control[:i], control[i:])
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    def make_part():
        return {
            "type": rng.choice(["text"] * 6 + ["image", "audio", "document"]),
            "text": make_adversarial_text(),
        }

    def make_message():
        return rng.choice(["assistant", make_adversarial_text()]), [
            make_part() for _ in range(rng.randint(0, 6))
        ]

    chats = {conv_id: [make_message() for _ in range(3)] for conv_id in range(400)}
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    formatted = (
        format_chats(
            create_df(spark, rows, TYPED_TURN_SCHEMA), col("parts"), template=template
        )
        .withColumns(
            {
                "turns": parse_turns(col("text"), template),
                "trained": extract_training_text(col("text"), col("loss_spans")),
            }
        )
        .collect()
    )

    assert len(formatted) == len(chats)
    for chat in formatted:
        turns = chats[chat.conv_id]
        messages = [
            (role, "".join(p["text"] if p["type"] == "text" else "\0" for p in parts))
            for role, parts in turns
        ]
        assert chat.turns == [(role, text.split("\0")) for role, text in messages]
        assert chat.trained == "".join(
            text for role, text in messages if role == "assistant"
        ).replace("\0", "")
        attachment_types = [
            p["type"] for _, parts in turns for p in parts if p["type"] != "text"
        ]
        assert [chat.text[a.start : a.end] for a in chat.attachments] == [
            getattr(template, t) for t in attachment_types
        ]
        assert sum(map(chat.text.count, template.controls)) == 3 * len(turns) + len(
            attachment_types
        )


@pytest.mark.parametrize(
    "changes",
    [{"image": "<"}, {"image": "<turn>"}, {"image": "<a&b>"}, {"reserved": (">x",)}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", ""),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (None, 5, "assistant", "no id"),
        (2, -(2**63), "user", "first"),
        (2, 2**63 - 1, "assistant", "word " * 300_000 + " " * 1_500_000 + "end"),
    ]
    turns_df = create_df(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["parts", "segment", "offset", "bytes"], lit("x"))
    )
    assert collect_digests(queries.chat_digests(turns_df)) == expected_digests(rows)
    assert queries.chat_digests(create_df(spark, [], TURN_SCHEMA)).collect() == []


def test_splits_large_conversation_into_bounded_segments_without_data_loss(spark):
    distinct_turns = [
        (7, turn * 3, ("user", "assistant")[turn % 2], f"turn <turn> {turn}")
        for turn in range(3000)
    ]
    tied_turns = [(8, None, "assistant", f"tied {i}") for i in range(1000)]
    rows = [*distinct_turns, *tied_turns, (9, 0, "assistant", "short")]
    turns_df = create_df(spark, rows, TURN_SCHEMA)
    segments = (
        format_chats(turns_df, segment_bytes=5000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(len(row.text) for row in segments) < 5000
    assert {(row.conv_id, row.is_whole) for row in segments} == {
        (7, False),
        (8, False),
        (9, True),
    }
    reassembled = "".join(
        row.text
        for row in sorted(segments, key=lambda row: row.segment)
        if row.conv_id == 7
    )
    assert reassembled == format_chats(turns_df).filter("conv_id = 7").first().text
    assert collect_digests(
        queries.chat_digests(turns_df, segment_bytes=5000)
    ) == expected_digests(rows)


def test_stored_conversations_round_trip_with_custom_template(spark):
    turns_df = spark.read.parquet(f"{get_data_dir()}/conversations.parquet")
    expected = expected_digests(
        turns_df.select("conv_id", "turn", "role", "text").collect()
    )
    assert (
        collect_digests(queries.chat_digests(turns_df, template=BRACKET_TEMPLATE))
        == expected
    )


def test_parses_attachments_in_chat_export_formats(spark):
    # Synthetic test message.
    content = [
        {"type": "input_text", "text": "See "},
        {"type": "image_url", "image_url": {"url": "a.png", "detail": "low"}},
        {"type": "input_image", "image_url": "b.png", "width": 28, "height": 56},
        {"type": "image", "source": {"type": "url", "url": "c.png"}},
        {"type": "input_audio", "input_audio": {"data": "AAAA"}, "seconds": 2},
        {"type": "file", "file": {"file_id": "f-1"}},
    ]
    turns_df = spark.createDataFrame(
        [(1, 0, "user", json.dumps(content))], ["conv_id", "turn", "role", "content"]
    )
    chat = format_chats(turns_df, parts_from_json(col("content"))).first()
    assert (
        chat.text
        == "<turn>user</role>See <image><image><image><audio><document></turn>"
    )
    assert [(part.uri, part.tokens) for part in chat.attachments] == [
        ("a.png", 1024),
        ("b.png", 2),
        ("c.png", 1024),
        ('{"data":"AAAA"}', 50),
        ("f-1", 256),
    ]
