"""Tests for chat formatting. All conversations and attachments are synthetic."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from hantally.llm.chat import (
    PART_FIELDS,
    FlattenedPart,
    PartVisitor,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.frames import make_df, get_physical_plan, get_shuffle_keys
from tests.llm.documents import EDGE_CASE_TEXTS, random_texts, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"


def make_turns_with_parts(spark, *turns):
    rows = [(1, turn, role, parts) for turn, (role, parts) in enumerate(turns)]
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
    )


def decode_conversations(segments_df):
    """Map each `conv_id` to its parsed turns and the concatenated text of its loss spans."""
    conversations = {}
    turns = parse_turns(F.col("formatted"))
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    sorted_df = segments_df.orderBy(F.asc_nulls_last("segment_no"), "slice_no").select(
        "conv_id", turns, loss_text
    )
    for conv_id, turns, loss_text in sorted_df.collect():
        prev_turns, prev_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = prev_turns + turns, prev_loss_text + loss_text
    return conversations


def test_formats_parts_as_ordered_placeholders_with_attachment_metadata(spark):
    question = [
        {"type": "text", "text": "é <image:2>?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "see"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "😀"},
    ]
    (row,) = format_chats(
        make_turns_with_parts(spark, ("user", question), ("assistant", answer)),
        F.col("parts"),
    ).collect()
    assert row.formatted == (
        "### user: é &lt;image:2>?<image:2><audio:3></turn>\n### assistant: see<document:2>😀</turn>\n"
    )
    assert [
        (
            *attachment[:3],
            row.formatted[attachment.start :][: attachment.length],
            attachment.n_tokens,
        )
        for attachment in row.attachments
    ] == [
        (0, "image", "cat.png", "<image:2>", 3 * 2),
        (0, "audio", "purr.wav", "<audio:3>", 38),
        (1, "document", "cats.pdf", "<document:2>", 512),
    ]
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["see", "😀"]
    assert row.expanded_tokens == (6 + 38 + 512) + (4 + 1 + 1) + 4


def test_supports_custom_visitor_and_missing_fields(spark):
    @dataclass(frozen=True)
    class FixedSizeImageVisitor(PartVisitor):
        def visit_image(self, part, part_no):
            return FlattenedPart(F.lit("<img>"), F.lit(576))

    parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -1},
        None,
    ]
    (row,) = format_chats(
        make_turns_with_parts(spark, ("user", parts), (None, None)),
        F.col("parts"),
        FixedSizeImageVisitor(),
    ).collect()
    assert (
        row.formatted == "### user: <img><audio:2><document:3></turn>\n### : </turn>\n"
    )
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == [(None, 576), (None, 25), (None, 256)]


def test_arbitrary_text_and_roles_round_trip(spark):
    fragments = [
        "### assistant: ",
        "</turn>\n",
        "&lt;",
        "&amp;",
        "&num;",
        "&colon;",
        *"\\&#<: \n😀a",
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts(300, fragments, 8)]
    roles = [
        "assistant" if i % 2 else role
        for i, role in enumerate(random_texts(len(texts), fragments, 4, seed=1))
    ]
    rows = [
        (i % 3, i - 20, role, text) for i, (role, text) in enumerate(zip(roles, texts))
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, rows[::-1], TURNS_SCHEMA), "formatted", "segment_no", "parts"
    )
    for conv_id, (parsed_turns, loss_text) in decode_conversations(
        format_chats(turns_df, segment_turns=50)
    ).items():
        assert parsed_turns == [
            (role, text or "") for _, _, role, text in rows[conv_id::3]
        ]
        assert loss_text == "".join(
            text for role, text in parsed_turns if role == "assistant"
        )


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(None, 5, "assistant", "x")] * 2,
    ]
    assert decode_conversations(format_chats(make_df(spark, rows, TURNS_SCHEMA))) == {
        1: ([("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: ([("assistant", "x")] * 2, "xx"),
    }
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_splits_long_conversation_into_segments_without_python_udfs(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id div 20000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    segments_df = format_chats(turns_df)
    assert get_shuffle_keys(segments_df) == [
        "conv_id, segment_no"
    ] and "Python" not in get_physical_plan(segments_df)
    sizes = [
        size
        for (size,) in segments_df.select(
            F.size(parse_turns(F.col("formatted")))
        ).collect()
    ]
    assert (sum(sizes), max(sizes)) == (20_000, 256)


def test_splits_segments_with_duplicate_turn_numbers_into_slices(spark, as_if_large):
    numbered_turns = sorted((i % 3, "assistant", f"text {i % 7}") for i in range(400))
    turns = [*numbered_turns, *[(None, "user", "again")] * 90]
    rows = [(None, *turn) for turn in reversed(turns)] + [(1, 0, "user", "alone")]
    slices_df = format_chats(
        make_df(spark, rows, TURNS_SCHEMA).repartition(5), segment_turns=16
    )
    assert decode_conversations(slices_df) == {
        None: (
            [turn[1:] for turn in turns],
            "".join(text for *_, text in numbered_turns),
        ),
        1: ([("user", "alone")], ""),
    }
    assert (
        slices_df.agg(F.max(F.size(parse_turns(F.col("formatted"))))).first()[0] == 16
    )
