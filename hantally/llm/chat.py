"""Format conversations as training text, with attachment placeholders and a loss mask.

Each turn is rendered as `### role: content</turn>` followed by a newline. Its content is a list of
typed parts. Text is escaped so that it cannot be mistaken for a marker, and each image, audio or
document part becomes a placeholder such as `<image:2>`, numbered by its position in the turn.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.llm.expressions import let, coalesce_empty, running
from hantally.operators.joins import LookupTable
from hantally.operators.ranking import with_row_number

SEGMENT_TURNS = 256
PART_TYPES = ("text", "image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_SEGMENT_KEYS = ("conv_id", "segment_no")
_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
# Escapes are applied in this order and undone in reverse. Every marker contains one of these characters.
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("#", "&num;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", "&colon;"))


class FlattenedPart(NamedTuple):
    """The rendered text of a content part and the number of tokens the model will see for it."""

    text: Column
    n_tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each type of content part. Subclass it for models with different placeholders or token costs.

    An attachment of unknown size counts as one patch, second or page. Text is not tokenized
    here, so its token count is estimated from its byte length.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column, part_no: Column) -> Column:
        """Dispatch on the part's type and return its `FlattenedPart` as a struct. Unknown types are treated as text."""

        def flatten_as(part_type: str) -> Column:
            flattened = getattr(self, f"visit_{part_type}")(part, part_no)
            n_tokens = flattened.n_tokens.cast("long").alias("n_tokens")
            return F.struct(
                F.lit(part_type).alias("type"), flattened.text.alias("text"), n_tokens
            )

        return F.coalesce(
            *(
                F.when(part.type == part_type, flatten_as(part_type))
                for part_type in PART_TYPES
            ),
            flatten_as("text"),
        )

    def visit_text(self, part: Column, part_no: Column) -> FlattenedPart:
        text = coalesce_empty(part.text)
        return FlattenedPart(
            _escape(text, _TEXT_ESCAPES),
            F.ceil(F.octet_length(text) / self.bytes_per_token),
        )

    def visit_image(self, part: Column, part_no: Column) -> FlattenedPart:
        patch_cols, patch_rows = (
            F.ceil(_positive_or_one(side) / self.patch_pixels)
            for side in (part.width, part.height)
        )
        return FlattenedPart(
            F.format_string("<image:%d>", part_no), patch_cols * patch_rows
        )

    def visit_audio(self, part: Column, part_no: Column) -> FlattenedPart:
        n_tokens = F.ceil(_positive_or_one(part.seconds) * self.tokens_per_second)
        return FlattenedPart(F.format_string("<audio:%d>", part_no), n_tokens)

    def visit_document(self, part: Column, part_no: Column) -> FlattenedPart:
        n_tokens = _positive_or_one(part.pages).cast("long") * self.tokens_per_page
        return FlattenedPart(F.format_string("<document:%d>", part_no), n_tokens)


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of one of `PART_TYPES`. Omitted `PART_FIELDS` are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format turns with a `conv_id`, a `turn` number, a `role` and an array of `parts` (by default, just `text`).

    Returns `conv_id`, `segment_no`, `slice_no`, `formatted`, `loss_spans`, `attachments` and
    `expanded_tokens`. A segment covers `segment_turns` turn numbers. If duplicate or null turn numbers give
    it more turns than that, it is split into slices; otherwise `slice_no` is 0. This lets a conversation of
    any length be formatted in parallel; concatenating its rows by segment and slice gives the full text. Spans
    are zero-based code point offsets within their row, and the loss mask covers the text parts of `loss_role`.

    Null roles, texts and part lists are treated as empty. Null turn numbers sort last, ties are broken by role
    and content, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    """
    parts = (
        F.array(content_part("text", text=F.col("text"))) if parts is None else parts
    )
    fragments = _build_turn_fragments(
        coalesce_empty("role"),
        F.coalesce(parts, F.array()),
        F.col("turn"),
        visitor,
        loss_role,
    )
    segment_no = segment_number(segment_turns).alias("segment_no")
    rendered_turns = turns.select(
        "conv_id", segment_no, F.struct("turn", fragments.alias("all")).alias("own")
    )
    slices = _collect_fragments(rendered_turns, segment_turns)
    return slices.select(
        *_SEGMENT_KEYS,
        "slice_no",
        F.inline(F.array(let(F.col("fragments"), _assemble_segment))),
    )


def segment_number(segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the segment number for each row's `turn`, or null if `turn` is null."""
    return F.floor(F.col("turn") / segment_turns)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted segment into the `role` and `text` of each turn. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), _AFTER_ROLE, 2)
        role = _unescape(role_and_text[0], _ROLE_ESCAPES)
        text = _unescape(role_and_text[1], _TEXT_ESCAPES)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by a segment's loss mask, unescaped and concatenated without separators."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span.start + 1, span.length)
    )
    return _unescape(F.array_join(span_texts, ""), _TEXT_ESCAPES)


def _collect_fragments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect each slice's `fragments` in order. Only turns in oversized segments are ranked, by a distributed sort."""
    fragments = F.flatten(F.sort_array(F.collect_list("own"))["all"]).alias("fragments")

    def collect_single_slice(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SEGMENT_KEYS).agg(
            F.lit(0).cast("long").alias("slice_no"), fragments
        )

    segment_sizes = (
        turns.groupBy(*_SEGMENT_KEYS).count().toDF("full_id", "full_no", "n_turns")
    )
    oversized = LookupTable.measure(segment_sizes.where(F.col("n_turns") > max_turns))
    if not oversized.n_bytes:
        return collect_single_slice(turns)
    same_segment = F.expr("conv_id <=> full_id AND segment_no <=> full_no")
    # Break ties by input partition id so that even duplicates of one turn spread across range partitions.
    oversized_turns = oversized.join(
        turns.withColumn("split", F.spark_partition_id()), same_segment, "left_semi"
    )
    slice_no = F.floor((F.col("rank_no") - 1) / max_turns).alias("slice_no")
    sliced = (
        with_row_number(oversized_turns, ["own", "split"], _SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, slice_no)
        .agg(fragments)
    )
    return collect_single_slice(oversized.join(turns, same_segment, "left_anti")).union(
        sliced
    )


def _build_turn_fragments(
    role: Column, parts: Column, turn: Column, visitor: PartVisitor, loss_role: str
) -> Column:
    """Build a turn's array of text fragments: the opening marker, one per content part, and the closing marker."""

    def build_fragment(
        text: Column, fragment_type: Column, n_tokens: Column, uri: Column
    ) -> Column:
        has_loss = (fragment_type == "text") & (role == loss_role)
        fields = {
            "text": text,
            "type": fragment_type,
            "n_tokens": n_tokens,
            "uri": uri,
            "turn": turn,
            "loss": has_loss,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_marker(text: Column) -> Column:
        return F.array(
            build_fragment(
                text, F.lit("marker"), F.lit(1).cast("long"), F.lit(None).cast("string")
            )
        )

    def flatten_part(part: Column, i: Column) -> Column:
        return let(
            visitor.visit(part, i + 1),
            lambda flat: build_fragment(flat.text, flat.type, flat.n_tokens, part.uri),
        )

    header = F.concat(F.lit(_OPEN), _escape(role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE))
    return F.concat(
        build_marker(header),
        F.transform(parts, flatten_part),
        build_marker(F.lit(_CLOSE)),
    )


def _assemble_segment(fragments: Column) -> Column:
    def add_span(fragment: Column, end: Column) -> Column:
        length = F.length(fragment.text)
        return fragment.withField("start", end - length).withField("length", length)

    def select_fields(structs: Column, *names: str) -> Column:
        return F.transform(
            structs,
            lambda fragment: F.struct(*(fragment[name].alias(name) for name in names)),
        )

    def build_segment(with_spans: Column) -> Column:
        attachments = F.filter(
            with_spans, lambda fragment: ~fragment.type.isin("text", "marker")
        )
        return F.struct(
            F.array_join(with_spans.text, "").alias("formatted"),
            select_fields(
                F.filter(with_spans, lambda fragment: fragment.loss), "start", "length"
            ).alias("loss_spans"),
            select_fields(
                attachments, "turn", "type", "uri", "start", "length", "n_tokens"
            ).alias("attachments"),
            F.aggregate(
                with_spans.n_tokens, F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("expanded_tokens"),
        )

    end_offsets = running(
        F.transform(fragments, lambda fragment: F.length(fragment.text)),
        lambda acc, x: acc + x,
    )
    return let(F.zip_with(fragments, end_offsets, add_span), build_segment)


def _positive_or_one(size: Column) -> Column:
    return F.when((size > 0) & (size < float("inf")), size).otherwise(1)


def _escape(text: Column, escapes: tuple) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), escapes, text
    )


def _unescape(text: Column, escapes: tuple) -> Column:
    return _escape(
        text, tuple((escaped, plain) for plain, escaped in reversed(escapes))
    )
