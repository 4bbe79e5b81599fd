"""Extraction of candidate PII spans, with their offsets and surrounding context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hantally.llm.expressions import let, coalesce_empty, running

# Matches of these kinds count as PII if and only if they pass `is_well_formed`.
BASE_KINDS = ("email", "ip", "card", "phone")

_ACCOUNT_NUMBER = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_NATIONAL_PHONE_NUMBER = (
    r"(?:\+1 )?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{2,3}[.-][0-9]{4}"
)

# Regex for each kind. Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack
# overflows on runs of a million letters or digits. `mailbox` and `number` also catch what the base kinds
# miss: addresses with accented characters, and card or phone numbers adjacent to other digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "mailbox": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    "number": rf"(?=[(+0-9])(?<![0-9])(?:{_ACCOUNT_NUMBER}|{_NATIONAL_PHONE_NUMBER})(?![0-9])",
    "secret": r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+[0-9][\w-]*+|(?<==)[\w!#$%*+@^-]{6,}+",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
}
KINDS = tuple(PATTERNS)

_CONTEXT_CHARS = 32
_SPLIT_MARKER = "\x00"


def find_candidate_spans(text: Column | str = "text") -> Column:
    """Return the leftmost non-overlapping matches of each kind.

    Each match is a struct of `kind`, `value`, the context `before` and `after` it, and its `start`
    and `end` offsets, each given in both `chars` and `bytes`.
    """

    def find_all_spans(sanitized: Column) -> Column:
        def mark_matches(has_digit: Column) -> Column:
            prefilters = dict.fromkeys(KINDS, has_digit) | dict.fromkeys(
                ["email", "mailbox"], sanitized.contains("@")
            )
            prefilters |= {
                "secret": has_digit | sanitized.contains("="),
                "name": F.lit(True),
            }
            marked = (
                F.when(
                    prefilters[kind],
                    F.regexp_replace(
                        sanitized, PATTERNS[kind], f"{_SPLIT_MARKER}$0{_SPLIT_MARKER}"
                    ),
                )
                for kind in KINDS
            )
            return F.array(*marked)

        def extract_spans(marked: Column, kind_index: Column) -> Column:
            spans = let(
                F.split(marked, _SPLIT_MARKER),
                lambda parts: _locate_matches(parts, F.lit(list(KINDS))[kind_index]),
            )
            return F.when(
                F.octet_length(marked) > F.octet_length(sanitized), spans
            ).otherwise(F.array())

        return F.flatten(
            F.transform(let(sanitized.rlike("[0-9]"), mark_matches), extract_spans)
        )

    return let(
        F.replace(coalesce_empty(text), F.lit(_SPLIT_MARKER), F.lit("\x01")),
        find_all_spans,
    )


def is_well_formed(span: Column) -> Column:
    """Return whether a span of a base kind passes format validation, or null for other kinds."""
    digits = extract_digits(span)
    has_valid_octets = F.forall(
        F.split(span.value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )
    return (
        F.when(span.kind == "email", True)
        .when(span.kind == "ip", has_valid_octets)
        .when(
            span.kind == "card", F.length(digits).between(14, 19) & passes_luhn(digits)
        )
        .when(span.kind == "phone", F.length(digits).between(10, 15))
    )


def extract_digits(span: Column) -> Column:
    return F.regexp_replace(span.value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _locate_matches(parts: Column, kind: Column) -> Column:
    """Build span structs from `parts`, which alternates between unmatched text and matches."""

    def build_offset(n_chars: Column, n_bytes: Column) -> Column:
        return F.struct(n_chars.alias("chars"), n_bytes.alias("bytes"))

    def build_spans(end_offsets: Column) -> Column:
        def build_span(i: Column) -> Column:
            return F.struct(
                kind.alias("kind"),
                parts[i].alias("value"),
                F.right(parts[i - 1], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(parts[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                end_offsets[i - 1].alias("start"),
                end_offsets[i].alias("end"),
            )

        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), build_span
        )

    part_lengths = F.transform(
        parts, lambda part: build_offset(F.length(part), F.octet_length(part))
    )
    return let(
        running(
            part_lengths,
            lambda a, b: build_offset(a.chars + b.chars, a.bytes + b.bytes),
        ),
        build_spans,
    )
