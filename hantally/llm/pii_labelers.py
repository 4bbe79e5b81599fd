"""Heuristic labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, and 0 to abstain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hantally.llm.pii_spans import extract_digits, is_well_formed, passes_luhn

# Common given names and surnames in English, French, German and Spanish.
_PERSONAL_NAMES = """
    alice ana andreas anna anne antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily
    emma hans isabel james jane javier jean jennifer john josé juan julia klaus laura linda luis manuel maria marie
    maría mary michael michel nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
    bernard brown davis dubois dupont fernández fischer garcia garcía gonzález johnson jones lópez martin martínez
    meyer miller moreau müller rodríguez schmidt schneider smith taylor wagner weber williams wilson
""".split()
# Stop words in the same languages, plus words that indicate a location, organization or document.
_NON_NAME_WORDS = """
    and are as at be by for from in is it of on that the this to was with
    au avec dans des du en et les par pour que qui sur un une
    auf das den der die ein ist mit nicht sich und zu
    con el las los para por
    avenue bank city company county foundation general institute license new public river road street university
""".split()
# Prefixes and suffixes of well-known issuers: email TLDs, card networks, country calling codes and API key formats.
_ISSUER_PATTERNS = {
    "email": r"\.(?:com|org|net|edu|gov|io|[a-z]{2})$",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)[0-9 -]{12}",
    "phone": r"^\+(?:1|33|34|44|49|52|81|86|91)",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-)",
}
# Context keywords that typically precede each kind of PII.
_CONTEXT_CUES = {
    "email": "e-?mail|contact|write to|from",
    "mailbox": "e-?mail|contact|kontakt|courriel|correo",
    "ip": "ip|host|address|client|server",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon",
    "number": "phone|tel|call|mobile|fax|ssn|social security",
    "secret": "password|passwd|pwd|passwort|secret|token|key|bearer|iban",
    "name": "mr|mrs|ms|dr|prof|name|dear|signed|herr|frau|mme|monsieur|madame|sr|sra",
}
# Context keywords that typically precede non-PII values with a similar format.
_NEGATIVE_CUES = "version|release|build|commit|revision|sha[0-9]*|md5|checksum|hash|uuid|isbn|order|invoice|sku|part"


def _vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    return F.when(F.lit(yes), 1).when(F.lit(no), -1).otherwise(0)


def _matches_for_kind(
    span: Column, text: Column, patterns: Mapping[str, str]
) -> Column:
    return F.coalesce(
        *(
            F.when(span.kind == kind, text.rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _has_word(span: Column, words: list[str]) -> Column:
    return F.exists(
        F.split(F.lower(span.value), "[ .@_]"), lambda word: word.isin(words)
    )


def _preceding_cue_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?: (?:is|at|no|number))?\W{{1,4}}$"


def checked_format(span: Column) -> Column:
    """Vote on format validity. Card-length numbers (13 or more digits) must pass the Luhn check."""
    is_valid_number = F.when(
        span.kind == "number",
        (F.length(extract_digits(span)) < 13) | passes_luhn(extract_digits(span)),
    )
    is_valid = F.coalesce(
        is_well_formed(span), is_valid_number, F.when(span.kind == "mailbox", True)
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def random_look(span: Column) -> Column:
    """Vote on secrets by counting letter/digit transitions, which keys and passwords have but words and numbers lack."""
    n_transitions = F.when(
        span.kind == "secret",
        F.regexp_count(span.value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")),
    )
    return _vote(n_transitions >= 3, n_transitions == 0)


def repetition(span: Column) -> Column:
    """Vote against placeholder values: a repeated word or a single repeated digit."""
    return _vote(no=span.value.rlike(r"^(\S++) \1\b|^\W?([0-9])(?:\2|\W){5,40}$"))


def known_name(span: Column) -> Column:
    return _vote(
        span.kind.isin("name", "email") & _has_word(span, _PERSONAL_NAMES),
        span.kind == "name",
    )


def known_issuer(span: Column) -> Column:
    return _vote(_matches_for_kind(span, span.value, _ISSUER_PATTERNS))


def impersonal_word(span: Column) -> Column:
    return _vote(no=(span.kind == "name") & _has_word(span, _NON_NAME_WORDS))


def announced(span: Column) -> Column:
    cue_patterns = {
        kind: _preceding_cue_pattern(keywords)
        for kind, keywords in _CONTEXT_CUES.items()
    }
    return _vote(_matches_for_kind(span, span.before, cue_patterns))


def announced_as_other(span: Column) -> Column:
    return _vote(no=span.before.rlike(_preceding_cue_pattern(_NEGATIVE_CUES)))


def inside_path(span: Column) -> Column:
    return _vote(
        no=span.before.endswith("/") | span.after.rlike(r"^(?:/|\.[a-z]{2,4}\b)")
    )


REGEX_LABELERS = (checked_format, random_look, repetition)
GAZETTEER_LABELERS = (known_name, known_issuer, impersonal_word)
CONTEXT_LABELERS = (announced, announced_as_other, inside_path)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
