"""Extraction of candidate PII spans and their format and context features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.llm.documents import DOCUMENT_KEY

PII_TYPES = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class CandidatePattern:
    """A regex whose leftmost, non-overlapping matches are PII candidates.

    Valid matches of a ``base`` pattern are always treated as PII. Repeated groups are possessive or bounded, and
    matches begin only at the start of a character run, so matching takes linear time and little stack on any input.
    """

    kind: str
    pattern: str
    base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) | @ |@)"
_SPELLED_DOT = r"(?: ?[\[(](?i:dot|\.)[\])] ?| (?i:dot) )"
_HEX = "[0-9A-Fa-f]"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        base=True,
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidatePattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}{_DOMAIN_LABEL}(?:(?:{_SPELLED_DOT}|\.){_DOMAIN_LABEL})++",
    ),
    CandidatePattern(
        "ip",
        rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_SPELLED_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])",
    ),
    CandidatePattern(
        "ip", rf"(?<![\w:]){_HEX}{{1,4}}(?:::?{_HEX}{{1,4}}){{2,7}}(?!\w)"
    ),
    CandidatePattern("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidatePattern(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    CandidatePattern(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidatePattern(
        "phone", r"(?<![0-9])\+?[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,5}(?![0-9])"
    ),
)

# Keywords that typically precede each PII type, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact|correo|courriel|e-?mail|kontakt|mail|reach|write",
    "ip": "address|client|gateway|host|ip|ipv4|ipv6|login|server",
    "card": "amex|card|carte|credit|debit|karte|mastercard|paid|payment|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone|whatsapp",
}
NON_PII_KEYWORDS = "build|date|id|invoice|isbn|order|part|price|ref|release|section|serial|sku|timestamp|total|tracking|version"


def passes_luhn(digits: str) -> str:
    """Build a SQL predicate checking that a digit string has a valid card number length and Luhn checksum."""
    digit = f"ascii(substr({digits}, -place, 1)) - 48"
    term = f"if(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length({digits})), 0, (total, place) -> total + {term})"
    )
    return f"if(length({digits}) BETWEEN 13 AND 19, {checksum} % 10 = 0, false)"


def _matches(value: str, pattern: str) -> str:
    return f"{value} RLIKE {literal(pattern)}"


def _preceded_by_keyword(keywords: str) -> str:
    return _matches("before", rf"(?iu)\b(?:{keywords})\b[^0-9]*$")


_CASE_BY_KIND = "CASE kind WHEN 'email' THEN {email} WHEN 'ip' THEN {ip} WHEN 'card' THEN {card} ELSE {phone} END"
_OVER_255 = "[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
_IS_VALID = _CASE_BY_KIND.format(
    email="true",
    ip=f"NOT {_matches('value', _OVER_255)}",
    card=f"length(digits) >= 14 AND {passes_luhn('digits')}",
    phone="length(digits) BETWEEN 10 AND 15",
)
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in PII_TYPES},
    "is_valid": "valid",
    "characters": "length(value)",
    "digit_count": "length(digits)",
    "digit_groups": "regexp_count(value, '[0-9]+')",
    "first_digit": "ascii(digits) - 48",
    "has_dial_prefix": _matches("value", r"^(?:\+|0|\([2-9])"),
    "has_phone_layout": _matches(
        "value", r"(?:\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$"
    ),
    "has_date_layout": _matches(
        "value",
        r"^(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-]|[0-3][0-9][./-][01][0-9][./-]20)",
    ),
    "has_ipv6_layout": _matches("value", r"^[0-9A-Fa-f]{4}(?:.*::|(?::[^:]+){7})"),
    "has_at_sign": _matches("value", r"@|[\[(](?i:at)"),
    "has_spelled_dot": _matches("value", _SPELLED_DOT),
    "glued_before": _matches("before", r"(?:[\w+]|\w[./-])\z"),
    "glued_after": _matches("after", r"^(?:\w|[./-]\w)"),
    "has_cue": _CASE_BY_KIND.format(
        **{
            kind: _preceded_by_keyword(keywords)
            for kind, keywords in CONTEXT_KEYWORDS.items()
        }
    ),
    "has_other_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
}

# A text that fails this prefilter cannot match any candidate pattern.
_PREFILTER_PATTERN = r"[0-9@]|:[:A-Fa-f]|[\[(](?i:at|dot|\.)| (?i:dot) | (?i:at) [A-Za-z0-9-]++\.[A-Za-z0-9-]"


def extract_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per pattern match, with ``document``, ``kind``, ``start``, ``end``, ``base`` and all features.

    Offsets are zero-based, end-exclusive and measured in code points. They are cumulative sums of match and gap
    lengths, so only the small match rows are shuffled. Spans from rows with the same id and text are deduplicated.
    """
    matches_sql = f"inline(concat({', '.join(_pattern_matches_sql(*entry) for entry in enumerate(CANDIDATE_PATTERNS))}))"
    prefiltered = documents.select("doc_id", "text").filter(
        _matches("text", _PREFILTER_PATTERN)
    )
    matches = (
        prefiltered.select(*named_columns(document=DOCUMENT_KEY), "text")
        .selectExpr("document", matches_sql)
        .distinct()
    )
    end_offset = "sum(gap + length(value)) OVER (PARTITION BY document, generator ORDER BY number)"
    return (
        matches.select(
            "*",
            *named_columns(
                end=end_offset, digits="regexp_replace(value, '[^0-9]+', '')"
            ),
        )
        .select("*", *named_columns(valid=_IS_VALID))
        .select(
            "document",
            "kind",
            *named_columns(
                start="end - length(value)", end="end", base="base AND valid"
            ),
            *named_columns(
                **{name: f"int({feature})" for name, feature in FEATURES.items()}
            ),
        )
    )


def _pattern_matches_sql(index: int, candidate_pattern: CandidatePattern) -> str:
    pattern = literal(candidate_pattern.pattern)
    match_struct = (
        f"named_struct('generator', {index}, 'kind', '{candidate_pattern.kind}', 'base', {candidate_pattern.base}, 'number', i, "
        f"'value', value, 'gap', length(gaps[i]), 'before', right(gaps[i], {CONTEXT_CHARACTERS}), "
        f"'after', left(gaps[i + 1], {CONTEXT_CHARACTERS}))"
    )
    matches_sql = f"transform(regexp_extract_all(text, {pattern}, 0), (value, i) -> {match_struct})"
    return f"transform(array(split(text, {pattern})), gaps -> if(size(gaps) > 1, {matches_sql}, array()))[0]"
