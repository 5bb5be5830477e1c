"""Synthetic annotated sentences for training a PII detector when no labelled data is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.functions.expressions import literal, named_columns
from stopwise.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, passes_luhn

# Template placeholders: D is a digit, N a digit from 2 to 9, L the Luhn check digit, O an octet (0-255),
# H a hexadecimal digit, and X a letter.
PII_TEMPLATES = {
    "email": (
        "XXXXX@XXXXXX.com",
        "XXXX.XXXXXXDD@XXXXD.XXXXXXX.org",
        "XXXXX [at] XXXXXX [dot] com",
        "XXX.XXXX(at)XXXXX.de",
        "XXXXXXD at XXXXX dot net",
        "XXXX[at]XXXXXXXX[.]org",
        "XXXXXX @ XXXXX.com",
    ),
    "ip": (
        "O.O.O.O",
        "10.D.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2HHH:HHH::HHHH:H",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4DDDDDDDDDDDDDDL",
        "5DDDDDDDDDDDDDDL",
        "37DDDDDDDDDDDDL",
        "4DDD DDDD DDDD DDDL",
        "5DDD-DDDD-DDDD-DDDL",
        "4DDD.DDDD.DDDD.DDDL",
        "6011/DDDD/DDDD/DDDL",
        "34DD DDDDDD DDDDL",
    ),
    "phone": (
        "+1 (NDD) NDD-DDDD",
        "+ND DD DDDD DDDD",
        "+NDDDDDDDDDD",
        "(NDD) NDD-DDDD",
        "NDD-NDD-DDDD",
        "NDD.NDD.DDDD",
        "0N DD DD DD DD",
        "0ND DDDD DDDD",
        "0NDD/DDDDDDD",
    ),
}
# Templates labelled as phone numbers only when preceded by a phone keyword.
AMBIGUOUS_TEMPLATES = ("NDDNDDDDDD", "NDD DDD DDD", "NDD-DDDD", "NDD NDD DDDD")
# Negative examples: dates, times, amounts, versions, ISBNs, SKUs and website references.
NON_PII_TEMPLATES = (
    "20DD-0N-1D",
    "0N.0N.20DD",
    "1D/0N/20DD",
    "20DD-0N-1D 1D",
    "19DD-20DD",
    "1D:3D:4D",
    "ND.DD",
    "ND DDD DDD",
    "NDD-NDD",
    "ND ND ND ND ND ND",
    "D.D.NDDD.DD",
    "1D.D.9DD.D",
    "978-D-DD-DDDDDD-D",
    "978DDDDDDDDDD",
    "1DDDDDDDDD",
    "1DDDDDDDDDDDD",
    "NDDDDDDDDDDDDDDD",
    "1DDDDDDDDDDDDDDDDD",
    "DDDD-DDDD-DDDD-DDDD",
    "19DD 19DD 20DD 20DD",
    "XX-NDD-DDD-DDDD-X",
    "HHXDDDDDDDDDDXHH",
    "HX0DDDDDDDDDXHHH",
    "XHXDDDDDDDDDDDDDDX",
    "HH:HH:HH:HH:HH:HH",
    "XXXXXX at XXXXXXX.com",
    "ND",
    "NDDD",
)
NEUTRAL_WORDS = (
    "",
    "and",
    "the",
    "see",
    "is",
    "of",
    "with",
    "und",
    "avec",
    "para",
    "here:",
    "then",
)
SENTENCE_ENDINGS = (
    "",
    ".",
    ", and so on",
    " was noted.",
    "\n",
    " or later",
    ") ",
    "; thanks",
)


def generate_synthetic_annotations(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``doc_id``, ``text`` and ``spans`` for sentences with one value each, about half of which are PII."""
    cases = [
        (None, template, keywords)
        for template in NON_PII_TEMPLATES + AMBIGUOUS_TEMPLATES
        for keywords in (NON_PII_KEYWORDS, "")
    ]
    cases += [
        ("phone", template, CONTEXT_KEYWORDS["phone"])
        for template in AMBIGUOUS_TEMPLATES
    ]
    for kind, templates in PII_TEMPLATES.items():
        cases += [
            (kind, template, keywords)
            for template in templates
            for keywords in (CONTEXT_KEYWORDS[kind], "")
        ]
    kinds, templates, keywords = (_array_literal(column) for column in zip(*cases))

    def random_int(salt: str, upper_bound: object) -> str:
        return f"int(pmod(xxhash64({seed}, id, {salt}), {upper_bound}))"

    def random_choice(array: str, salt: str) -> str:
        return f"{array}[{random_int(literal(salt), f'size({array})')}]"

    character = (
        f"CASE mark WHEN 'D' THEN string({random_int('i', 10)}) WHEN 'N' THEN string(2 + {random_int('i', 8)}) "
        f"WHEN 'O' THEN string({random_int('i', 256)}) WHEN 'H' THEN lower(hex({random_int('i', 16)})) "
        f"WHEN 'X' THEN char(97 + {random_int('i', 26)}) ELSE mark END"
    )
    case_index = f"int(id % {len(cases)})"
    raw_values = spark.range(num_rows).select(
        "id",
        *named_columns(
            kind=f"{kinds}[{case_index}]",
            cues=f"split(replace({keywords}[{case_index}], '?'), '[|]')",
        ),
        *named_columns(
            draft=f"array_join(transform(split({templates}[{case_index}], ''), (mark, i) -> {character}), '')"
        ),
    )
    luhn_candidates = "transform(sequence(0, 9), digit -> regexp_replace(draft, '[^0-9]', '') || digit)"
    check_digit = f"right(get(filter({luhn_candidates}, digits -> {passes_luhn('digits')}), 0), 1)"
    prefix = f"concat_ws(' ', 'So', {random_choice('cues', 'cue')}, {random_choice(_array_literal(NEUTRAL_WORDS), 'word')}, '')"
    value = f"if(contains(draft, 'L'), replace(draft, 'L', {check_digit}), draft)"
    span = "named_struct('kind', kind, 'start', length(opening), 'end', length(opening || value))"
    return raw_values.select(
        "id", "kind", *named_columns(opening=prefix, value=value)
    ).select(
        *named_columns(
            doc_id="id",
            text=f"opening || value || {random_choice(_array_literal(SENTENCE_ENDINGS), 'ending')}",
        ),
        *named_columns(spans=f"if(kind IS NULL, array(), array({span}))"),
    )


def _array_literal(values: Sequence[str | None]) -> str:
    return f"array({', '.join(map(literal, values))})"
