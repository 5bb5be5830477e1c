"""Strict parsing of upstream strings and flags. Malformed strings parse to null instead of raising an error."""

from __future__ import annotations

from stopwise.functions.expressions import literal

DIGITS = r"[0-9]+"
CLOCK_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DECIMAL_NUMBER = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches the entire string."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_one(number: str) -> str:
    """Convert an upstream 0/1 flag to a boolean: true for 1, false for anything else, including null."""
    return f"({number} <=> 1)"


def digits_are_one(text: str) -> str:
    """Convert a digit-string flag to a boolean: true for the number 1, false for anything else, including null."""
    return f"coalesce({matches(text, '0*1')}, false)"


def clock_time_seconds(text: str) -> str:
    """Parse HH:MM:SS into seconds since midnight."""
    hours, minutes, seconds = (
        f"int(substr({text}, {start}, 2))" for start in (1, 4, 7)
    )
    return f"if({matches(text, CLOCK_TIME)}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def finite_number(text: str) -> str:
    """Parse a decimal string, with optional exponent and surrounding spaces, into a finite double."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"if({matches(text, DECIMAL_NUMBER)} AND abs({number}) < double('inf'), {number}, NULL)"


def json_flags(document: str, *fields: str) -> str:
    """Parse the given top-level JSON fields into a struct of strings. JSON ``true`` becomes ``'true'``."""
    schema = ", ".join(f"{field} STRING" for field in fields)
    # The parser stops after the first value. Wrap the document so that trailing content is rejected too.
    wrapped = f"""concat('{{"document": ', {document}, '}}')"""
    return f"from_json({wrapped}, 'document STRUCT<{schema}>', map('allowSingleQuotes', 'false')).document"
