"""Building blocks for SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each SQL expression to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes become TIMESTAMP_NTZ, independent of the session time zone."""
    match value:
        case None:
            return "NULL"
        case bool() | Integral():
            return str(value)
        case Real():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def translate(value: str, mapping: Mapping[object, object], result_type: str) -> str:
    """Look up the value in a small mapping with a CASE expression; null if no key matches."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CAST({f'CASE {value} {cases} END' if cases else 'NULL'} AS {result_type})"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first true condition, or null if there is none."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} END" if cases else "CAST(NULL AS STRING)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def flag_unless(condition: str) -> str:
    """Return 0 if the condition is true, or 1 if it is false or null."""
    return f"if({condition}, 0, 1)"


def nullable_flag(condition: str) -> str:
    """Return 1 if the condition is true or 0 if it is false, preserving nulls."""
    return f"int({condition})"
