"""Coercion of DataFrame columns to their declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopwise.errors import SchemaError
from stopwise.functions.conversions import finite_number
from stopwise.functions.expressions import flag, named_columns, quoted


def coerce_types(
    df: DataFrame, target_types: Mapping[str, str], count_as: str | None = None
) -> DataFrame:
    """Cast the declared columns to their SQL types, leaving all other columns unchanged.

    Values that fail to cast become null. If given, ``count_as`` names an extra column that counts failures per row.
    A string is cast to a double only if it is a plain, finite decimal number.
    """
    source_types = dict(df.dtypes)
    if missing := [name for name in target_types if name not in source_types]:
        raise SchemaError(f"the input lacks the declared columns {', '.join(missing)}")

    columns = {name: quoted(name) for name in source_types}
    for name, target_type in target_types.items():
        is_string_to_double = (source_types[name], target_type.lower()) == (
            "string",
            "double",
        )
        columns[name] = (
            finite_number(quoted(name))
            if is_string_to_double
            else f"try_cast({quoted(name)} AS {target_type})"
        )
    if count_as is None:
        return df.select(*named_columns(**columns))

    null_count_sql = " + ".join(
        ["0", *(flag(f"{quoted(name)} IS NULL") for name in target_types)]
    )
    coerced = df.select(
        *named_columns(**columns), *named_columns(_nulls_before=null_count_sql)
    )
    return coerced.select(
        "*", *named_columns(**{count_as: f"{null_count_sql} - _nulls_before"})
    ).drop("_nulls_before")
