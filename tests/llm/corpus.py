"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.runtime.session import create_small_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "size",
    "cut",
    "words",
    "Bitmap",
    "document",
    "found",
    "row",
    "lines",
    "score",
    "kept",
    "label",
    "count",
    "a.b `c`",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï cödé 😀 \u00a0 漢字\u2028x\x00y",
    "ß" * 3000,
)

_SYLLABLES = (
    "ba",
    "ne",
    "ri",
    "mo",
    "tu",
    "ka",
    "len",
    "sor",
    "vi",
    "da",
    "pel",
    "gun",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def documents(
    spark: SparkSession, records: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_columns``, given as DDL."""
    return create_small_dataframe(
        spark,
        records,
        f"doc_id BIGINT, text STRING{extra_columns and ', '}{extra_columns}",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_passes_columns_through(result_df: DataFrame, input_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert result_df.dtypes == input_df.dtypes
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_COLUMNS)


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sorted as ``tests.compare.rows`` sorts."""
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )
