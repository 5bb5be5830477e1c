"""Helpers for joining results and labels to documents that may have extra columns and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.expressions import named_columns, quoted
from stopwise.operators.ranking import first_per_key

# Join key that identifies documents even with null or duplicate ids, as struct fields compare null-safely in joins.
# The cast matches the key's type when read back from storage. Without it, joins would reshuffle partitioned rows.
DOCUMENT_KEY = "CAST(struct(doc_id, xxhash64(doc_id, text)) AS STRUCT<doc_id: BIGINT, digest: BIGINT>)"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_as_struct(
    documents: DataFrame,
    key_expr: str,
    lookup_df: DataFrame,
    lookup_key: str,
    alias: str,
) -> DataFrame:
    """Left join ``lookup_df`` as a struct where SQL ``key_expr`` equals its ``lookup_key``; null if unmatched."""
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(alias))
    return documents.join(
        struct_df, F.expr(f"{key_expr} = {alias}.{lookup_key}"), "left"
    )


def replace_text(df: DataFrame, columns: list[str], text_expr: str) -> DataFrame:
    """Replace ``text`` with a SQL expression and select ``columns``, recomputing ``n_chars`` if it is selected."""
    updated_df = df.withColumn("text", F.expr(text_expr)).select(*map(quoted, columns))
    return (
        updated_df.withColumn("n_chars", F.expr("bigint(length(text))"))
        if "n_chars" in columns
        else updated_df
    )


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for up to ``max_rows`` ids sampled by hash, so it is safe to broadcast.

    Rows with a null id or label are dropped. Conflicting labels resolve to true.
    """
    valid_df = labels.select(
        "doc_id", *named_columns(label=f"boolean({quoted(label_col)})")
    ).dropna()
    deduplicated_df = valid_df.groupBy("doc_id").agg(*named_columns(label="max(label)"))
    return F.broadcast(
        deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` training documents, one per id."""
    sampled_df = documents.select("doc_id", "text").join(
        sample_labels(labels, label_col, max_rows), "doc_id"
    )
    return first_per_key(sampled_df, ["doc_id"], "xxhash64(text)")
