"""Near-duplicate document detection using the Jaccard similarity of word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.expressions import named_columns, quoted
from stopwise.llm.documents import DOCUMENT_KEY
from stopwise.llm.metric_join import JoinSettings, metric_join
from stopwise.llm.shingles import find_candidate_pivots, shingle_set
from stopwise.operators.components import connected_components
from stopwise.operators.joins import skew_lookup_join
from stopwise.operators.ranking import first_per_key
from stopwise.runtime.scratch import materialize, release
from stopwise.runtime.session import temporary_settings

SHINGLE_WORDS = 5
# Extra percentage of each set kept in its prefix beyond what exactness requires, so as many frequent shingles can be skipped.
SPARE_PERCENT = 10

# Each step is materialized before the next starts, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_FIRST_DOCUMENT = "min_by(document, struct(document.doc_id IS NULL, document))"


def similarity_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``, using an exact similarity join.

    Two documents are linked if their sets of ``width``-word shingles meet the similarity threshold. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` is the number of other rows directly linked to the row.

    Texts are compared in full, with A-Z lowercased. A text shorter than ``width`` words forms a single shingle. Null
    texts and texts without words have no shingles and are never linked. Duplicate rows count as ordinary copies. Rows
    with a null id are included, but ``component_id`` is null only if every id in the component is null.
    """
    groups = _assign_components(documents, width, settings)
    return groups.select(
        "document.doc_id",
        *named_columns(n_shingles="size", component_id="first.doc_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Keep the document with the smallest id in each ``similarity_groups`` component, deduplicating repeated rows."""
    representatives = (
        _assign_components(documents, width, settings)
        .filter("document = first")
        .select("document")
    )
    keyed_rows = documents.select(
        *named_columns(document=DOCUMENT_KEY),
        F.struct(*map(quoted, documents.columns)).alias("row"),
    )
    return (
        _deduplicate_documents(keyed_rows)
        .join(representatives, "document", "semi")
        .select("row.*")
    )


def _assign_components(
    documents: DataFrame, width: int, settings: JoinSettings
) -> DataFrame:
    """Return each row's ``document`` key, shingle set ``size``, component representative (``first``) and ``n_links``."""
    texts = documents.select(*named_columns(document=DOCUMENT_KEY), "text")
    with temporary_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        fingerprints, prefixes = _deduplicate_shingle_sets(
            texts, width, min(100 - settings.similarity_percent + SPARE_PERCENT, 100)
        )
        sets = materialize(prefixes.drop("shingles"), "sets")
        # Prefix filtering rules out most sets, so full shingle sets are only built for the remaining candidates.
        candidates = sets.join(
            find_candidate_pivots(prefixes, settings.similarity_percent),
            "set_id",
            "semi",
        )
        release(prefixes)
        shingles = shingle_set("text", width)["shingles"].alias("shingles")
        full_sets = (
            _deduplicate_documents(texts)
            .join(candidates, "document")
            .select("set_id", "size", "copies", shingles)
        )
        full_sets = materialize(full_sets, "whole-sets")
        links = metric_join(full_sets, settings)
        release(full_sets)
        labelled_sets = materialize(_label_sets(sets, links), "labelled-sets")
        release(sets, links)
    output_columns = named_columns(
        first="nvl(first, document)", n_links="nvl(n_links, 0)"
    )
    return fingerprints.join(labelled_sets, "fingerprint", "left").select(
        "document", "size", *output_columns
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set ``fingerprint``, and the distinct non-empty sets with a ``set_id`` and shingle prefix."""
    shingled = texts.select(
        "document", shingle_set("text", width, percent).alias("set")
    ).select("document", "set.*")
    shingled = materialize(shingled, "shingled")
    fingerprints = materialize(shingled.drop("shingles"), "fingerprints")
    sets = (
        shingled.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            *named_columns(
                copies="count(*)",
                document=_FIRST_DOCUMENT,
                shingles="any_value(shingles)",
            )
        )
        .select("*", *named_columns(set_id="monotonically_increasing_id()"))
    )
    sets = materialize(sets, "partial-sets")
    release(shingled)
    return fingerprints, sets


def _label_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``first`` and ``n_links`` per ``fingerprint``, for sets with at least one duplicate or link."""
    components = connected_components(
        links.select(*named_columns(source="set_id", target="reaches"))
    )
    link_counts = links.groupBy("set_id").agg(*named_columns(links="sum(links)"))
    joined = sets.join(link_counts, "set_id", "left").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    label_columns = named_columns(
        component="nvl(component, set_id)", n_links="copies - 1 + nvl(links, 0)"
    )
    linked_sets = materialize(
        joined.select("fingerprint", "document", *label_columns).filter("n_links > 0"),
        "linked-sets",
    )
    representatives = linked_sets.groupBy("component").agg(
        *named_columns(first=_FIRST_DOCUMENT)
    )
    return skew_lookup_join(linked_sets, representatives, "component").select(
        "fingerprint", "first", "n_links"
    )


def _deduplicate_documents(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["document"], "document.digest")
