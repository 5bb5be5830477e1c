"""Mappings from changed rows in upstream tables to rows in warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stopwise.errors import SchemaError
from stopwise.functions.conversions import is_one
from stopwise.functions.expressions import first_matching_label, named_columns, quoted
from stopwise.sources.changes import Snapshot
from stopwise.sources.warehouse import SPECS

# Upstream rows are quarantined as JSON. Timestamps keep full precision, and time-zone-aware ones are written in UTC.
_JSON_OPTIONS = """map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


@dataclass(frozen=True)
class TableMapping:
    """Source-to-target mapping for one warehouse table.

    Attributes:
        target: Name of the warehouse table.
        upstream: Name of the upstream table to read changed rows from, or a function that selects the changed rows
            from a snapshot and joins them to their lookup tables.
        columns: SQL expressions by target column. Unlisted columns default to the upstream column of the same name.
        rejects: SQL conditions that exclude a row from the merge, keyed by reason. The first match is reported.
    """

    target: str
    upstream: str | Callable[[Snapshot], DataFrame]
    columns: Mapping[str, str] = field(default_factory=dict)
    rejects: Mapping[str, str] = field(default_factory=dict)

    def delta(self, snapshot: Snapshot) -> DataFrame:
        """Return one target row per changed id, with ``reason`` and ``upstream_row`` set for rejected rows."""
        is_table_name = isinstance(self.upstream, str)
        return self.convert(
            snapshot.changed(self.upstream)
            if is_table_name
            else self.upstream(snapshot)
        )

    def convert(self, changed_df: DataFrame) -> DataFrame:
        """Map the given upstream rows to a delta and validate it against the target schema."""
        spec = SPECS[self.target]
        column_exprs = {
            name: self.columns.get(name, quoted(name)) for name in spec.columns
        }
        reason = first_matching_label(self.rejects)
        row_json = f"if({reason} IS NULL, NULL, to_json(struct(*), {_JSON_OPTIONS}))"
        try:
            return spec.verify(
                changed_df.select(
                    *named_columns(**column_exprs, reason=reason, upstream_row=row_json)
                )
            )
        except AnalysisException as exc:
            raise SchemaError(
                f"{self.target}: the upstream rows don't fit the mapping: {exc}"
            ) from exc


def get_accepted_rows(delta_df: DataFrame) -> DataFrame:
    """Return the delta rows that can be merged."""
    return delta_df.filter("reason IS NULL").drop("reason", "upstream_row")


def get_rejected_rows(delta_df: DataFrame) -> DataFrame:
    """Return the delta rows that can't be merged, with their rejection reasons."""
    return delta_df.filter("reason IS NOT NULL").select("id", "reason", "upstream_row")


def map_boolean_columns(*names: str, **renamed: str) -> dict[str, str]:
    """Build column mappings that convert upstream 0/1 flags to booleans."""
    return {
        name: is_one(quoted(source))
        for name, source in ({name: name for name in names} | renamed).items()
    }
