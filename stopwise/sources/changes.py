"""The upstream change data capture (CDC) feed: one record per row version, delivered at least once and in any order.

Each record has its log position in ``change_id``, its commit time in ``datastream_metadata.source_timestamp`` (epoch
milliseconds), and the full row in the struct column named by ``source_table``. Rows are never deleted.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stopwise.errors import SchemaError
from stopwise.functions.expressions import literal, named_columns, quoted
from stopwise.functions.times import epoch_millis
from stopwise.operators.ranking import first_per_key
from stopwise.parameters import LoadWindow
from stopwise.runtime.scratch import materialize

CHANGE_FEED = "source_changes"
REPORTING_FEED = "reporting_changes"
COMMIT_TIME = "datastream_metadata.source_timestamp"
NEWEST_FIRST = "source_timestamp DESC, change_id DESC"


def feed_schema(**table_schemas: str) -> str:
    """Build the change feed's DDL schema from the DDL schemas of the given upstream tables."""
    struct_fields = ", ".join(
        f"{table} STRUCT<{columns}>" for table, columns in table_schemas.items()
    )
    return f"change_id BIGINT, source_table STRING, datastream_metadata STRUCT<source_timestamp: BIGINT>, {struct_fields}"


def upstream_tables(changes: DataFrame) -> list[str]:
    """Return the names of the upstream tables in the change feed's schema."""
    struct_fields = (
        column for column in changes.schema if isinstance(column.dataType, StructType)
    )
    return [column.name for column in struct_fields if "id" in column.dataType.names]


def get_row_versions(changes: DataFrame, table: str) -> DataFrame:
    """Return an upstream table's row versions, with ``source_timestamp`` and ``change_id``.

    Records with a null id or commit time are dropped. Also supports streaming DataFrames.
    """
    if table not in upstream_tables(changes):
        raise SchemaError(f"the change feed doesn't carry the upstream table {table}")
    return (
        changes.filter(f"source_table = {literal(table)}")
        .selectExpr(
            f"{quoted(table)}.*", f"{COMMIT_TIME} AS source_timestamp", "change_id"
        )
        .filter("id IS NOT NULL AND source_timestamp IS NOT NULL")
    )


class Snapshot:
    """A point-in-time view of all upstream tables, so that every merge in a load sees the same state."""

    def __init__(self, changes: DataFrame, window: LoadWindow):
        self.changes = changes
        self.window = window
        self._is_visible = f"source_timestamp <= {epoch_millis(window.snapshot)}"
        self._is_changed = f"source_timestamp > {epoch_millis(window.watermark)}"

    def current(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each row, with ``is_changed`` flagging those newer than the watermark.

        ``keys_df`` holds lookup values for one of the table's columns. If given, only rows that match in any version
        are ranked and returned, so lookup cost scales with the delta rather than the table's full history.
        """
        df = self._versions(table, with_older=True)
        if keys_df is not None:
            ids_df = (
                keys_df
                if keys_df.columns == ["id"]
                else df.join(keys_df.distinct(), keys_df.columns, "left_semi")
            )
            df = df.join(ids_df.select("id").distinct(), "id", "left_semi")
        return self._newest(df).select("*", *named_columns(is_changed=self._is_changed))

    def changed(self, table: str) -> DataFrame:
        """Return the latest version of each changed row. Both time bounds are pushed down to skip older files."""
        return self._newest(
            self._versions(table, with_older=False).filter(self._is_changed)
        )

    def index(self) -> DataFrame:
        """Return the latest change id, commit time and ``is_changed`` flag for each row of every upstream table."""
        id_cases = " ".join(
            f"WHEN {literal(table)} THEN {quoted(table)}.id"
            for table in upstream_tables(self.changes)
        )
        entries_df = self.changes.selectExpr(
            "source_table",
            f"CASE source_table {id_cases} END AS row_id",
            "change_id",
            f"{COMMIT_TIME} AS source_timestamp",
        )
        latest_df = self._newest(
            entries_df.filter("row_id IS NOT NULL"), ["source_table", "row_id"]
        )
        return latest_df.select("*", *named_columns(is_changed=self._is_changed))

    def split(self, step: timedelta) -> list[Snapshot]:
        """Split the window into consecutive snapshots that share cached extracts to avoid rescanning table history."""
        lock = threading.Lock()
        cached_extract = cache(self._extract)

        def get_shared_extract(table: str, with_older: bool) -> DataFrame:
            with lock:
                return cached_extract(table, with_older)

        return [
            _BacklogSnapshot(self.changes, window, get_shared_extract)
            for window in self.window.split(step)
        ]

    def _versions(self, table: str, with_older: bool) -> DataFrame:
        """Return at least the row versions in the window and, if ``with_older``, each row's last version before it."""
        return get_row_versions(self.changes, table)

    def _extract(self, table: str, with_older: bool) -> DataFrame:
        df = self._versions(table, with_older).filter(self._is_visible)
        changed_df = df.filter(self._is_changed)
        baseline_df = self._newest(df.filter(f"NOT {self._is_changed}"))
        return materialize(
            changed_df.unionByName(baseline_df) if with_older else changed_df,
            f"versions-{table}",
        )

    def _newest(
        self, versions_df: DataFrame, key_cols: Sequence[str] = ("id",)
    ) -> DataFrame:
        return first_per_key(
            versions_df.filter(self._is_visible), key_cols, NEWEST_FIRST
        )


class _BacklogSnapshot(Snapshot):
    """A snapshot that reads materialized extracts of a larger window instead of the change feed."""

    def __init__(
        self,
        changes: DataFrame,
        window: LoadWindow,
        extract: Callable[[str, bool], DataFrame],
    ):
        super().__init__(changes, window)
        self._shared_extract = extract

    def _versions(self, table: str, with_older: bool) -> DataFrame:
        return self._shared_extract(table, with_older)
