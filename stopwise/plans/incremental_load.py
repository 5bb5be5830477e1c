"""Incremental loads that upsert upstream changes into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import literal, named_columns
from stopwise.ingest.auxiliary_mappings import AUXILIARY_MAPPINGS
from stopwise.ingest.core_mappings import CORE_MAPPINGS
from stopwise.ingest.mapping import get_accepted_rows, get_rejected_rows
from stopwise.operators.joins import union_all
from stopwise.parameters import LoadWindow
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import run_concurrently, create_small_dataframe
from stopwise.sources.changes import Snapshot
from stopwise.sources.table import MergeResult, Table
from stopwise.sources.warehouse import Warehouse

MAPPINGS = {
    mapping.target: mapping for mapping in (*CORE_MAPPINGS, *AUXILIARY_MAPPINGS)
}
CORE_TARGETS = tuple(mapping.target for mapping in CORE_MAPPINGS)
REPORTING_TARGETS = tuple(mapping.target for mapping in AUXILIARY_MAPPINGS)

_WATERMARK_PROPERTY = "watermark"

log = logging.getLogger(__name__)


class TableLoadResult(NamedTuple):
    """The result of a single load into one table."""

    target_table: str
    merge: MergeResult
    ids_rejected: int


class _StagedChanges(NamedTuple):
    """One table's changes in one window, computed but not yet applied."""

    target: str
    window: LoadWindow
    delta: DataFrame
    rejects: int


def load_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    window: LoadWindow,
    targets: Sequence[str] = CORE_TARGETS,
) -> list[TableLoadResult]:
    """Merge a window's changes into the target tables, and quarantine the rejected rows.

    All tables read the same snapshot. Merges are computed concurrently but committed sequentially, each atomically,
    so a failure leaves the earlier tables merged and the later ones unchanged. Merges are idempotent, so the load is
    safe to rerun. A missing target table is created empty.
    """
    _validate_targets(targets)
    if newer_targets := [
        name
        for name in targets
        if (stored_watermark(warehouse, name) or window.snapshot) > window.snapshot
    ]:
        raise ConfigurationError(
            f"a load as of {window.snapshot} would put older rows back into {', '.join(newer_targets)}"
        )
    snapshot = Snapshot(changes, window)

    def prepare_load(target: str) -> tuple[_StagedChanges, MergeResult]:
        staged = _stage_changes(target, snapshot)
        return staged, _prepare_merge(warehouse, staged)

    with closing(
        run_concurrently(warehouse.spark, prepare_load, targets)
    ) as prepared_loads:
        return [
            _commit_load(warehouse, staged, merge) for staged, merge in prepared_loads
        ]


def load_reporting_tables(
    warehouse: Warehouse,
    reporting_changes: DataFrame,
    source_changes: DataFrame,
    window: LoadWindow,
) -> list[TableLoadResult]:
    """Merge a window's changes into the reporting tables, which look up sites and tickets in the main feed.

    These tables have no initial export, so any that has never been loaded is first backfilled up to the watermark.
    """
    changes = union_all([reporting_changes, source_changes])
    backfill_targets = [
        target
        for target in REPORTING_TARGETS
        if stored_watermark(warehouse, target) is None
    ]
    load_changes(
        warehouse, changes, LoadWindow(datetime.min, window.watermark), backfill_targets
    )
    return load_changes(warehouse, changes, window, REPORTING_TARGETS)


def catch_up(
    warehouse: Warehouse,
    changes: DataFrame,
    target: str,
    backlog: LoadWindow,
    step: timedelta = timedelta(days=1),
) -> list[TableLoadResult]:
    """Load a backlog in consecutive windows of length ``step``, starting from the table's stored watermark if later.

    Each watermark is committed in the same version as its merge, so an interrupted run resumes exactly where it
    stopped. Each load records its ids in the table's load log.
    """
    _validate_targets([target])
    start = max(
        stored_watermark(warehouse, target) or backlog.watermark, backlog.watermark
    )
    snapshots = Snapshot(
        changes, LoadWindow(start, max(start, backlog.snapshot))
    ).split(step)
    loads = []
    with closing(
        run_concurrently(
            warehouse.spark,
            lambda snapshot: _stage_changes(target, snapshot),
            snapshots,
        )
    ) as staged_batches:
        for staged in staged_batches:
            merge = _prepare_merge(warehouse, staged)
            log_entries = get_accepted_rows(staged.delta).select(
                "id", *named_columns(loaded_on=literal(staged.window.snapshot.date()))
            )
            _load_log_table(warehouse, target).append(
                log_entries, _batch_name(staged.window)
            )
            loads.append(_commit_load(warehouse, staged, merge))
    return loads


def stored_watermark(warehouse: Warehouse, target: str) -> datetime | None:
    """Return the snapshot time of the table's last committed load, if any. The next load resumes from there."""
    iso_watermark = warehouse.table(target).latest().notes.get(_WATERMARK_PROPERTY)
    return datetime.fromisoformat(iso_watermark) if iso_watermark else None


def store_watermark(warehouse: Warehouse, target: str, watermark: datetime) -> None:
    """Set a table's watermark without changing its rows."""
    table = warehouse.table(target)
    table.create_if_missing()
    table.publish(
        replace(table.latest(), number=table.latest().number + 1),
        {_WATERMARK_PROPERTY: watermark.isoformat()},
    )


def with_load_dates(warehouse: Warehouse, target: str) -> DataFrame:
    """Read a table and add ``loaded_on``: the snapshot date of the last catch-up load that merged each row, if any."""
    df = warehouse.table(target).read()
    load_log = _load_log_table(warehouse, target)
    if not load_log.exists():
        return df.select("*", *named_columns(loaded_on="date(NULL)"))
    return df.join(
        load_log.read().groupBy("id").agg(*named_columns(loaded_on="max(loaded_on)")),
        "id",
        "left",
    )


def quarantine_rejects(
    warehouse: Warehouse,
    changes: DataFrame,
    window: LoadWindow,
    targets: Sequence[str] = CORE_TARGETS,
) -> None:
    """Quarantine the rows that a load would reject, without merging anything."""
    _validate_targets(targets)
    snapshot = Snapshot(changes, window)

    def write_rejects(target: str) -> None:
        _write_quarantine(warehouse, target, window, MAPPINGS[target].delta(snapshot))

    list(
        run_concurrently(
            warehouse.spark,
            write_rejects,
            [target for target in targets if MAPPINGS[target].rejects],
        )
    )


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined rows from all loads, with their target table, id, reason and upstream row as JSON."""
    schema = "target_table STRING, id BIGINT, reason STRING, upstream_row STRING, snapshot_utc TIMESTAMP_NTZ"
    tables = {
        target: _quarantine_table(warehouse, target)
        for target in MAPPINGS
        if MAPPINGS[target].rejects
    }
    quarantine_dfs = [
        table.read().select(*named_columns(target_table=literal(target)), "*")
        for target, table in tables.items()
        if table.exists()
    ]
    return union_all(
        [create_small_dataframe(warehouse.spark, [], schema), *quarantine_dfs]
    )


def describe_loads(warehouse: Warehouse, loads: Sequence[TableLoadResult]) -> DataFrame:
    """Summarise the latest load per table, with row counts before and after. Only inserts change the row count."""
    target_rows = union_all(
        warehouse.table(load.target_table)
        .read()
        .select(*named_columns(target_table=literal(load.target_table)))
        for load in loads
    )
    counts = [
        (load.target_table, load.merge.inserted, load.merge.updated, load.ids_rejected)
        for load in loads
    ]
    schema = "target_table STRING, ids_inserted BIGINT, ids_updated BIGINT, ids_rejected BIGINT"
    return (
        create_small_dataframe(warehouse.spark, counts, schema)
        .join(
            target_rows.groupBy("target_table").agg(
                *named_columns(rows_after="count(*)")
            ),
            "target_table",
            "left",
        )
        .fillna(0)
        .select("*", *named_columns(rows_before="rows_after - ids_inserted"))
        .select(
            "target_table",
            "rows_before",
            "ids_inserted",
            "ids_updated",
            "ids_rejected",
            "rows_after",
        )
    )


def _validate_targets(targets: Sequence[str]) -> None:
    if unknown := [target for target in targets if target not in MAPPINGS]:
        raise ConfigurationError(f"no load is defined for {', '.join(unknown)}")


def _stage_changes(target: str, snapshot: Snapshot) -> _StagedChanges:
    mapping = MAPPINGS[target]
    delta = materialize(mapping.delta(snapshot), f"delta-{target}")
    return _StagedChanges(
        target,
        snapshot.window,
        delta,
        get_rejected_rows(delta).count() if mapping.rejects else 0,
    )


def _prepare_merge(warehouse: Warehouse, staged: _StagedChanges) -> MergeResult:
    table = warehouse.table(staged.target)
    table.create_if_missing()
    return table.prepare_merge(get_accepted_rows(staged.delta), table.spec.key)


def _commit_load(
    warehouse: Warehouse, staged: _StagedChanges, merge: MergeResult
) -> TableLoadResult:
    """Quarantine rejected rows before committing the merge, as they aren't reprocessed once the watermark advances."""
    if (
        staged.rejects
        or _batch_name(staged.window)
        in _quarantine_table(warehouse, staged.target).batches()
    ):
        _write_quarantine(warehouse, staged.target, staged.window, staged.delta)
    warehouse.table(staged.target).publish(
        merge.version, {_WATERMARK_PROPERTY: staged.window.snapshot.isoformat()}
    )
    log.info(
        "%s: %d inserted, %d updated, %d rejected",
        staged.target,
        merge.inserted,
        merge.updated,
        staged.rejects,
    )
    return TableLoadResult(staged.target, merge, staged.rejects)


def _write_quarantine(
    warehouse: Warehouse, target: str, window: LoadWindow, delta: DataFrame
) -> None:
    rejects = get_rejected_rows(delta).select(
        "*", *named_columns(snapshot_utc=literal(window.snapshot))
    )
    _quarantine_table(warehouse, target).append(rejects, _batch_name(window))


def _quarantine_table(warehouse: Warehouse, target: str) -> Table:
    return warehouse.table(f"quarantine/{target}")


def _load_log_table(warehouse: Warehouse, target: str) -> Table:
    return warehouse.table(f"load_log/{target}")


def _batch_name(window: LoadWindow) -> str:
    return f"{window.watermark.isoformat()}/{window.snapshot.isoformat()}"
