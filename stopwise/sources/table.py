"""Versioned Parquet tables with atomic commits.

Spark can't atomically replace files in a plain Parquet table or overwrite a directory it is reading. Each write
therefore goes to a new directory under ``data`` and becomes visible once a numbered manifest under ``versions`` lists
its files. Files cover sorted ranges, and a merge rewrites only those containing a matched key. Files are never modified
or deleted, so concurrent readers are unaffected and a failed write leaves the table intact. Each table supports one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from stopwise.errors import ConstraintError, SchemaError, TableError
from stopwise.functions.expressions import named_columns, quoted
from stopwise.operators.joins import union_all, skew_left_join, filter_by_key_range
from stopwise.runtime.files import Folder
from stopwise.runtime.session import create_small_dataframe
from stopwise.sources.specs import Layout, TableSpec, reporting_missing_values


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, a mapping of data files to batch names, and commit metadata (``notes``)."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def files_of(self, batch: str) -> list[str]:
        """Return the data files written by the given batch."""
        return [name for name, file_batch in self.files.items() if file_batch == batch]


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    Attributes:
        version: The table version produced by the merge.
        inserted: The number of new keys.
        updated: The number of keys that already existed.
        offered: The source rows.
        replaced: The matched target rows, as they were before the merge.
    """

    version: Version
    inserted: int
    updated: int
    offered: DataFrame
    replaced: DataFrame


class Table:
    """A versioned Parquet table.

    Writes are validated against ``spec`` and use its layout. Without a spec, files are clustered by ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._layout = spec.layout if spec else Layout(cluster_by=tuple(cluster_by))
        self._data = f"{self._folder.path}/data"
        self._latest = Version()

    def latest(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
        number, step = self._latest.number, 1
        while step:
            if self._folder.contains(_version_file_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._latest.number:
            self._latest = Version(
                **json.loads(self._folder.read_text(_version_file_path(number)))
            )
        return self._latest

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.latest().number > 0

    def batches(self) -> set[str]:
        """Return the batch names in the current version."""
        return set(self.latest().files.values())

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the current version. ``with_partitions`` includes the partition columns, allowing partition pruning."""
        snapshot = self._current()
        df = self._scan(snapshot, snapshot.files)
        return df if with_partitions else df.drop(*self._layout.partition_columns)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by the given batch, scanning only its files."""
        snapshot = self._current()
        return self._scan(snapshot, snapshot.files_of(batch)).drop(
            *self._layout.partition_columns
        )

    def overwrite(
        self,
        df: DataFrame,
        metadata: Mapping[str, object] | None = None,
        is_scan: bool = False,
    ) -> None:
        """Replace the table's data, schema and commit metadata.

        Set ``is_scan`` if reading a single column of ``df`` is cheap.
        """
        df = self.spec.conform(df) if self.spec else df
        number = self.latest().number + 1
        self.publish(
            Version(
                number,
                df.schema.jsonValue(),
                self._write(df, like=df if is_scan else None),
            ),
            metadata,
        )

    def create_if_missing(self, schema: StructType | None = None) -> None:
        """Create an empty table if none exists, using ``schema`` or falling back to the spec's schema."""
        if not self.exists():
            self.publish(Version(1, (schema or self.spec.schema).jsonValue()))

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows as a named batch, replacing any earlier batch of that name so that retries are idempotent.

        Schemas are merged across batches; columns missing from a batch are read as null.
        """
        snapshot = self.latest()
        old_schema = (
            StructType.fromJson(snapshot.schema) if snapshot.number else StructType()
        )
        schema = StructType(
            [
                *old_schema,
                *(
                    column
                    for column in df.schema
                    if column.name not in old_schema.names
                ),
            ]
        )
        if type_mismatches := [
            name
            for name, dtype in df.dtypes
            if schema[name].dataType.simpleString() != dtype
        ]:
            raise SchemaError(
                f"the rows for {self._folder.path} have other types for {', '.join(type_mismatches)}"
            )
        self.publish(
            self._rewrite(
                replace(snapshot, schema=schema.jsonValue()),
                snapshot.files_of(batch),
                df,
                batch,
            )
        )

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        metadata: Mapping[str, object] | None = None,
    ) -> MergeResult:
        """Upsert ``df`` on ``key``, replacing all matching target rows and inserting unmatched source rows."""
        result = self.prepare_merge(df, key)
        self.publish(result.version, metadata)
        return result

    def prepare_merge(self, df: DataFrame, key: Sequence[str]) -> MergeResult:
        """Stage a merge without committing it. ``df`` is evaluated more than once and must have unique keys."""
        snapshot, key = self._current(), list(key)
        source = df = self._matching(snapshot, df)
        matched_files, inserted, updated = self._locate(snapshot, df.select(*key))
        replaced, reference_df = df.limit(0), None
        if matched_files:
            target = self._scan(snapshot, matched_files).drop(
                *self._layout.partition_columns
            )
            # Join against only the source keys, not the full rows, so most merges avoid shuffling the target.
            unchanged, replaced = (
                target.join(df.select(*key), key, how)
                for how in ("left_anti", "left_semi")
            )
            upserts = skew_left_join(df, target.select(*key), key)
            reference_df = target.unionByName(df)
            df = unchanged.unionByName(upserts).selectExpr(*map(quoted, target.columns))
        version = self._rewrite(
            snapshot,
            matched_files,
            df if inserted or updated else None,
            like=reference_df,
        )
        return MergeResult(version, inserted, updated, source, replaced)

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        metadata: Mapping[str, object] | None = None,
    ) -> None:
        """Delete the rows matching ``keys``, which must be distinct, and insert ``df``."""
        snapshot = self._current()
        df = self._matching(snapshot, df)
        matched_files, _, _ = self._locate(snapshot, keys)
        unchanged = (
            self._scan(snapshot, matched_files)
            .join(keys, keys.columns, "left_anti")
            .select(*map(quoted, df.columns))
        )
        self.publish(
            self._rewrite(snapshot, matched_files, df.unionByName(unchanged)), metadata
        )

    def publish(
        self, version: Version, metadata: Mapping[str, object] | None = None
    ) -> None:
        """Commit a staged version, along with optional metadata such as a load's watermark."""
        manifest = asdict(version) | {"notes": version.notes | dict(metadata or {})}
        try:
            self._folder.publish_text(
                _version_file_path(version.number), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise TableError(f"another writer changed {self._folder.path}") from exc

    def _current(self) -> Version:
        if not self.exists():
            raise TableError(f"there is no table at {self._folder.path}")
        return self._latest

    def _scan(self, snapshot: Version, files: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema).toNullable()
        for column in self._layout.partition_columns:
            schema = schema.add(column, DateType())
        paths = [f"{self._data}/{name}" for name in sorted(files)]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .drop("write")
        )

    def _matching(self, snapshot: Version, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table, raising ``SchemaError`` if their names or types differ."""
        table_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(snapshot.schema)
        }
        if mismatches := sorted(set(table_types.items()) ^ set(df.dtypes)):
            raise SchemaError(
                f"the rows for {self._folder.path} differ from the table in {mismatches}"
            )
        return df.selectExpr(*map(quoted, table_types))

    def _locate(self, snapshot: Version, keys: DataFrame) -> tuple[list[str], int, int]:
        """Return the files containing any of the keys, and the counts of new and existing keys.

        Reads only the key columns and skips files whose min/max statistics don't overlap the key range.
        """
        key_columns = keys.columns
        key_locations = [keys.select("*", *named_columns(_file="string(NULL)"))]
        if snapshot.files:
            target = self._scan(snapshot, snapshot.files).select(
                *key_columns, *named_columns(_file="_metadata.file_path")
            )
            key_locations.append(
                filter_by_key_range(target, keys).join(keys, key_columns, "left_semi")
            )
        stats = (
            union_all(key_locations)
            .groupBy(*key_columns)
            .agg(
                *named_columns(
                    offers="count_if(_file IS NULL)", files="collect_set(_file)"
                )
            )
            .selectExpr("offers", "posexplode_outer(files) AS (place, file)")
            .agg(
                *named_columns(
                    files="collect_set(file)", repeated="count_if(offers > 1)"
                ),
                *named_columns(
                    inserted="count_if(file IS NULL)", updated="count_if(place = 0)"
                ),
            )
            .first()
        )
        if stats.repeated:
            raise ConstraintError(
                f"several rows for {self._folder.path} have the same {', '.join(key_columns)}"
            )
        return (
            [_relative_data_path(uri) for uri in stats.files],
            stats.inserted,
            stats.updated,
        )

    def _rewrite(
        self,
        snapshot: Version,
        removed_files: Iterable[str],
        df: DataFrame | None,
        batch: str = "",
        like: DataFrame | None = None,
    ) -> Version:
        removed_files = set(removed_files)
        retained_files = {
            name: file_batch
            for name, file_batch in snapshot.files.items()
            if name not in removed_files
        }
        added_files = {} if df is None else self._write(df, batch, like)
        return Version(
            snapshot.number + 1,
            snapshot.schema,
            retained_files | added_files,
            snapshot.notes,
        )

    def _write(
        self, df: DataFrame, batch: str = "", like: DataFrame | None = None
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping of its files to ``batch``.

        The write fails on the first null in a required column.
        """
        df = self._layout.arrange(df, self.spec.key if self.spec else (), like)
        df = self.spec.guarded(df) if self.spec else df
        output_dir = f"{self._data}/write=w{uuid.uuid4().hex}"
        with reporting_missing_values():
            df.write.partitionBy(*self._layout.partition_columns).parquet(output_dir)
        written_files = (
            self.spark.read.schema(df.schema).parquet(output_dir).inputFiles()
        )
        return dict.fromkeys(sorted(map(_relative_data_path, written_files)), batch)


def _version_file_path(number: int) -> str:
    return f"versions/{number:08d}.json"


def _relative_data_path(uri: str) -> str:
    """Return a file's path relative to ``data``, which keeps the table relocatable."""
    return "write=" + unquote(uri).rpartition("/write=")[2]
