"""Table catalogs: the persisted warehouse and the source tables read by the models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stopwise.runtime.scratch import new_scratch_path
from stopwise.runtime.session import apply_defaults, run_concurrently
from stopwise.sources import seeds
from stopwise.sources.auxiliary_tables import AUXILIARY_TABLES
from stopwise.sources.core_tables import ROUTE_CONFIG, SEED_TABLES, SOURCE_TABLES
from stopwise.sources.table import Table

SPECS = {
    spec.name: spec
    for spec in (*SOURCE_TABLES, ROUTE_CONFIG, *SEED_TABLES, *AUXILIARY_TABLES)
}


class Sources:
    """Source tables by name. Each is opened lazily and validated against its spec, if it has one."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._open(name)
            self._opened[name] = SPECS[name].verify(df) if name in SPECS else df
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a new ``Sources`` with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )


def open_tables(spark: SparkSession, path: str, verify: bool = False) -> Sources:
    """Open the tables of the warehouse or export at ``path``.

    An export has one ``<name>.parquet`` per table, with both seed tables in ``city_coordinates``, and is read using
    the declared schemas. With ``verify``, which the load jobs set, schemas are inferred from the files instead, so
    missing columns and type mismatches fail before any processing starts.
    """
    warehouse = Warehouse(spark, path)
    if warehouse.table("services").exists():
        return warehouse.sources()

    @cache
    def read_export(name: str) -> DataFrame:
        spec = (
            seeds.CITY_COORDINATES
            if name == seeds.CITY_COORDINATES.name
            else SPECS.get(name)
        )
        reader = (
            spark.read if verify or spec is None else spark.read.schema(spec.schema)
        )
        df = reader.parquet(f"{path}/{name}.parquet")
        return spec.verify(df) if spec else df

    def open_table(name: str) -> DataFrame:
        if name in seeds.CITY_SEED_EXTRACTORS:
            return seeds.CITY_SEED_EXTRACTORS[name](
                read_export(seeds.CITY_COORDINATES.name)
            )
        return read_export(name)

    return Sources(open_table)


class Warehouse:
    """A directory of tables. Those with a spec live at the root, and others under ``models/``, ``scores/``, etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory. It lasts until the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, cluster_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table, which may not exist yet. ``cluster_by`` applies only to tables without a spec."""
        return Table(self.spark, f"{self.root}/{name}", SPECS.get(name), cluster_by)

    def sources(self) -> Sources:
        """Return the warehouse tables as sources for models and checks."""
        return Sources(lambda name: self.table(name).read(with_partitions=True))

    def copy_from(self, sources: Sources, names: Iterable[str]) -> Warehouse:
        """Copy the named tables into this warehouse using their declared layouts, leaving all values unchanged."""
        list(
            run_concurrently(
                self.spark,
                lambda name: self.table(name).overwrite(sources[name], is_scan=True),
                names,
            )
        )
        return self
