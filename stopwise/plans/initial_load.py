"""Initial warehouse load from a full export, and seed table loading."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, quoted
from stopwise.operators.joins import union_all
from stopwise.runtime.session import run_concurrently
from stopwise.sources.core_tables import SOURCE_TABLES
from stopwise.sources.seeds import read_csv
from stopwise.sources.specs import BOOLEAN, SECONDS_OF_DAY, Field, TableSpec
from stopwise.sources.warehouse import SPECS, Sources, Warehouse

VALUE_COLUMNS = {
    "integer_value": "bigint",
    "double_value": "double",
    "boolean_value": "boolean",
    "string_value": "string",
    "date_value": "date",
    "timestamp_value": "timestamp_ntz",
}


def create_tables(
    warehouse: Warehouse, export: Sources, specs: Iterable[TableSpec] = SOURCE_TABLES
) -> None:
    """Create or replace the tables from the full export, keeping duplicates and applying column defaults.

    A missing column fails the load before anything is written. A null in a required column fails that table's load.
    """
    source_dfs = {spec.name: spec.with_defaults(export[spec.name]) for spec in specs}
    warehouse.copy_from(export.replacing(**source_dfs), source_dfs)


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create an empty table for each declared table that doesn't exist yet."""
    for name in SPECS:
        warehouse.table(name).create_if_missing()


def load_seeds(warehouse: Warehouse, csv_paths: Mapping[str, str]) -> None:
    """Create or replace lookup tables from seed CSV files, keyed by table name. All are parsed before any write."""
    spark = warehouse.spark
    parsed_dfs = run_concurrently(
        spark, lambda name: read_csv(spark, csv_paths[name], SPECS[name]), csv_paths
    )
    seeds = dict(zip(csv_paths, parsed_dfs, strict=True))
    warehouse.copy_from(Sources(seeds.__getitem__), seeds)


def describe_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Return row, null and true counts for each column of the stored tables, scanning each table once."""

    def column_stats_sql(spec: TableSpec, column: Field) -> str:
        name = quoted(column.name)
        return f"""named_struct(
            'table_name', {literal(spec.name)}, 'column_name', {literal(column.name)}, 'is_required', {column.required},
            'row_count', count(*), 'null_count', count(*) - count({name}),
            'true_count', {f"count_if({name})" if column.type == BOOLEAN else "bigint(NULL)"})"""

    return union_all(
        warehouse.table(spec.name)
        .read()
        .selectExpr(
            f"array({', '.join(column_stats_sql(spec, column) for column in spec.fields)}) AS measures"
        )
        .selectExpr("inline(measures)")
        for spec in specs
    )


def unpivot_stored_values(
    warehouse: Warehouse, table_names: Iterable[str]
) -> DataFrame:
    """Unpivot tables for comparison: one row per non-null, non-id value, with one value column per data type."""

    def stack_entry_sql(column: Field) -> str:
        column_type = (
            "bigint" if column.type == SECONDS_OF_DAY else column.type.simpleString()
        )
        value = quoted(column.name)
        casts = (
            f"CAST({value if dtype == column_type else 'NULL'} AS {dtype})"
            for dtype in VALUE_COLUMNS.values()
        )
        return f"{literal(column.name)}, {', '.join(casts)}"

    def unpivot_table(name: str) -> DataFrame:
        entries = [
            stack_entry_sql(column)
            for column in SPECS[name].fields
            if column.name != "id"
        ]
        stack_sql = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, {', '.join(VALUE_COLUMNS)})"
        return (
            warehouse.table(name)
            .read()
            .selectExpr(f"{literal(name)} AS target_table", "id", stack_sql)
        )

    return union_all(map(unpivot_table, table_names)).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in VALUE_COLUMNS)
    )


def holiday_calendar(warehouse: Warehouse) -> DataFrame:
    """Left join each city's bounding box to its holidays. A city without holidays appears once."""
    return (
        warehouse.table("city_boxes")
        .read()
        .join(warehouse.table("holidays").read(), "city", "left")
    )
