"""Manually maintained city and holiday seed data, stored as CSV files or as one nested city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from stopwise.errors import ConstraintError
from stopwise.functions.expressions import quoted
from stopwise.runtime.scratch import materialize
from stopwise.sources.core_tables import CITY_BOXES
from stopwise.sources.specs import DATE, STRING, Field, TableSpec

# Match spreadsheet exports: a header row, quotes escaped by doubling, and whitespace and newlines preserved in values.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HOLIDAY_SCHEMA = StructType(
    [StructField("date", DATE), StructField("description", STRING)]
)
CITY_COORDINATES = TableSpec(
    "city_coordinates",
    "Both seeds in one table: each city's box with the list of its holidays.",
    (
        *CITY_BOXES.fields,
        Field("holidays", ArrayType(_HOLIDAY_SCHEMA), "The city's holidays."),
    ),
    key=CITY_BOXES.key,
)


def boxes_of(cities: DataFrame) -> DataFrame:
    """Select the bounding boxes from the nested city table."""
    return cities.select(*CITY_BOXES.columns)


def holidays_of(cities: DataFrame) -> DataFrame:
    """Explode the nested city table into one row per holiday, keeping duplicates."""
    return cities.selectExpr("city", "inline(array_compact(holidays))")


CITY_SEED_EXTRACTORS = {"city_boxes": boxes_of, "holidays": holidays_of}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a seed table to a new directory of CSV files for manual editing."""
    df.write.options(**CSV_DIALECT, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a seed table from CSV using its declared schema.

    Empty optional strings are read as null. Any malformed record raises ``ConstraintError``.
    """
    reader = spark.read.options(
        **CSV_DIALECT, enforceSchema="false", columnNameOfCorruptRecord="_malformed"
    )
    records = materialize(
        reader.schema(spec.schema.add("_malformed", STRING)).csv(path), "seed"
    )
    if malformed := records.filter("_malformed IS NOT NULL").first():
        raise ConstraintError(
            f"{spec.name}: malformed record {malformed['_malformed']!r} in {path}"
        )
    required_string_columns = [
        field.name for field in spec.fields if field.required and field.type == STRING
    ]
    return records.select(*map(quoted, spec.columns)).fillna(
        "", required_string_columns
    )
