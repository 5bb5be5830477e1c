"""Table specs: column types and descriptions, not-null constraints, defaults, keys and file layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stopwise.errors import ConstraintError, SchemaError
from stopwise.functions.expressions import literal, named_columns, quoted
from stopwise.operators.ranking import sort_by_quantiles, sort_by_range
from stopwise.runtime.session import BYTES_PER_TASK, input_bytes, task_count

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DATETIME = TimestampNTZType()
DOUBLE = DoubleType()
STRING = StringType()
SECONDS_OF_DAY = IntegerType()

# Below this total input size, reading the data twice is faster than running a separate job to compute quantiles.
QUANTILE_BYTES = 16 << 20
FILE_BYTES_PER_RANGE = 32 << 20

_REQUIRED_NULL_MESSAGE = "is required but null"


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` rejects nulls; ``default`` fills them during the initial load."""

    name: str
    type: DataType
    description: str
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class Layout:
    """The partitioning and clustering of a table's data files.

    Attributes:
        day_partition: The name of the date partition column and the timestamp column it is derived from.
        cluster_by: Columns to range-partition and sort files by, enabling data skipping on read. If empty, files
            are clustered by the table's key.
    """

    day_partition: tuple[str, str] | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns, which are stored only in directory names."""
        return [self.day_partition[0]] if self.day_partition else []

    def arrange(
        self, df: DataFrame, key: Iterable[str], reference_df: DataFrame | None = None
    ) -> DataFrame:
        """Range-partition and sort rows according to this layout.

        The table's key is appended to the sort columns so that skewed dates or cluster values are also split.
        ``reference_df`` is a scan of roughly the same rows, used to estimate range boundaries so that a large ``df``
        is evaluated only once.
        """
        if self.day_partition:
            date_column, timestamp_column = self.day_partition
            num_partitions = task_count(
                df.sparkSession, input_bytes(df), BYTES_PER_TASK
            )
            dated_df = df.select(
                "*",
                *named_columns(**{date_column: f"date({quoted(timestamp_column)})"}),
            )
            return sort_by_range(dated_df, [date_column, *key], num_partitions)
        sort_keys = [*self.cluster_by, *key]
        can_use_quantiles = (
            reference_df is not None
            and sort_keys
            and df.schema[sort_keys[0]].dataType == BIGINT
        )
        if can_use_quantiles and (size := input_bytes(reference_df)) >= QUANTILE_BYTES:
            return sort_by_quantiles(
                df,
                sort_keys,
                reference_df,
                task_count(df.sparkSession, size, FILE_BYTES_PER_RANGE),
            )
        return sort_by_range(df, sort_keys) if sort_keys else df


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``key`` is the merge key; it is validated on request but not enforced."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema, with field descriptions as column comments."""
        return StructType(
            [
                StructField(
                    field.name,
                    field.type,
                    not field.required,
                    {"comment": field.description},
                )
                for field in self.fields
            ]
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, or raise ``SchemaError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')} but should be {field.type.simpleString()}"
            for field in self.fields
            if actual_types.get(field.name) != field.type.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema, select the declared columns by name and attach their comments."""
        return self.verify(df).to(self.schema.toNullable())

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the declared columns, filling nulls with their defaults."""
        expressions = {
            field.name: (
                quoted(field.name)
                if field.default is None
                else f"coalesce({quoted(field.name)}, {literal(field.default)})"
            )
            for field in self.fields
        }
        return self.verify(df).select(*named_columns(**expressions))

    def guarded(self, df: DataFrame) -> DataFrame:
        """Add lazily evaluated not-null assertions to the required columns; see ``reporting_missing_values``."""
        error_messages = {
            name: literal(f"{self.name}.{name} {_REQUIRED_NULL_MESSAGE}")
            for name in self.required
        }
        return df.withColumns(
            {
                name: F.expr(f"coalesce({quoted(name)}, raise_error({msg}))")
                for name, msg in error_messages.items()
            }
        )


@contextmanager
def reporting_missing_values() -> Iterator[None]:
    """Re-raise task failures from the not-null assertions in ``TableSpec.guarded`` as ``ConstraintError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if violation := re.search(rf"\w+\.\w+ {_REQUIRED_NULL_MESSAGE}", str(exc)):
            raise ConstraintError(violation.group()) from exc
        raise


ID = Field("id", BIGINT, "Identifier, shared with the upstream row.", required=True)


def created_at_field(name: str) -> Field:
    """Return a field for the upstream row's creation timestamp."""
    return Field(name, DATETIME, "When the row was made upstream.")


def changed(name: str) -> Field:
    """Return a field for the upstream row's last-modified timestamp."""
    return Field(name, DATETIME, "When the row was last edited upstream.")


DELETED_AT = Field(
    "deleted_at", DATETIME, "When the row was withdrawn; null while it is in force."
)
