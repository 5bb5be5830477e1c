"""Top-N rows per key and global row numbering, without a window over a whole table or a whole hot key."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns, quoted
from stopwise.runtime.scratch import checkpoint_partitions

QUANTILE_SAMPLE_SHARE = 0.02

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given SQL order.

    Spark applies the limit in every task before it shuffles, so a hot key sends only ``count`` rows per task.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.select("*", *named_columns(_place=row_number_sql))
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def sort_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally, nulls first, into range partitions that stay balanced even with many duplicates.

    Ties are salted with the source partition id, which is stable across task retries.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    partitioned = df.selectExpr(
        "*", "spark_partition_id() AS _origin"
    ).repartitionByRange(*partition_args, *order_by, "_origin")
    return partitioned.drop("_origin").sortWithinPartitions(*order_by)


def sort_by_quantiles(
    df: DataFrame, order_by: Sequence[str], reference_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Sort like ``sort_by_range``, but without computing ``df`` a second time to find the partition boundaries.

    The boundaries are quantiles of the first sort column, which must be numeric, in ``reference_df``. That DataFrame
    should have a similar distribution and be cheap to read. Boundaries only affect partitioning. Falls back to
    ``sort_by_range`` if a single value fills a partition.
    """
    sort_key = named_columns(
        _lead=f"nvl(double({quoted(order_by[0])}), double('-inf'))"
    )
    probabilities = [index / num_partitions for index in range(1, num_partitions)]
    boundaries = (
        reference_df.select(*sort_key)
        .sample(QUANTILE_SAMPLE_SHARE, seed=0)
        .approxQuantile("_lead", probabilities, 0.05 / num_partitions)
    )
    splits = [-math.inf, *boundaries, math.inf]
    if not boundaries or len(set(splits)) < len(splits):
        return sort_by_range(df, order_by, num_partitions)
    bucketed = Bucketizer(
        splits=splits, inputCol="_lead", outputCol="_range"
    ).transform(df.select("*", *sort_key))
    partitioned = bucketed.drop("_lead").repartitionById(
        num_partitions, bucketed["_range"].cast("int")
    )
    return partitioned.drop("_range").sortWithinPartitions(*order_by)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, nulls first. The result is sorted by row number.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding partitions.
    """
    position_cols = named_columns(
        _range="spark_partition_id()", _row="monotonically_increasing_id()"
    )
    partitioned = checkpoint_partitions(
        sort_by_range(df, order_by).select("*", *position_cols)
    )
    row_number_sql = f"{_partition_offset_sql(partitioned, '1')} + (_row & {_POSITION_MASK}) + {start}"
    return partitioned.select(
        *named_columns(**{output_col: row_number_sql}), *df.columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: str, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``weight`` over all preceding rows in the global order."""
    partitioned = checkpoint_partitions(
        df.repartitionByRange(*order_by).select(
            "*", *named_columns(_range="spark_partition_id()")
        )
    )
    running_sum_sql = f"sum({weight}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return partitioned.select(
        *df.columns,
        *named_columns(
            **{
                output_col: f"{_partition_offset_sql(partitioned, weight)} + {running_sum_sql} - {weight}"
            }
        ),
    )


def _partition_offset_sql(partitioned: DataFrame, weight: str) -> str:
    """Return SQL for the total weight of all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(
        partitioned.groupBy("_range")
        .agg(*named_columns(total=f"sum({weight})"))
        .collect()
    )
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    return f"from_json('{json.dumps(offsets)}', 'ARRAY<BIGINT>')[_range]"
