"""Globally ordered row numbers and running totals without a single-partition sort."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from logmill.runtime.scratch import materialize
from logmill.runtime.sizes import broadcast_if_small, join_lookup_table

ROWS_PER_RANGE = 500_000


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
    row_count: int,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add an inclusive running total column for each named expression in ``value_exprs``.

    ``order_by`` must have no ties, and ``row_count`` is the number of rows in ``df``. Summing the
    literal 1 yields row numbers. Rows are range-partitioned; each task computes its partition's
    running totals, which are then offset by the totals of all preceding partitions.
    """
    num_partitions = max(1, math.ceil(row_count / rows_per_range))
    partitioned_df = df.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(expr).over(running_window) for name, expr in value_exprs.items()
    }
    if num_partitions == 1:
        return partitioned_df.withColumns(local_totals).drop("_range")

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(partitioned_df)
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
        for name in value_exprs
    ]
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in value_exprs.items()))
        .select("_range", struct(*offset_cols).alias("_before"))
    )
    return (
        partitioned_df.withColumns(local_totals)
        .join(broadcast_if_small(offsets_df, num_partitions), "_range")
        .withColumns({name: col(name) + col("_before")[name] for name in value_exprs})
        .drop("_range", "_before")
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add 1-based row numbers within each ``group_by`` group. Large groups can span partitions."""
    numbered_df = with_running_totals(
        df, [*group_by, *order_by], {output_col: lit(1)}, row_count, rows_per_range
    )
    if not group_by:
        return numbered_df
    offsets_df = numbered_df.groupBy(*group_by).agg(
        (F.min(output_col) - 1).alias("_before")
    )
    group_row_number = (col(output_col) - col("_before")).alias(output_col)
    return join_lookup_table(numbered_df, offsets_df, list(group_by)).select(
        *df.columns, group_row_number
    )
