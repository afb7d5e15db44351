"""Skew-tolerant row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from logmill.llm.batches import part_count
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.runtime.sizes import broadcast_if_small

ROWS_PER_RANGE = 250_000


def compute_ranks_and_sizes(
    rows: DataFrame, group_col: str, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based ``rank`` within their group, and each group's ``size``.

    ``rows`` is evaluated once. It is range-partitioned evenly regardless of group boundaries, and
    a group's ranks in each partition are offset by its row count in the preceding partitions. Null
    keys form their own group, and tied rows get consecutive ranks.
    """
    input_df, count = materialize_with_count(
        rows.withColumn("_place", monotonically_increasing_id())
    )
    sort_cols = [group_col, *order, "_place"]
    sorted_df = materialize(
        input_df.repartitionByRange(part_count(rows, count, ROWS_PER_RANGE), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_place", monotonically_increasing_id())
        .withColumn("_stretch", struct(group_col, spark_partition_id().alias("range")))
    )
    range_stats = sorted_df.groupBy("_stretch").agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(f"_stretch.{group_col}").orderBy("first")
    )
    range_stats, count = materialize_with_count(
        range_stats.withColumn("_shift", running_total - col("size") - col("first"))
    )
    offsets = broadcast_if_small(range_stats.select("_stretch", "_shift"), count)
    rank = expr("_place + _shift").alias("rank")
    return (
        sorted_df.join(offsets, "_stretch").select(*rows.columns, rank),
        range_stats.groupBy(f"_stretch.{group_col}").agg(F.sum("size").alias("size")),
    )
