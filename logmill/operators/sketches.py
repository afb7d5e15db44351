"""Approximate counts for logs too large to count exactly. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

MIN_SUPPORT = 0.005
COUNT_ERROR = 0.0004


def approx_cardinality(
    df: DataFrame, group_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return exact ``lines`` and approximate distinct counts per ``group_col`` and overall.

    ``columns`` maps each output column to the input column it counts. The overall row has
    ``scope`` set to ``all`` and is computed by merging the per-group sketches.
    """
    sketches = df.groupBy(group_col).agg(
        count("*").alias("lines"),
        *(
            hll_sketch_agg(source, SKETCH_BITS).alias(name)
            for name, source in columns.items()
        ),
    )
    per_group = sketches.select(
        lit(group_col).alias("scope"),
        group_col,
        "lines",
        *(hll_sketch_estimate(n).alias(n) for n in columns),
    )
    overall = sketches.agg(
        lit("all"),
        lit(""),
        coalesce(F.sum("lines"), lit(0)),
        *(hll_sketch_estimate(hll_union_agg(name)) for name in columns),
    )
    return per_group.union(overall)


def approx_frequent(
    df: DataFrame, column: str, support: float = MIN_SUPPORT, error: float = COUNT_ERROR
) -> DataFrame:
    """Return the frequent values of ``column`` with their estimated row counts as ``lines``.

    Each estimate is off by at most ``error`` times the total row count. No value with a relative
    frequency above ``support`` is missed, and none below ``support - 2 * error`` is reported.
    """
    threshold = support - error
    # The frequent-items sketch has a maximum error of 3.5 / size, relative to the total count.
    k = math.ceil(1 / (threshold - error))
    max_tracked = math.ceil(3.5 / error)
    top_k = call_function("approx_top_k", col(column), lit(k), lit(max_tracked))
    return (
        df.agg(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top"), "total")
        .filter(col("count") >= col("total") * threshold)
        .select(col("item").alias(column), col("count").alias("lines"))
    )


def approx_growth(df: DataFrame, column: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of ``column`` for each ``day``.

    The cumulative window processes only one sketch per calendar day.
    """
    daily_sketches = df.groupBy("day").agg(
        count("*").alias("lines"), hll_sketch_agg(column, SKETCH_BITS).alias("sketch")
    )
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "day",
        "lines",
        hll_sketch_estimate("sketch").alias("day_templates"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_templates"
        ),
    )
