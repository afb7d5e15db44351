"""Split leaves that are too large for one task into contiguous, equally sized slices.

Slice boundaries are sampled, as in range partitioning, but are stored in a table. Each line is
assigned to a slice by traversing a search tree over the boundaries, with one join per level.
Neither the collected data nor the literals in the plan grow with the number of slices or leaves.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from logmill.runtime.ordering import with_row_numbers
from logmill.runtime.scratch import materialize, materialize_with_sums
from logmill.runtime.sizes import join_lookup_table

# Enough samples to keep slice sizes within a few percent of the target.
SAMPLES_PER_SLICE = 1_000

# The search tree has a fan-out of 2 ** NODE_BITS, so three levels cover two million slices.
NODE_BITS = 7


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the skewed leaves. Slices are numbered from 0 within each leaf.

    ``leaves`` holds each leaf's slice count in ``_slices``. ``starts`` holds the first
    ``_position`` of every ``_slice`` except slice 0. ``most`` is the maximum slice count per leaf.
    """

    leaves: DataFrame
    starts: DataFrame
    most: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Set ``_slice`` for rows in skewed leaves, and to null for all other rows."""
        initial_slices = self.leaves.select("_leaf", lit(0).alias("_slice"))
        df = df.drop("_slice").join(initial_slices, "_leaf", "left")
        for shift in reversed(range(0, (self.most - 1).bit_length(), NODE_BITS)):
            df = self._descend(df, 1 << shift)
        return df

    def _descend(self, df: DataFrame, stride: int) -> DataFrame:
        """Advance ``_slice`` by ``stride`` for each node boundary at or before the row."""
        slice_id = col("_slice")
        node_offset = slice_id % (stride << NODE_BITS)
        nodes = (
            self.starts.filter((slice_id % stride == 0) & (node_offset != 0))
            .groupBy("_leaf", (slice_id - node_offset).alias("_slice"))
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
        )
        df = join_lookup_table(df, nodes, ["_leaf", "_slice"]).withColumn(
            "_reached", lit(0)
        )
        for bit in reversed(range(NODE_BITS)):
            child_index = col("_reached")
            probe_index = col("_reached") + 2**bit
            should_advance = get("_cuts", probe_index - 1) <= col("_position")
            df = df.withColumn(
                "_reached", when(should_advance, probe_index).otherwise(child_index)
            )
        return df.withColumn("_slice", slice_id + stride * child_index).drop(
            "_cuts", "_reached"
        )


def compute_sample_step(slice_rows: int) -> int:
    """Return N such that one in every N texts is sampled to choose slice boundaries."""
    return max(1, slice_rows // SAMPLES_PER_SLICE)


def split_skewed_leaves(sample: DataFrame, slice_rows: int) -> Slices | None:
    """Slice the leaves whose lines plus saved clusters exceed ``slice_rows``, or return None."""
    samples_per_slice = slice_rows // compute_sample_step(slice_rows)
    sample = materialize(sample.select("_leaf", "_position", "_own"))
    leaf_sizes = sample.groupBy("_leaf").agg(
        count_if("_own").alias("lines"), count("*").alias("n")
    )
    num_slices = greatest(ceil(col("lines") / samples_per_slice), lit(1)).cast("int")
    skewed_leaves, totals = materialize_with_sums(
        leaf_sizes.filter(col("n") > samples_per_slice).withColumn(
            "_slices", num_slices
        ),
        {"leaves": lit(1), "lines": col("lines")},
    )
    if not totals["leaves"]:
        return None
    skewed_sample = sample.filter("_own").join(skewed_leaves, "_leaf")
    boundaries = (
        with_row_numbers(
            skewed_sample, "rank", ["_leaf"], ["_position"], totals["lines"]
        )
        .withColumn("_slice", expr("int((rank - 1) * _slices div lines)"))
        .filter("rank > 1 AND _slice > (rank - 2) * _slices div lines")
        .select("_leaf", "_slice", "_position")
    )
    max_slices = skewed_leaves.agg(F.max("_slices")).first()[0]
    return Slices(
        skewed_leaves.select("_leaf", "_slices"), materialize(boundaries), max_slices
    )
