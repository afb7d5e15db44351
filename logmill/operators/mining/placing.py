"""Assign sorted texts to clusters within each leaf. This is the only mining step run in Python.

Input rows have these internal columns:

- ``_leaf`` and ``_slice``: the grouping key, with one ``Leaf`` per group; ``_slice`` is null for
  leaves that are not split;
- ``_text`` and ``_threshold``: the text to cluster and the similarity threshold;
- ``_saved_id``: set on templates from a saved catalog, which sort before all lines;
- ``_position``: the sort key for lines;
- ``_own``: false on rows that are only replayed to rebuild leaf state and are not returned.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    concat_ws,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from logmill.operators.mining.leaf import FOUNDED, Leaf, ClusterAssignment, split


def place_texts(
    rows: DataFrame, passthrough_cols: list[str], partitions: int
) -> DataFrame:
    """Return ``passthrough_cols`` and the cluster assignment for each row where ``_own`` is true.

    A cluster is identified by ``_saved_id``, or else by ``_founder``, the position of its first
    line. Only the internal columns are serialized to Python; all others stay in the JVM.
    """
    udf_cols = ["_task", "_text", "_threshold", "_saved_id", "_position", "_own"]
    result_schema = (
        StructType()
        .add("_saved_id", LongType())
        .add("_founder", rows.schema["_position"].dataType)
        .add("cluster_template", StringType())
        .add("similarity", DoubleType())
        .add("change", StringType())
    )
    # The UDF is stateful, so mark it nondeterministic to prevent filter pushdown and reordering.
    assign_udf = arrow_udf(
        _assign_batches, result_schema.toNullable()
    ).asNondeterministic()
    # Distribute the equally sized slices round-robin, since hash collisions would cause skew.
    partition_id = pmod(F.hash("_leaf"), lit(partitions)) + coalesce("_slice", lit(0))
    return (
        rows.repartitionById(partitions, partition_id)
        .withColumn("_task", concat_ws("\n", "_slice", "_leaf"))
        .select(*dict.fromkeys([*passthrough_cols, *udf_cols]))
        .sortWithinPartitions("_task", asc_nulls_last("_saved_id"), "_position")
        .withColumn("_outcome", assign_udf(struct(*udf_cols)))
        .filter("_own")
        .select(*passthrough_cols, "_outcome.*")
    )


def split_by_task(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each ``_task`` in a sorted batch together with its contiguous rows."""
    runs = pc.run_end_encode(batch["_task"])
    start = 0
    for task, end in zip(
        runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
    ):
        yield task, batch[start:end]
        start = end


def _assign_batches(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_task, leaf = None, None
    for batch in map(pa.RecordBatch.from_struct_array, rows):
        assignments: list[ClusterAssignment] = []
        for task, task_batch in split_by_task(batch):
            texts = task_batch["_text"].fill_null("").to_numpy(zero_copy_only=False)
            if task != current_task:
                current_task = task
                leaf = Leaf(len(split(texts[0])), task_batch["_threshold"][0].as_py())
            saved_ids = task_batch["_saved_id"].drop_null().to_pylist()
            assignments += map(leaf.add, texts, saved_ids)
            assignments += map(leaf.place, texts[len(saved_ids) :])
        yield pa.record_batch(
            _assignments_to_columns(assignments, batch["_position"])
        ).to_struct_array()


def _assignments_to_columns(
    assignments: list[ClusterAssignment], positions: pa.Array
) -> dict[str, pa.Array]:
    """Convert assignments to Arrow columns and set ``founder`` on newly created clusters.

    Most rows share a few assignments, so each distinct one is converted once and expanded by index.
    """
    assignment_rows = dict(zip(assignments, range(len(assignments)), strict=True))
    new_cluster_rows = {
        a.cluster: row for a, row in assignment_rows.items() if a.change == FOUNDED
    }
    first_positions = positions.take(
        pa.array(new_cluster_rows.values(), pa.int32())
    ).to_pylist()
    for cluster, first_position in zip(new_cluster_rows, first_positions, strict=True):
        cluster.founder = first_position
    distinct = {
        "_saved_id": pa.array(
            [a.cluster.saved_id for a in assignment_rows], pa.int64()
        ),
        "_founder": pa.array(
            [a.cluster.founder for a in assignment_rows], positions.type
        ),
        "cluster_template": pa.array(
            [a.template for a in assignment_rows], pa.string()
        ),
        "similarity": pa.array([a.similarity for a in assignment_rows], pa.float64()),
        "change": pa.array([a.change for a in assignment_rows], pa.string()),
    }
    index_by_assignment = dict(
        zip(assignment_rows, range(len(assignment_rows)), strict=True)
    )
    indexes = pa.array(map(index_by_assignment.get, assignments), pa.int32())
    return {name: values.take(indexes) for name, values in distinct.items()}
