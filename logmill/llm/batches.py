"""Helpers for running NumPy code over DataFrame text columns in size-bounded batches."""

import ctypes
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from logmill.llm.strings import Strings, chunk_by_size

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a small off-heap memory footprint.

    Unless a batch size is already configured, it is set well below Spark's 64 MB default because
    the JVM and Python each hold several copies of a batch. Python workers are reused across tasks,
    so freed memory is released to the OS when each task ends.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return rows.mapInArrow(run_and_release_memory, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    text_col: str | int,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, Strings]]:
    """Yield ``(chunk, texts)`` pairs of about ``chunk_bytes`` of text, split on row boundaries."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(sizes, chunk_bytes):
            chunk = batch[row_slice]
            yield chunk, Strings.of(chunk.column(text_col))


def rename_columns_by_position(rows: DataFrame, column: str) -> tuple[DataFrame, str]:
    """Return ``rows`` with positional column names, along with the new name of ``column``.

    Input names may collide with internal columns, be duplicated, or contain special characters.
    """
    names = [f"_{i}" for i in range(len(rows.columns))]
    return (
        rows.toDF(*names),
        names[[name.lower() for name in rows.columns].index(column.lower())],
    )


def with_computed_columns(
    rows: DataFrame,
    source_col: str,
    added_schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``added_schema`` by applying ``compute`` to ``source_col``.

    ``source_col`` holds strings or arrays, and ``compute`` receives about ``chunk_size`` bytes or
    elements per call. Existing columns with the same names are replaced. No shuffle is needed.
    """
    fields = StructType.fromDDL(added_schema).fields
    arrow_types = [to_arrow_type(field.dataType) for field in fields]
    added_names = {field.name.lower() for field in fields}
    retained_indices = [
        i for i, name in enumerate(rows.columns) if name.lower() not in added_names
    ]
    renamed_df, renamed_source_col = rename_columns_by_position(rows, source_col)
    schema = StructType([*(renamed_df.schema[i] for i in retained_indices), *fields])
    names = schema.names

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            values = batch.column(renamed_source_col)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for row_slice in chunk_by_size(
                length_fn(values).fill_null(0).to_numpy(), chunk_size
            ):
                computed = zip(compute(values[row_slice]), arrow_types, strict=True)
                columns = [batch.column(i)[row_slice] for i in retained_indices]
                columns += [
                    pa.array(column, arrow_type) for column, arrow_type in computed
                ]
                yield pa.record_batch(columns, names)

    result_names = [
        *(rows.columns[i] for i in retained_indices),
        *(field.name for field in fields),
    ]
    return map_batches(renamed_df, append_columns, schema).toDF(*result_names)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("digest"))


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return rows.select(column).schema[0].dataType.simpleString()


def count_text_bytes(rows: DataFrame, text_col: str) -> int:
    """Return the total size of ``text_col`` in UTF-8 bytes."""
    return rows.agg(F.sum(octet_length(text_col))).first()[0] or 0


def part_count(rows: DataFrame, total_size: int, target_size: int) -> int:
    """Return the number of ``target_size`` partitions needed, with at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / target_size),
    )


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric array into one binary value so it is shuffled as opaque bytes."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return Strings(data, offsets * values.itemsize).arrow().cast(pa.binary())


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_arrays`` into its original values and offsets."""
    packed = Strings.of(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize
