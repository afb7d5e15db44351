"""Write CSV files partitioned by group to a local or mounted disk.

Without its native library, Hadoop spawns a process for every local file and folder it creates,
and the driver then moves the folders sequentially. With one group per job or log file, this takes
longer than writing the rows. Instead, Spark formats the records and tasks write the files directly.
"""

import gzip
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logmill.functions.paths import safe_folder_name_py
from logmill.runtime.session import freeing_shuffles

# Spark's partition name for null or empty values.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_groups(
    records: DataFrame,
    output_dir: Path,
    header: bytes,
    rows_per_file: int,
    compress: bool,
) -> None:
    """Write each ``record`` to a staging directory, then rename it to the new ``output_dir``.

    A new file starts when the binary ``group`` column changes or ``position`` decreases, so every
    file is sorted. Sorted input partitions produce the fewest files.
    """
    staging_dir = output_dir.with_name(f"_draft-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)
    write = partial(_write_parts, staging_dir, header, rows_per_file, compress)
    with freeing_shuffles(records.sparkSession):
        records.mapInArrow(write, "part string").write.format("noop").mode(
            "append"
        ).save()
    (staging_dir / "_SUCCESS").touch()
    staging_dir.rename(output_dir)


def _write_parts(
    root: Path,
    header: bytes,
    rows_per_file: int,
    compress: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a task's part files, using deterministic names so that retries are idempotent."""
    context = TaskContext.get()
    temp_path = root / f"_attempt-{context.taskAttemptId()}"
    opener, suffix = (
        (partial(gzip.open, compresslevel=1), "csv.gz") if compress else (open, "csv")
    )
    for (group, file_index), chunks in groupby(
        _pieces(batches, rows_per_file), itemgetter(0)
    ):
        with opener(temp_path, "wb") as file:
            file.write(header)
            file.writelines(content for _, content in chunks)
        partition_dir = (
            root / f"name={safe_folder_name_py(group) or _DEFAULT_PARTITION_NAME}"
        )
        partition_dir.mkdir(exist_ok=True)
        part_path = (
            partition_dir
            / f"part-{context.partitionId():05d}-{file_index:05d}.{suffix}"
        )
        # A killed task attempt may see truncated input, so keep the larger file.
        if part_path.exists() and part_path.stat().st_size > temp_path.stat().st_size:
            temp_path.unlink()
        else:
            temp_path.replace(part_path)
        yield pa.record_batch({"part": [part_path.name]})


def _pieces(batches: Iterator[pa.RecordBatch], rows_per_file: int) -> Iterator[tuple]:
    """Yield buffers of consecutive records, keyed by ``(group, file_index)``."""
    file_counts: Counter[bytes | None] = Counter()
    current_group = None
    last_position = -np.inf
    remaining_capacity = 0
    for batch in batches:
        positions = batch["position"].to_numpy(zero_copy_only=False)
        start = 0
        order_breaks = np.flatnonzero(positions[1:] < positions[:-1]) + 1
        separator = pa.scalar("", batch["record"].type)
        for end in np.union1d(
            pc.run_end_encode(batch["group"]).run_ends, order_breaks
        ).tolist():
            group = batch["group"][start].as_py()
            if group != current_group or positions[start] < last_position:
                remaining_capacity = 0
            current_group = group
            last_position = positions[end - 1]
            while start < end:
                if not remaining_capacity:
                    file_counts[group] += 1
                    remaining_capacity = rows_per_file
                stop = min(end, start + remaining_capacity)
                records = pa.ListArray.from_arrays([start, stop], batch["record"])
                yield (group, file_counts[group] - 1), pc.binary_join(
                    records, separator
                )[0].as_buffer()
                start, remaining_capacity = stop, remaining_capacity - (stop - start)
