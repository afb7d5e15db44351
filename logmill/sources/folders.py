"""Distributed file listing, and splitting of files into byte ranges for parallel reads."""

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnull, least, lit, sequence

from logmill.runtime import files
from logmill.runtime.scratch import materialize_with_count
from logmill.runtime.task_files import (
    FileEntry,
    Folder,
    resolve_folder,
    decode_file_name,
)

LISTING_SCHEMA = "file_path string, arrived_at timestamp_ntz, length long"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "arrived_at": pa.timestamp("us"), "length": pa.int64()}
)

# Size of one byte range and target total bytes per task. Tasks load one range at a time.
RANGE_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes readable in the same time.
_OPEN_COST_BYTES = 1 << 16
# Maximum number of discovered paths a task visits before deferring the rest to other tasks.
ENTRIES_PER_TASK = 10_000
_SEARCH_BYTES = 1 << 16

LINE_FEED = re.compile(rb"\n")
ANY_LINE_END = re.compile(rb"\n|\r(?=[^\n])")


def list_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """List all files in ``folder`` as ``LISTING_SCHEMA`` rows, including hidden and empty files.

    ``file_path`` is relative to the folder, with non-UTF-8 bytes escaped as ``\\xNN``, and
    ``arrived_at`` is the modification time in UTC. Files deleted during the listing are skipped.

    Tasks perform the listing and stream it into a table. Paths beyond a task's limit are deferred
    to the next pass, which repartitions them across all tasks. As a result, neither a flat folder
    with millions of files nor a wide directory tree is ever held in memory.
    """
    files.require_exists(spark, folder)
    walk = partial(
        _walk_paths, resolve_folder(spark, folder), recursive, entries_per_task
    )
    is_pending = isnull("length")
    pending = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    listings = []
    while True:
        entries, pending_count = materialize_with_count(
            pending.mapInArrow(walk, LISTING_SCHEMA), is_pending
        )
        listings.append(entries.filter(~is_pending))
        if not pending_count:
            return reduce(DataFrame.union, listings)
        num_tasks = max(
            spark.sparkContext.defaultParallelism, pending_count // ENTRIES_PER_TASK
        )
        pending = entries.filter(is_pending).select("file_path").repartition(num_tasks)


def list_data_files(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the listing and root folder for a file or directory ``path``.

    Directories are listed recursively, skipping names that start with ``_`` or ``.`` as Spark does.
    """
    fs, hadoop_path = files.resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        listing = list_files(spark, path, recursive=True).select("file_path", "length")
        return listing.filter(~col("file_path").rlike("(^|/)[_.]")), path
    name = lit(decode_file_name(hadoop_path.getName().encode())).alias("file_path")
    length = lit(status.getLen()).cast("long").alias("length")
    single_file_listing = spark.range(1, numPartitions=1).select(name, length)
    return single_file_listing, status.getPath().getParent().toString()


def split_byte_ranges(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Split each listed file into one or more byte ranges with ``start`` and ``stop`` offsets."""
    last_offset = greatest(col("length") - 1, lit(0))
    starts = explode(sequence(lit(0).cast("long"), last_offset, lit(range_bytes)))
    stop = least(col("start") + range_bytes, "length")
    return listing.withColumn("start", starts).withColumn("stop", stop)


def plan_read_tasks(listing: DataFrame) -> tuple[int, int]:
    """Return the number of tasks for reading the listed files, and the largest file size."""
    total_cost, max_size = listing.agg(
        F.sum(col("length") + _OPEN_COST_BYTES), F.max("length")
    ).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil((total_cost or 0) / _TASK_BYTES)), max_size or 0


def iter_open_files(
    folder: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.NativeFile, dict]]:
    """Open each row's ``file_path`` in a task and yield ``(file, row)``, closing it on advance."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with folder.read(row["file_path"]) as file:
            yield file, row


def read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int, line_end: re.Pattern
) -> bytes:
    """Read the lines that start within a byte range. Each line starts in exactly one range."""
    read_start, read_stop = (
        find_next_line_start(file, offset, line_end) for offset in (start, stop)
    )
    return file.read_at(read_stop - read_start, read_start)


def find_next_line_start(file: pa.NativeFile, offset: int, line_end: re.Pattern) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for search_start in range(offset - 1, file.size(), _SEARCH_BYTES):
        if match := line_end.search(file.read_at(_SEARCH_BYTES + 1, search_start)):
            return search_start + match.end()
    return file.size()


def _walk_paths(
    folder: Folder, recursive: bool, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the files at or under the input paths. Rows with a null length are unvisited paths."""

    def iter_entries(budget: int) -> Iterator[FileEntry]:
        for batch in batches:
            pending = deque(batch["file_path"].to_pylist())
            while pending:
                path = pending.popleft()
                for entry in folder.look_at(path, into_folders=recursive or not path):
                    if entry.length is None and (budget := budget - 1) >= 0:
                        pending.append(entry.path)
                    else:
                        yield entry

    for entries in batched(iter_entries(budget), ENTRIES_PER_TASK):
        yield pa.record_batch(
            list(zip(*entries, strict=True)), schema=_LISTING_ARROW_SCHEMA
        )
