"""Incrementally refresh a parsed table from a directory tree of log files.

The store tracks each file's length and content digest. A changed file counts as grown if its
previous content is still a prefix, and as replaced otherwise. Parsed lines are append-only, and
each file's state row determines which of them are current. Both tables are published atomically,
so an interrupted refresh leaves the parsed table unchanged.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from logmill.functions.paths import has_suffix
from logmill.operators.parsing import PARSED_SCHEMA
from logmill.plans.preprocess import parse_training_logs
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.runtime.task_files import Folder, resolve_folder
from logmill.sources.folders import (
    RANGE_BYTES,
    split_byte_ranges,
    list_files,
    iter_open_files,
    plan_read_tasks,
)
from logmill.sources.log_tree import PLAIN_AND_GZIP_LOGS, read_log_files
from logmill.sources.store import MAX_LAYERS, Store
from logmill.sources.tables import CORPUS_LINES, Table

NEW = "new"
GROWN = "grown"
REPLACED = "replaced"
DELETED = "deleted"
UNCHANGED = "unchanged"

# ``known_lines`` need no reparsing. ``first_run`` and ``last_run`` span the runs that read the file.
LOG_FILES = Table(
    "log_files",
    "file_path string, arrived_at timestamp_ntz, length long, digest long, known_lines long, "
    "first_run long, last_run long",
    ("file_path",),
)
PARSED_LINES = Table(
    "parsed_lines",
    f"{PARSED_SCHEMA}, parsed_in long, finished boolean",
    CORPUS_LINES.key,
)

_LAST_RUN = "last refresh"
# Chunk size for hashing. Do not change it: stored digests depend on this value.
_DIGEST_BYTES = 4 << 20


def refresh_log_tree(
    folder: str, store: Store, year: int | None = None, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Refresh the store's parsed table from the plain and gzipped logs in ``folder``.

    Returns the ``status`` of each ``source_file``: new, grown, replaced, deleted or unchanged.
    Files with the same length and timestamp as before are not opened. If that applies to every
    file, nothing is written. Use ``read_parsed_table`` to read the refreshed table.
    """
    changes, modified_count = materialize_with_count(
        _detect_file_changes(folder, store), ~col("untouched")
    )
    if modified_count:
        _apply_file_changes(changes, folder, store, year, range_bytes)
    return changes.select(col("file_path").alias("source_file"), "status")


def read_parsed_table(store: Store) -> DataFrame:
    """Read the parsed lines as of the last refresh, each with the run that parsed it."""
    runs = store.read(LOG_FILES).selectExpr(
        "file_path AS source_file", "first_run", "last_run"
    )
    lines = store.read(PARSED_LINES).join(runs, "source_file")
    current = lines.filter(
        "parsed_in >= first_run AND (finished OR parsed_in = last_run)"
    )
    return current.drop("first_run", "last_run")


def _detect_file_changes(folder: str, store: Store) -> DataFrame:
    """Return the ``status``, ``digest`` and ``old`` state of each file in the folder or store."""
    listing = list_files(store.spark, folder, recursive=True)
    logs = listing.filter(has_suffix("file_path", *PLAIN_AND_GZIP_LOGS))
    stored = store.read(LOG_FILES).select("file_path", struct("*").alias("old"))
    is_unmodified = expr("length <=> old.length AND arrived_at <=> old.arrived_at")
    joined = materialize(
        logs.join(stored, "file_path", "full").withColumn("untouched", is_unmodified)
    )

    candidates = joined.filter("length IS NOT NULL AND NOT untouched")
    candidates = candidates.selectExpr(
        "file_path", "length", "nvl(old.length, 0) AS old_length"
    )
    digest_partition = partial(_digest_ranges, resolve_folder(store.spark, folder))
    digests = (
        split_byte_ranges(candidates, _DIGEST_BYTES)
        .repartition(plan_read_tasks(candidates)[0])
        .mapInArrow(digest_partition, "file_path string, digest long, old_part long")
        .groupBy("file_path")
        .agg(bit_xor("digest").alias("digest"), bit_xor("old_part").alias("old_part"))
    )
    status = (
        when(isnull("old"), NEW)
        .when(isnull("length"), DELETED)
        .when(expr("length < old.length OR old_part != old.digest"), REPLACED)
        .when(expr("length > old.length"), GROWN)
        .otherwise(UNCHANGED)
    )
    compared = joined.join(digests, "file_path", "left")
    return compared.withColumns(
        {"status": status, "digest": coalesce("digest", "old.digest")}
    )


def _digest_ranges(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield digests of each byte range and of its portion within the file's previous length."""

    def hash_chunk(content: bytes, start: int) -> int:
        digest = hashlib.sha256(start.to_bytes(8) + content).digest()
        return int.from_bytes(digest[:8], signed=True) if content else 0

    for file, chunk in iter_open_files(folder, batches):
        content = file.read_at(chunk["stop"] - chunk["start"], start := chunk["start"])
        prefix = content[: max(chunk["old_length"] - start, 0)]
        digests = {
            "digest": [hash_chunk(content, start)],
            "old_part": [hash_chunk(prefix, start)],
        }
        yield pa.record_batch({"file_path": [chunk["file_path"]], **digests})


def _apply_file_changes(
    changes: DataFrame, folder: str, store: Store, year: int | None, range_bytes: int
) -> None:
    version = store.begin()
    run_id = int(store.note(_LAST_RUN) or 0) + 1
    status = col("status")
    can_resume = status.isin(GROWN, UNCHANGED)
    current_files = changes.filter(status != DELETED).withColumns(
        {
            "known_lines": when(can_resume, col("old.known_lines")).otherwise(0),
            "first_run": when(can_resume, col("old.first_run")).otherwise(run_id),
            "last_run": when(status == UNCHANGED, col("old.last_run")).otherwise(
                run_id
            ),
        }
    )
    to_read = current_files.filter(status != UNCHANGED).select(
        "file_path", "length", "known_lines"
    )
    parsed = parse_training_logs(
        read_log_files(to_read, folder, range_bytes), year, ["finished"]
    )
    store.write(
        version, append={PARSED_LINES: parsed.withColumn("parsed_in", lit(run_id))}
    )

    by_file = store.read_changes(PARSED_LINES, version).groupBy(
        expr("source_file AS file_path")
    )
    line_offsets = by_file.agg(expr("max(line_no - int(NOT finished)) AS reached"))
    file_state = current_files.join(line_offsets, "file_path", "left")
    file_state = file_state.withColumn(
        "known_lines", coalesce("reached", "known_lines")
    )
    store.write(version, snapshot={LOG_FILES: file_state})
    version.notes[_LAST_RUN] = str(run_id)
    store.publish(version)
    if run_id % MAX_LAYERS == 0:
        store.commit(snapshot={PARSED_LINES: read_parsed_table(store)})
