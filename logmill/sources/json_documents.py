"""Parallel reads and writes of files containing a single JSON object or array.

A byte range alone does not reveal whether it starts inside a string, or at what nesting depth.
However, its quote parity and depth change can be computed for both initial quote states. Prefix
sums over the ranges then give each range its actual state, from which its task finds the next
top-level comma. The text between two such commas is wrapped in brackets to form a small standalone
document.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logmill.runtime import files
from logmill.runtime.scratch import short_lived_tables, table_path
from logmill.runtime.task_files import Folder, resolve_folder
from logmill.sources.folders import (
    RANGE_BYTES,
    split_byte_ranges,
    list_data_files,
    iter_open_files,
    plan_read_tasks,
)

_DEPTH_STEPS = np.zeros(256, np.int8)
_DEPTH_STEPS[list(b"[{")], _DEPTH_STEPS[list(b"]}")] = 1, -1
_SEARCH_BYTES = 1 << 14
_JSON_SPACE = b" \t\r\n"


@dataclass(frozen=True)
class Brackets:
    """The opening and closing delimiters around a JSON document's members."""

    opening: str
    closing: str


OBJECT = Brackets("{", "}")
ARRAY = Brackets("[", "]")


def read_json_chunks(
    spark: SparkSession, path: str, brackets: Brackets, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a JSON file, or a folder of them, as chunks of ``file_name, piece, json_text``.

    Ordered by ``piece``, the chunks contain each member of the file intact and exactly once. A file
    is a valid document enclosed in ``brackets`` if and only if all its chunks are. A null
    ``json_text`` marks an invalid chunk.
    """
    listing, root = list_data_files(spark, path)
    folder, (num_tasks, max_size) = resolve_folder(spark, root), plan_read_tasks(
        listing
    )
    ranges = split_byte_ranges(listing, range_bytes)
    if max_size > range_bytes:
        schema = f"{ranges.schema.toNullable().toDDL()}, quotes long, rises array<long>"
        summaries = ranges.repartition(num_tasks).mapInArrow(
            partial(_summarise_ranges, folder), schema
        )
        window = Window.partitionBy("file_path").orderBy("start")
        ranges = (
            summaries.withColumn(
                "quotes_before", F.sum("quotes").over(window) - col("quotes")
            )
            .withColumn("rise", expr("rises[int(quotes_before % 2)]"))
            .withColumn("depth", F.sum("rise").over(window) - col("rise"))
        )
    schema = "file_name string, piece long, json_text string"
    return ranges.repartition(num_tasks).mapInArrow(
        partial(_split_into_chunks, folder, brackets), schema
    )


def write_document(members: DataFrame, path: str, brackets: Brackets) -> None:
    """Write a single column of JSON members to a new file, in order and enclosed in ``brackets``.

    Tasks write part files, which are streamed into one temporary file. That file is renamed to
    ``path`` only once it is complete.
    """
    spark = members.sparkSession
    folder, _, name = str(path).rpartition("/")
    temp_path = files.join(folder or ".", f".{name}.{uuid.uuid4().hex}")
    with short_lived_tables(spark):
        members.toDF("member").selectExpr("',' || member").write.text(
            parts_dir := table_path(spark)
        )
        files.concatenate(
            spark,
            parts_dir,
            temp_path,
            f"{brackets.opening}\n ",
            brackets.closing,
            skip=1,
        )
    files.rename_to_new(spark, temp_path, path)


def _read_with_quote_parity(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a range's bytes and the running parity of unescaped quotes at each byte."""
    prefix = b"\\" * (_backslashes_before(file, start) % 2)
    content = (prefix + file.read_at(stop - start, start)).replace(b"\\\\", b"__")
    data = np.frombuffer(content.replace(b'\\"', b"__"), np.uint8)[len(prefix) :]
    return data, np.logical_xor.accumulate(data == ord('"'))


def _backslashes_before(file: pa.NativeFile, offset: int) -> int:
    for end in range(offset, 0, -_SEARCH_BYTES):
        start = max(end - _SEARCH_BYTES, 0)
        if stripped := file.read_at(end - start, start).rstrip(b"\\"):
            return offset - start - len(stripped)
    return offset


def _summarise_ranges(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each range's quote parity (``quotes``) and depth change per initial state (``rises``)."""
    for file, row in iter_open_files(folder, batches):
        data, parity = _read_with_quote_parity(file, row["start"], row["stop"])
        depth_deltas = [
            int(_DEPTH_STEPS[data[unquoted]].sum()) for unquoted in (~parity, parity)
        ]
        yield pa.RecordBatch.from_pylist(
            [row | {"quotes": int(parity[-1:].sum()), "rises": depth_deltas}]
        )


def _find_top_level_comma(
    file: pa.NativeFile, offset: int, quotes: int, depth: int
) -> int:
    """Return the position of the next unquoted comma at depth 0, or the file size if none."""
    for start in range(offset, file.size(), _SEARCH_BYTES):
        data, parity = _read_with_quote_parity(file, start, start + _SEARCH_BYTES)
        unquoted = parity == quotes % 2
        depths = depth + np.cumsum(_DEPTH_STEPS[data] * unquoted)
        if len(commas := np.flatnonzero((data == ord(",")) & unquoted & (depths == 0))):
            return start + int(commas[0])
        quotes, depth = quotes + parity[-1], depths[-1]
    return file.size()


def _split_into_chunks(
    folder: Folder, brackets: Brackets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    opening = brackets.opening.encode()
    closing = brackets.closing.encode()
    for file, row in iter_open_files(folder, batches):
        start, stop = 0, file.size()
        if row["stop"] - row["start"] < row["length"]:
            quotes = row["quotes_before"]
            depth = row["depth"] - len(closing)
            start = (
                row["start"]
                and _find_top_level_comma(file, row["start"], quotes, depth) + 1
            )
            stop = _find_top_level_comma(
                file, row["stop"], quotes + row["quotes"], depth + row["rise"]
            )
        if start > stop:
            continue
        raw_chunk = file.read_at(stop - start, start)
        content = opening * (start > 0) + raw_chunk + closing * (stop < file.size())
        # An empty chunk caused by an extra comma must not become valid JSON by adding brackets.
        is_empty = (
            content != raw_chunk
            and content.translate(None, _JSON_SPACE) == opening + closing
        )
        text = pa.array(
            [None if is_empty else content.decode(errors="replace")], pa.string()
        )
        chunk_key = {"file_name": [row["file_path"]], "piece": [start]}
        yield pa.record_batch({**chunk_key, "json_text": text})
