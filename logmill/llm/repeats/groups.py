"""Find the full-length maximal repeats in a corpus and list all their occurrences.

Buckets contain only fragments of a long repeat, but they identify candidate start offsets and how
far the repeated text extends from each. Spark re-sorts the suffixes at those offsets and scans them
in slices, so a passage shared by many documents with different continuations overloads no task.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from logmill.llm.batches import iter_chunks, map_batches, get_column_type
from logmill.llm.repeats.intervals import (
    LEFT_DIVERSE,
    Repeats,
    SuffixRun,
    Segment,
    common_prefix,
    scan_runs,
    scan_slice,
)
from logmill.llm.repeats.removal import longest_repeat_lengths, merged
from logmill.llm.repeats.search import SEGMENTS_PER_BUCKET, to_keyed_bytes, find_spans
from logmill.runtime.ordering import with_row_numbers
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.runtime.sizes import join_lookup_table

_ROWS_PER_BATCH = 10_000


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if extending it by one byte on either side would lose an occurrence. The
    result has ``repeat_id``, ``length``, the document ID, and ``start`` as a UTF-8 byte offset.
    Edge cases are handled as in ``remove_repeats``. Near-duplicates with many differences produce
    a very large number of maximal repeats; removal does not enumerate them. Each task scans at
    most ``per_bucket`` suffixes at a time.
    """
    texts = to_keyed_bytes(docs, id_col, text_col)
    starts = materialize(_find_repeat_starts(texts, min_length, per_bucket))
    # A maximal repeat must start with a left-diverse window, i.e. one whose preceding bytes differ.
    left_diverse = (
        starts.groupBy("window")
        .agg(_common_preceding_byte())
        .filter(col("before") == LEFT_DIVERSE)
    )
    starts = join_lookup_table(starts, left_diverse, "window", "left_semi")
    starts_per_text = starts.groupBy("key").agg(
        collect_set(struct("window", "before", "start", "end")).alias("wanted")
    )
    suffix = substring("text", col("start") + 1, col("end") - col("start"))
    occurrences = materialize(
        texts.join(starts_per_text, "key")
        .select("key", "text", inline("wanted"))
        .select("key.id", "window", "before", "start", suffix.alias("suffix"))
        .withColumn("digest", sha2("suffix", 256))
    )
    distinct_suffixes, count = materialize_with_count(
        occurrences.groupBy("window", "digest", "suffix").agg(
            _common_preceding_byte(), F.count("*").alias("copies")
        )
    )
    numbered = with_row_numbers(
        distinct_suffixes, "place", ["window"], ["suffix"], count
    )
    suffixes = materialize(numbered.withColumn("place", col("place") - 1))
    last = col("stop") - 1
    chunk_positions = sequence("from", least(col("from") + per_bucket - 1, last))
    return (
        _find_intervals(suffixes, min_length, per_bucket)
        .withColumn("repeat_id", xxhash64("window", "first", "length"))
        .withColumn("from", explode(sequence("first", last, lit(per_bucket))))
        .repartition("repeat_id", "from")
        .withColumn("place", explode(chunk_positions))
        .join(suffixes.select("window", "place", "digest"), ["window", "place"])
        .join(occurrences.select("digest", "id", "start"), "digest")
        .select("repeat_id", "length", col("id").alias(id_col), "start")
    )


def _common_preceding_byte() -> Column:
    """Return the byte preceding all suffixes in a group, or ``LEFT_DIVERSE`` if it varies."""
    all_equal = F.min("before") == F.max("before")
    return when(all_equal, F.min("before")).otherwise(LEFT_DIVERSE).alias("before")


def _iter_longest_spans(
    segments: Sequence[Segment], repeats: Iterable[Repeats]
) -> Iterator[tuple[int, int, int]]:
    """Yield the span of the longest repeat at each repeat start offset in a segment."""
    for lookback, suffixes, groups in repeats:
        for index, length in zip(
            suffixes, longest_repeat_lengths(suffixes, groups), strict=True
        ):
            if length:
                start = segments[index].anchor - lookback
                yield index, start, start + length


def _find_repeat_starts(
    texts: DataFrame, min_length: int, per_bucket: int
) -> DataFrame:
    """Return the ``start`` offset of each repeat, along with its context.

    ``window`` is the hash of its first window, ``before`` is the preceding byte, and ``end`` is
    the offset where the contiguous repeated text ends.
    """
    start_type = pa.struct(
        {
            "window": pa.binary(),
            "before": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )

    def build_starts(text: bytes, spans: list[list[int]]) -> list[tuple]:
        ends = [end for _, end in merged(spans)]
        return [
            (
                blake2b(text[start : start + min_length], digest_size=16).digest(),
                text[start - 1] if start else LEFT_DIVERSE,
                start,
                ends[bisect_right(ends, start)],
            )
            for start in {start for start, _ in spans}
        ]

    def extract_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, strings in iter_chunks(batches, "text"):
            starts = pa.array(
                map(build_starts, strings, rows["spans"].to_pylist()),
                pa.list_(start_type),
            )
            yield pa.record_batch({"key": rows["key"], "starts": starts})

    spans = find_spans(texts, min_length, _iter_longest_spans, per_bucket)
    spans_per_text = spans.groupBy("key").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    schema = (
        f"key {get_column_type(texts, 'key')}, "
        "starts array<struct<window: binary, before: int, start: int, end: int>>"
    )
    starts_df = texts.join(spans_per_text, "key").transform(
        map_batches, extract_starts, schema
    )
    return starts_df.select("key", inline("starts"))


def _find_intervals(suffixes: DataFrame, min_length: int, slice_size: int) -> DataFrame:
    """Find the maximal intervals of each window's suffix array, within and then across slices."""

    def iter_lcp_entries(rows: Iterable[tuple]) -> Iterator[tuple[int, int, int]]:
        for (_, suffix, prev_byte, copies), next_row in pairwise(chain(rows, [None])):
            lcp = common_prefix(suffix, next_row[1]) if next_row else -1
            yield prev_byte, lcp, len(suffix) if copies > 1 else -1

    def scan_within_slice(slice_index: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        entries = list(iter_lcp_entries(rows))
        prev_lcp = entries.pop(0)[1] if slice_index else -1
        intervals, runs = scan_slice(
            entries[:slice_size], slice_index * slice_size, prev_lcp, min_length
        )
        yield from ((*interval, None, None) for interval in intervals)
        if slice_index or len(entries) > slice_size:
            yield from ((None, *run) for run in runs)

    def scan_across_slices(_: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        return scan_runs([SuffixRun(*row) for row in rows], min_length)

    # Each slice also receives the adjacent suffix on either side.
    slices = array(
        *(expr(f"(place + {offset}) div {slice_size}") for offset in (-1, 0, 1))
    )
    sliced = suffixes.withColumn("slice", explode(array_distinct(slices))).filter(
        "slice >= 0"
    )
    suffix_cols = ["place", "suffix", "before", "copies"]
    interval_cols = ["length", "first", "stop"]
    scanned = materialize(
        _map_slices(
            sliced, suffix_cols, scan_within_slice, ["length", *SuffixRun._fields]
        )
    )
    runs = scanned.filter("length IS NULL").withColumn("slice", lit(0))
    local_intervals = scanned.filter("length IS NOT NULL").select(
        "window", *interval_cols
    )
    return local_intervals.union(
        _map_slices(runs, SuffixRun._fields, scan_across_slices, interval_cols)
    )


def _map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[[int, Iterable[tuple]], Iterable[tuple]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Stream each (``window``, ``slice``) group through ``func``.

    ``func`` receives the slice index and tuples of ``input_cols``, sorted by the first of those
    columns. It returns tuples of integers matching ``output_cols``.
    """
    schema = pa.schema(
        {"window": pa.binary(), **dict.fromkeys(output_cols, pa.int64())}
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        results = (
            (window, *values)
            for (window, slice_index), slice_rows in groupby(rows, itemgetter(0, 1))
            for values in func(slice_index, (row[2:] for row in slice_rows))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    return (
        df.select("window", "slice", *input_cols)
        .repartition("window", "slice")
        .sortWithinPartitions("window", "slice", input_cols[0])
        .transform(
            map_batches,
            scan,
            ", ".join(["window binary", *(f"{c} long" for c in output_cols)]),
        )
    )
