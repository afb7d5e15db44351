"""Remove long repeated passages from documents."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, expr, make_valid_utf8

from logmill.llm.batches import iter_chunks, map_batches, get_column_type
from logmill.llm.repeats.intervals import Repeats, Segment
from logmill.llm.repeats.search import (
    SEGMENTS_PER_BUCKET,
    to_keyed_bytes,
    find_spans,
    join_lists,
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every occurrence of every repeat of at least ``min_length`` bytes.

    Returns one row per document: its ID, ``n_bytes``, the merged, sorted ``removed`` spans as UTF-8
    byte offsets (``start``, exclusive ``end``), and the remaining bytes in ``kept``. A span may
    split a multi-byte character; use ``decode_kept_bytes`` to read ``kept`` as text.

    Repeats are detected in the original input. Occurrences may overlap or lie in the same document,
    but never cross document boundaries. Duplicate rows count as repeats, so the text is removed
    from each. Nothing is removed from null, empty or short texts, long texts are searched in full,
    and empty input returns no rows. Other columns are not read. Each task sorts at most
    ``per_bucket`` segments at a time.
    """
    texts = to_keyed_bytes(docs, id_col, text_col)
    spans = find_spans(texts, min_length, covered_spans, per_bucket)
    spans_per_text = collect_spans_per_text(spans, min_length)

    def strip_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, strings in iter_chunks(batches, "text"):
            removed = [
                merged(text_spans or []) for text_spans in rows["spans"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "n_bytes": strings.lengths,
                    "removed": pa.array(removed, _SPANS_TYPE),
                    "kept": pa.array(map(_remove_spans, strings, removed), pa.binary()),
                }
            )

    schema = (
        f"key {get_column_type(texts, 'key')}, n_bytes long, "
        "removed array<struct<start: int, end: int>>, kept binary"
    )
    result = join_lists(texts, spans_per_text, ["key"], "left").transform(
        map_batches, strip_repeats, schema
    )
    return result.select(F.col("key.id").alias(id_col), "n_bytes", "removed", "kept")


def collect_spans_per_text(spans: DataFrame, min_length: int) -> DataFrame:
    """Aggregate the rows for each ``key`` into a ``spans`` array covering the same bytes.

    Spans that start within ``min_length`` of each other overlap. Merging them first avoids
    collecting every span of a periodic text, which has one at each byte.
    """
    return (
        spans.groupBy("key", expr(f"start div {min_length}"))
        .agg(array(F.min("start"), F.max("end")).alias("span"))
        .groupBy("key")
        .agg(collect_list("span").alias("spans"))
    )


def decode_kept_bytes(col: Column | str) -> Column:
    """Decode the kept bytes as UTF-8, replacing partial characters with U+FFFD."""
    return make_valid_utf8((F.col(col) if isinstance(col, str) else col).cast("string"))


def covered_spans(
    segments: Sequence[Segment], repeats: Iterable[Repeats]
) -> Iterator[tuple[int, int, int]]:
    """Yield the union of each segment's repeats: a single span, since all contain the anchor."""
    left_extent = [-1] * len(segments)
    right_extent = [0] * len(segments)
    for lookback, suffixes, groups in repeats:
        for index, length in zip(
            suffixes, longest_repeat_lengths(suffixes, groups), strict=True
        ):
            if length:
                left_extent[index] = max(left_extent[index], lookback)
                right_extent[index] = max(right_extent[index], length - lookback)
    for index, segment in enumerate(segments):
        if left_extent[index] >= 0:
            yield index, segment.anchor - left_extent[
                index
            ], segment.anchor + right_extent[index]


def longest_repeat_lengths(
    suffixes: Sequence[int], groups: Sequence[tuple[int, int, int]]
) -> list[int]:
    """Return the repeat length of each suffix's innermost group, or 0 if it is in no group."""
    lengths = [0] * len(suffixes)
    for length, first, stop in reversed(groups):
        lengths[first:stop] = [length] * (stop - first)
    return lengths


def merged(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def _remove_spans(text: bytes, runs: Sequence[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for run in runs for bound in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
