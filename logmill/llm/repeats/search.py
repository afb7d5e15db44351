"""Distributed repeat search: bucket text segments, scan them, and map matches back to the texts.

Only hashes and positions are shuffled for the whole corpus. Bytes are fetched only for segments
that may share a window, and once per distinct segment. Buckets that are still oversized are split
recursively with longer n-grams; once an n-gram is as long as a window, a bucket has one segment.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from logmill.llm.batches import iter_chunks, document_key, map_batches
from logmill.llm.repeats.intervals import Repeats, Segment, find_bucket_repeats
from logmill.llm.repeats.places import find_recurring_segments
from logmill.runtime.scratch import materialize, materialize_with_count

SEGMENTS_PER_BUCKET = 20_000
_ROWS_PER_BATCH = 10_000
_SEGMENT_KEY_COLS = ["bucket", "content"]
_POSITION_COLS = ["start", "anchor", "size"]

# Maps a bucket's segments and repeats to (segment index, start, end), relative to the segment.
SpanExtractor = Callable[
    [Sequence[Segment], Iterable[Repeats]], Iterable[tuple[int, int, int]]
]


def to_keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build the input for ``find_spans``: each document's ``key`` and UTF-8 encoded ``text``."""
    text = coalesce(text_col, lit("")).cast("binary")
    return docs.select(document_key(id_col, text_col).alias("key"), text.alias("text"))


def find_spans(
    texts: DataFrame,
    min_length: int,
    report: SpanExtractor,
    per_bucket: int = SEGMENTS_PER_BUCKET,
    owner: Column | None = None,
) -> DataFrame:
    """Return the spans ``report`` extracts from the repeats, as ``key``, ``start`` and ``end``.

    ``owner`` is a numeric ID for each text that lets ``report`` identify a segment's source.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    input_df = texts.withColumns(
        {"copies": expr("1L"), "owner": lit(owner).cast("long")}
    )
    return _search_segments(
        input_df, min_length, max(1, min_length // 4), report, per_bucket
    )


def _search_segments(
    texts: DataFrame,
    window: int,
    ngram_size: int,
    report: SpanExtractor,
    per_bucket: int,
) -> DataFrame:
    locations = materialize(find_recurring_segments(texts, window, ngram_size))
    # Aggregate only numeric columns so Spark can avoid a sort. A null owner means multiple owners.
    has_single_owner = (F.min("owner") == F.max("owner")) & (
        count("owner") == count("*")
    )
    single_owner = when(has_single_owner, F.min("owner"))
    key_hashes = _key_hashes()
    distinct_segments = materialize(
        locations.withColumns(key_hashes)
        .groupBy(*_SEGMENT_KEY_COLS)
        .agg(
            F.sum("copies").alias("copies"),
            single_owner.alias("owner"),
            *(
                min_by(name, "high").alias(name)
                for name in (*key_hashes, *_POSITION_COLS)
            ),
        )
    )
    oversized_buckets, num_oversized = materialize_with_count(
        distinct_segments.groupBy("bucket").count().filter(col("count") > per_bucket)
    )
    segments = _fetch_segment_bytes(distinct_segments, texts)
    if not num_oversized:
        spans = _scan(segments, window, report)
    else:
        segments = materialize(segments.join(oversized_buckets, "bucket", "left"))
        to_split = segments.filter(isnotnull("count")).withColumn(
            "key", struct(*_SEGMENT_KEY_COLS)
        )
        split_spans = _search_segments(
            to_split, window, (ngram_size + window + 1) // 2, report, per_bucket
        )
        spans = _scan(segments.filter(isnull("count")), window, report)
        spans = spans.union(split_spans.select("key.*", "start", "end"))
    return locations.join(spans, _SEGMENT_KEY_COLS).select(
        "key", expr("start + first").alias("start"), expr("start + stop").alias("end")
    )


def _key_hashes() -> dict[str, Column]:
    """Hash a text's ``key``, of any type, into two 64-bit columns."""
    return {"high": xxhash64("key"), "low": xxhash64(lit(1), "key")}


def join_lists(
    texts: DataFrame, lists: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join texts to a short list per ``key``, using a shuffle hash join to avoid sorting them."""
    return texts.join(lists.hint("shuffle_hash"), key, how)


def _fetch_segment_bytes(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its bytes, extracted from one text that contains it."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, strings in iter_chunks(batches, "text"):
            requested = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
            text_offsets = np.repeat(
                strings.offsets[:-1], rows["wanted"].value_lengths()
            )
            starts = (text_offsets + requested["start"].to_numpy()).tolist()
            data, sizes = strings.data.tobytes(), requested["size"].to_pylist()
            slices = [
                data[start : start + size]
                for start, size in zip(starts, sizes, strict=True)
            ]
            segments = requested.select(
                [*_SEGMENT_KEY_COLS, "anchor", "copies", "owner"]
            )
            yield segments.append_column("text", pa.array(slices, pa.binary()))

    key_hashes = _key_hashes()
    request = struct(*_SEGMENT_KEY_COLS, "copies", "owner", *_POSITION_COLS)
    requests = distinct_segments.groupBy(*key_hashes).agg(
        collect_list(request).alias("wanted")
    )
    hashed_texts = texts.withColumns(key_hashes).select(*key_hashes, "text")
    sources = join_lists(hashed_texts, requests, list(key_hashes), "inner").select(
        "text", "wanted"
    )
    schema = (
        "bucket long, content long, anchor int, copies long, owner long, text binary"
    )
    return map_batches(sources, extract_segments, schema)


def _scan(segments: DataFrame, min_length: int, report: SpanExtractor) -> DataFrame:
    """Build and scan each bucket's suffix array. A task holds one bucket in memory at a time."""
    schema = pa.schema(
        {
            "bucket": pa.int64(),
            "content": pa.int64(),
            "first": pa.int32(),
            "stop": pa.int32(),
        }
    )

    def iter_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            by_content = {row[1]: Segment(*row[2:]) for row in bucket_rows}
            content_hashes = list(by_content)
            bucket_segments = list(by_content.values())
            for index, first, stop in report(
                bucket_segments, find_bucket_repeats(bucket_segments, min_length)
            ):
                yield bucket, content_hashes[index], first, stop

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_spans(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return (
        segments.select(*_SEGMENT_KEY_COLS, *Segment._fields)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .transform(map_batches, scan, "bucket long, content long, first int, stop int")
    )
