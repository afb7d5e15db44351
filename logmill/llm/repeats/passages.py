"""Find passages shared between documents, measured in words so that word length has no effect.

Each word is hashed to a four-byte code, and the suffix arrays are built over those codes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from logmill.llm.batches import Batches, iter_chunks, map_batches, pack_arrays
from logmill.llm.hashing import hash_words
from logmill.llm.repeats.intervals import Repeats, Segment
from logmill.llm.repeats.removal import covered_spans, collect_spans_per_text
from logmill.llm.repeats.search import SEGMENTS_PER_BUCKET, to_keyed_bytes, find_spans
from logmill.runtime.scratch import materialize, short_lived_tables, table_path

_CODE_DTYPE = np.dtype("<u4")


def find_shared_passages(
    docs: DataFrame,
    min_words: int = 51,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Find documents that share at least ``min_words`` consecutive words with another document.

    Returns one row per matching document: its ID and its merged, sorted ``passages``, as ``start``
    and exclusive ``end`` word offsets. Words are split on ASCII whitespace, and A-Z are lowercased.

    Repeats confined to a single document are ignored, and rows with the same ID and text count as
    one document. Null, empty and short texts never match, long texts are searched in full, and
    empty input returns no rows. Other columns are not read.
    """

    def encode_words(batches: Batches) -> Batches:
        for rows, strings in iter_chunks(batches, "text"):
            hashes, offsets = hash_words(strings)
            encoded = {
                "key": rows["key"],
                "text": pack_arrays(hashes.astype(_CODE_DTYPE), offsets),
            }
            yield pa.record_batch(encoded).filter(np.diff(offsets) >= min_words)

    def merge_span(acc: Column, span: Column) -> Column:
        start = ceil(span[0] / _CODE_DTYPE.itemsize)
        end = floor(span[1] / _CODE_DTYPE.itemsize)
        last = try_element_at(acc, lit(-1))
        extended = _span_struct(last.start, greatest(end, last.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(start <= last.end, merged).otherwise(
            array_append(acc, _span_struct(start, end))
        )

    spark = docs.sparkSession
    min_bytes = min_words * _CODE_DTYPE.itemsize
    texts = to_keyed_bytes(docs, id_col, text_col)
    path = table_path(spark)
    empty_spans = array().cast("array<struct<start: long, end: long>>")
    with short_lived_tables(spark):
        encoded_df = materialize(
            map_batches(texts, encode_words, texts.schema.toNullable())
        )
        spans = find_spans(
            encoded_df, min_bytes, _iter_shared_spans, per_bucket, owner=xxhash64("key")
        )
        passages = aggregate(sort_array("spans"), empty_spans, merge_span).alias(
            "passages"
        )
        result = collect_spans_per_text(spans, min_bytes).select(
            col("key.id").alias(id_col), passages
        )
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _iter_shared_spans(
    segments: Sequence[Segment], repeats: Iterable[Repeats]
) -> Iterator[tuple[int, int, int]]:
    """Return ``covered_spans`` for the repeats whose occurrences have more than one owner."""

    def filter_shared(candidates: Repeats) -> Repeats:
        owners = [segments[index].owner for index in candidates.suffixes]
        owner_changes = [
            0,
            *accumulate(prev != curr for prev, curr in pairwise(owners)),
        ]
        groups = [
            (length, first, stop)
            for length, first, stop in candidates.groups
            if owners[first] is None or owner_changes[stop - 1] > owner_changes[first]
        ]
        return candidates._replace(groups=groups)

    return covered_spans(segments, map(filter_shared, repeats))
