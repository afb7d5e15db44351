"""Locate text segments and select those that may share a window with another segment.

Each segment has a few *probes*: substrings that contain its anchor n-gram and extend from it in
fixed steps, so that every window in the segment fully contains one. Segments that share a window
therefore share a probe. A frequent line shorter than a probe produces no candidate matches.

Most segments have no recurring probe, so locations are shuffled in serialized blocks and only those
that pass the filter are expanded into rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logmill.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    pack_arrays,
    part_count,
    count_text_bytes,
    get_column_type,
    unpack_arrays,
)
from logmill.llm.hashing import combine_hashes, hash_spans, mix64
from logmill.llm.repeats.segments import Segments, split_into_segments

NUM_PROBES = 3
PLACES_PER_TASK = 250_000
_ROWS_PER_BATCH = 10_000


def find_recurring_segments(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Locate each segment that has multiple ``copies`` or shares a probe with another segment.

    ``bucket`` is the hash of the anchor n-gram, and ``content`` is the hash of the whole segment.
    """
    estimated_rows = 2 * count_text_bytes(texts, "text") // (window - ngram_size + 2)
    num_shards = part_count(texts, estimated_rows, PLACES_PER_TASK)
    buffer_rows = PLACES_PER_TASK

    def shard_locations(batches: Batches) -> Batches:
        for locations in _coalesce_batches(
            _locate_segments(batches, window, ngram_size), buffer_rows
        ):
            shard_ids = locations["bucket"].to_numpy() % num_shards
            locations = locations.take(np.argsort(shard_ids))
            offset = 0
            for shard, count in zip(
                *np.unique(shard_ids, return_counts=True), strict=True
            ):
                block = _serialize_block(locations.slice(offset, count))
                yield pa.record_batch({"shard": np.int32([shard]), "block": [block]})
                offset += count

    def filter_shard(batches: Batches) -> Batches:
        blocks = (block.as_py() for batch in batches for block in batch["block"])
        locations = (batch for block in blocks for batch in pa.ipc.open_stream(block))
        return _filter_recurring(_coalesce_batches(locations, 2 * buffer_rows))

    schema = (
        f"key {get_column_type(texts, 'key')}, copies long, owner long, start int, anchor int, size int, "
        "bucket long, content long"
    )
    return (
        texts.select("key", "copies", "owner", "text")
        .transform(map_batches, shard_locations, "shard int, block binary")
        .repartitionById(num_shards, "shard")
        .transform(map_batches, filter_shard, schema)
    )


def _locate_segments(batches: Batches, window: int, ngram_size: int) -> Batches:
    for rows, strings in iter_chunks(batches, "text"):
        text_indices, starts, anchors, ends = segments = split_into_segments(
            strings, window, ngram_size
        )
        if not len(text_indices):
            continue
        buckets, content_hashes, probes = hash_segments(
            strings.data, segments, window, ngram_size
        )
        yield pa.record_batch(
            {
                **{
                    name: rows[name].take(text_indices)
                    for name in ("key", "copies", "owner")
                },
                "start": (starts - strings.offsets[text_indices]).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "bucket": buckets.view(np.int64),
                "content": content_hashes.view(np.int64),
                "probes": pack_arrays(
                    probes.ravel(), NUM_PROBES * np.arange(len(text_indices) + 1)
                ),
            }
        )


def hash_segments(
    data: np.ndarray, segments: Segments, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor n-gram hash, content hash and row of probe hashes.

    A probe that would extend beyond the segment is set to 0. Each segment byte is hashed only once.
    """
    _, starts, anchors, ends = segments
    steps = (window - ngram_size) // NUM_PROBES * np.arange(NUM_PROBES)[:, None]
    bounds = np.vstack(
        [starts, anchors - steps[::-1], anchors + ngram_size + steps, ends]
    )
    bounds = bounds.clip(starts, ends)
    non_empty = bounds[:-1] < bounds[1:]
    hashes = np.zeros(non_empty.shape, np.uint64)
    hashes[non_empty] = hash_spans(data, bounds[:-1][non_empty], bounds[1:][non_empty])
    prefix_sums = combine_hashes(
        np.arange(len(hashes), dtype=np.uint64)[:, None], hashes
    ).cumsum(axis=0)
    probes = (prefix_sums[NUM_PROBES:-1] - prefix_sums[:NUM_PROBES]) | 1
    probes[
        bounds[NUM_PROBES + 1 : -1] - bounds[1 : NUM_PROBES + 1]
        < ngram_size + steps[-1]
    ] = 0
    return hashes[NUM_PROBES], mix64(prefix_sums[-1]), probes.T


def _filter_recurring(tables: Iterable[pa.Table]) -> Batches:
    """Yield each location as soon as it is known to recur, to avoid buffering all duplicates."""
    pending, emitted = [], np.zeros(0, np.uint64)
    for table in tables:
        locations = pa.concat_tables([*pending, table])
        probes, _ = unpack_arrays(locations["probes"], np.uint64)
        seen = np.sort(np.concatenate([probes[probes != 0], emitted]))
        is_duplicate = pc.is_in(
            pa.array(probes), pa.array(seen[1:][seen[1:] == seen[:-1]])
        )
        is_recurring = (
            is_duplicate.to_numpy(zero_copy_only=False)
            .reshape(-1, NUM_PROBES)
            .any(axis=1)
        )
        is_recurring |= locations["copies"].to_numpy() > 1
        emitted = pc.unique(
            np.concatenate([emitted, probes[is_recurring.repeat(NUM_PROBES)]])
        ).to_numpy()
        pending = [locations.filter(~is_recurring)]
        recurring = locations.drop_columns("probes").filter(is_recurring)
        yield from recurring.combine_chunks().to_batches(_ROWS_PER_BATCH)


def _coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables that exceed ``rows`` by at most one batch."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (count := count + len(batch)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_block(locations: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, locations.schema) as writer:
        writer.write_table(locations)
    return sink.getvalue().to_pybytes()
