"""Tokenize and split documents into pieces, bin-pack the pieces, and assemble the sequences.

Token ids are serialized as 4-byte little-endian integers, the format that trainers read.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from logmill.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    pack_arrays,
    get_column_type,
)
from logmill.llm.bpe.codec import ENCODING_CHUNK_BYTES, Tokenizer, WordEncodingCache
from logmill.llm.packing.layout import PlacementRun, plan_best_fit_layout
from logmill.llm.ranks import compute_ranks_and_sizes
from logmill.llm.strings import lengths_to_offsets, offsets_to_parent_indices
from logmill.runtime.sizes import broadcast_if_small

DEFAULT_SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per piece: the document id, the zero-based ``piece`` index, the token offset
    ``start``, ``length`` and ``tokens``. Only a document's first piece can be shorter than
    ``capacity``.

    Null or empty text yields one piece containing only ``end_id``, and long text is not truncated.
    Each row is treated as a document, even with a null or duplicate id. Empty input yields no
    pieces. Other columns are not read, and no shuffle is needed.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def tokenize_batches(batches: Batches) -> Batches:
        cache = WordEncodingCache()
        for chunk, texts in iter_chunks(batches, "text", ENCODING_CHUNK_BYTES):
            encoded = tokenizer.encode(texts.texts(), cache)
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy().astype("<u4"), n_tokens.cumsum(), end_id
            )
            doc_offsets = lengths_to_offsets(n_tokens // capacity + 1)
            doc_idx = offsets_to_parent_indices(doc_offsets)
            piece_lengths = np.full(len(doc_idx), capacity)
            piece_lengths[doc_offsets[:-1]] = n_tokens % capacity + 1
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(doc_idx),
                    "piece": (np.arange(len(doc_idx)) - doc_offsets[doc_idx]).astype(
                        np.int32
                    ),
                    "start": piece_offsets[:-1] - piece_offsets[doc_offsets[doc_idx]],
                    "length": piece_lengths,
                    "tokens": pack_arrays(ids, piece_offsets),
                }
            )

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    schema = f"id {get_column_type(texts, 'id')}, piece int, start long, length long, tokens binary"
    return map_batches(texts, tokenize_batches, schema).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    order: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, with no gaps.

    Packing is global. Only the piece count per length is collected to the driver, and each piece
    is placed by its rank, sorted by ``order``, among pieces of the same length. The result is
    therefore independent of partitioning, and a dominant length does not cause task skew.

    Duplicates and ties in ``order`` each get their own slot, and nulls sort first. Lengths that are
    null or not between 1 and ``capacity`` are rejected. Empty input yields no sequences. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    """
    input_df = pieces.drop("sequence_id", "offset")
    items = input_df.select(
        col(length_col).cast("long").alias("length"),
        struct(*order).alias("turn"),
        struct("*").alias("row"),
    )
    ranked, length_counts = compute_ranks_and_sizes(items, "length", ["turn"])
    runs = plan_best_fit_layout(dict(length_counts.take(capacity + 1)), capacity)
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    runs_df = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), PlacementRun._fields)
    )
    return (
        ranked.join(broadcast_if_small(runs_df, len(runs)), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("0 <= place AND place < items")
        .selectExpr(
            "row.*",
            "first_bin + place div per_bin AS sequence_id",
            "first_offset + place % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output into ``tokens`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens"))).alias("pieces")
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", tokens.alias("tokens"), col("pieces.offset").alias("offsets")
    )
