"""Exact nearest-neighbour search by inner product, using vector-approximation files (VA-files).

Each block of vectors is quantized to a grid, with one small cell index per component. Queries scan
only these approximations, which give lower and upper bounds on every score. Exact vectors are then
fetched with a join, highest bound first, until no remaining candidate can enter the top ``k``
(Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search
Methods in High-Dimensional Spaces", 1998). The distance is the negated score, so a lower bound on
the distance is an upper bound on the score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    try_add,
    try_multiply,
    xxhash64,
    zip_with,
)

from logmill.llm.batches import part_count
from logmill.llm.strings import chunk_by_size
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.sources.tables import empty_dataframe

VECTORS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 8_192
_BOUNDS_PER_CHUNK = 1 << 20
# Doubles represent every integer below this exactly; larger sums need a rounding margin.
_EXACT_FLOAT_LIMIT = 2.0**53
# Scores are compared as decimals wide enough for the product of any two longs.
_SCORE_TYPE = "decimal(38)"
_LARGEST_BOUND = 9.9e37
# Each scan round multiplies the total number of scanned blocks by this factor.
_REFINE_GROWTH_FACTOR = 8

_BOUNDS_SCHEMA = "query_id long, id long, lowest double, highest double"
_BOUNDS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "lowest": pa.float64(),
        "highest": pa.float64(),
    }
)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    bits: int = 7,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, id and ``score``.

    Both inputs have an integer id and an integer array column. A query never matches its own id,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Rows
    with a null id, vector or component are dropped, and the result is empty if either input is.
    Vectors may be of any size; an error is raised only if a returned score overflows a long.
    Other columns are not read. ``bits`` is the bit width of each component's cell index.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits between 1 and 8")
    query_df, query_count = materialize_with_count(
        _clean_vectors(queries, id_col, vector_col).toDF("query_id", "query")
    )
    # Among identical vectors only the k lowest ids can be returned; keep one extra for self-matches.
    vector_df, vector_count = materialize_with_count(
        _top_n_per_group(
            _clean_vectors(vectors, id_col, vector_col), k + 1, "vector", "id"
        ).drop("rank")
    )
    num_blocks = part_count(vector_df, vector_count, vectors_per_block)
    num_query_blocks = max(1, math.ceil(query_count / queries_per_block))
    va_file = materialize(build_approximation_file(vector_df, num_blocks, bits))
    best = _refine_candidates(
        _shortlist(query_df, va_file, num_query_blocks, num_blocks, k),
        query_df,
        vector_df,
        k,
    )
    error_msg = format_string(
        "the score of query %s and vector %s fits no long", "query_id", "id"
    )
    score = coalesce(col("score").try_cast("long"), raise_error(error_msg))
    return best.select(
        "query_id", "rank", col("id").alias(id_col), score.alias("score")
    )


def build_approximation_file(
    vectors: DataFrame, num_blocks: int, bits: int
) -> DataFrame:
    """Return one row per block with its ids, cell indices, and each cell's min and max value."""

    def quantize_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        values = _to_matrix(block["vector"])
        # Use equal-frequency cells. A value that spans several quantiles gets its own cell.
        bin_edges = np.quantile(
            values, np.arange(1, 2**bits) / 2**bits, axis=0, method="lower"
        )
        bin_edges[1:] += bin_edges[1:] == bin_edges[:-1]
        cells = np.empty(values.shape, np.uint8)
        lows = np.full((values.shape[1], 2**bits), np.inf)
        highs = np.full_like(lows, -np.inf)
        for axis, column in enumerate(values.T):
            cells[:, axis] = np.searchsorted(bin_edges[:, axis], column, "right")
            np.minimum.at(lows[axis], cells[:, axis], column)
            np.maximum.at(highs[axis], cells[:, axis], column)
        arrays = {
            "ids": block["id"].to_numpy(),
            "cells": cells,
            "lows": lows,
            "highs": highs,
        }
        return pa.table(
            {
                "block": list(key),
                **{name: [arr.tobytes()] for name, arr in arrays.items()},
            }
        )

    schema = "block long, ids binary, cells binary, lows binary, highs binary"
    block_id = pmod(xxhash64("id"), lit(num_blocks))
    return (
        vectors.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(quantize_block, schema)
    )


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(col(id_col).cast("long"), col(vector_col).cast("array<long>"))
    renamed_df = typed_df.toDF("id", "vector")
    valid_df = renamed_df.filter(isnotnull("id") & forall("vector", isnotnull))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return each group's top ``n`` rows with ``rank``. Spark also limits groups pre-shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _shortlist(
    queries: DataFrame,
    va_file: DataFrame,
    num_query_blocks: int,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Return each query's top-k candidates with their score bounds.

    Blocks are scanned in rounds of increasing size. Each query carries a threshold (``bar``) that
    ``k`` vectors from earlier rounds are guaranteed to reach, so every round adds roughly the same
    number of rows regardless of its size.
    """
    candidates = empty_dataframe(queries.sparkSession, _BOUNDS_SCHEMA)
    thresholds = empty_dataframe(
        queries.sparkSession, "query_id long, bar double, kth long"
    )
    start = 0
    while start < num_blocks:
        block_range = range(
            start, min(max(start, 1) * _REFINE_GROWTH_FACTOR, num_blocks)
        )
        new_candidates = _scan(
            queries.join(thresholds, "query_id", "left"),
            va_file,
            num_query_blocks,
            block_range,
            k,
        )
        merged = materialize(candidates.union(new_candidates))
        kth_best = _top_n_per_group(merged, k, "query_id", desc("lowest"), "id").filter(
            col("rank") == k
        )
        thresholds = materialize(
            kth_best.selectExpr("query_id", "lowest AS bar", "id AS kth")
        )
        is_candidate = "bar IS NULL OR highest > bar OR highest = bar AND id <= kth"
        candidates = (
            merged.join(thresholds, "query_id", "left")
            .filter(is_candidate)
            .select(merged.columns)
        )
        start = block_range.stop
    return candidates


def _scan(
    queries: DataFrame,
    va_file: DataFrame,
    num_query_blocks: int,
    block_range: range,
    k: int,
) -> DataFrame:
    """Scan a range of blocks, pruning by each query's threshold and by each block's top ``k``."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))

    def scan_tile(query_block: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _generate_candidates(query_block, block.to_pylist()[0], k)
            if len(query_block) and len(block)
            else []
        )
        return pa.Table.from_batches(batches, _BOUNDS_ARROW_SCHEMA)

    tile_keys = ["query_block", "block"]
    query_block_id = pmod(xxhash64("query_id"), lit(num_query_blocks))
    blocks = va_file.filter(col("block").between(block_range[0], block_range[-1]))
    return (
        queries.select(
            "*",
            query_block_id.alias("query_block"),
            explode_range(block_range).alias("block"),
        )
        .groupBy(*tile_keys)
        .cogroup(
            blocks.withColumn(
                "query_block", explode_range(range(num_query_blocks))
            ).groupBy(*tile_keys)
        )
        .applyInArrow(scan_tile, _BOUNDS_SCHEMA)
    )


def _generate_candidates(
    query_block: pa.Table, block: dict[str, bytes], k: int
) -> Iterator[pa.RecordBatch]:
    ids = np.frombuffer(block["ids"], np.int64)
    cells = np.frombuffer(block["cells"], np.uint8).reshape(len(ids), -1).T
    lows, highs = (
        np.take_along_axis(
            np.frombuffer(block[field]).reshape(len(cells), -1), cells, axis=1
        )
        for field in ("lows", "highs")
    )
    max_abs = np.maximum(-lows.min(axis=1), highs.max(axis=1))
    centres = (highs + lows) / 2
    radii = (highs - lows) / 2
    query_ids = query_block["query_id"].to_numpy()
    queries = _to_matrix(query_block["query"], len(cells))
    thresholds = query_block["bar"].fill_null(-np.inf).to_numpy()
    kth_ids = query_block["kth"].fill_null(0).to_numpy()
    for chunk in chunk_by_size(np.full(len(queries), len(ids)), _BOUNDS_PER_CHUNK):
        estimate = queries[chunk] @ centres
        margin = np.abs(queries[chunk]) @ radii
        max_sum = 4 * np.abs(queries[chunk]) @ max_abs
        margin += np.where(
            max_sum < _EXACT_FLOAT_LIMIT, 0, len(cells) * max_sum / _EXACT_FLOAT_LIMIT
        )[:, None]
        lower = estimate - margin
        upper = estimate + margin
        not_self = query_ids[chunk, None] != ids
        lower[~not_self] = -np.inf
        threshold = thresholds[chunk, None]
        kth_id = kth_ids[chunk, None]
        pruned = (upper < threshold) | ((upper == threshold) & (ids > kth_id))
        selected = rows, columns = np.nonzero(
            not_self & ~pruned & _candidate_mask(lower, upper, k)
        )
        arrays = [
            query_ids[chunk][rows],
            ids[columns],
            lower[selected],
            upper[selected],
        ]
        yield pa.record_batch(arrays, schema=_BOUNDS_ARROW_SCHEMA)


def _candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the columns that could be in each row's top ``k``. Earlier ones win ties."""
    if lower.shape[1] <= k:
        return np.ones(lower.shape, bool)
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    running_count = np.cumsum(lower >= threshold, axis=1, dtype=np.int32)
    return (upper > threshold) | ((upper == threshold) & (running_count <= k))


def _refine_candidates(
    candidates: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Compute exact scores in growing batches, highest bound first, until each top k is final."""
    # A score that overflows even the decimal type is far outside the long range; its bound gives the sign.
    score = coalesce(_inner_product("long"), _inner_product(_SCORE_TYPE), "highest")
    best = empty_dataframe(
        queries.sparkSession, f"query_id long, id long, score {_SCORE_TYPE}, rank int"
    )
    clipped = greatest(least("highest", lit(_LARGEST_BOUND)), lit(-_LARGEST_BOUND))
    upper = clipped.cast(_SCORE_TYPE).alias("highest")
    pending, num_pending = materialize_with_count(
        candidates.select("query_id", "id", upper)
    )
    batch_size = 4 * k
    while num_pending:
        batch = materialize(
            _top_n_per_group(pending, batch_size, "query_id", desc("highest"), "id")
        )
        scored = (
            batch.join(vectors, "id")
            .join(queries, "query_id")
            .select("query_id", "id", score)
        )
        merged = best.drop("rank").union(scored)
        best = materialize(_top_n_per_group(merged, k, "query_id", desc("score"), "id"))
        thresholds = best.filter(col("rank") == k).select(
            "query_id", "score", col("id").alias("kth")
        )
        pending, num_pending = materialize_with_count(
            pending.join(thresholds, "query_id")
            .filter("highest > score OR highest = score AND id < kth")
            .join(batch, ["query_id", "id"], "left_anti")
            .select(*pending.columns)
        )
        batch_size *= 8
    return best


def _inner_product(data_type: str) -> Column:
    """Return the inner product of ``query`` and ``vector`` as ``data_type``; null on overflow."""
    zero = lit(0).cast(data_type)

    def multiply(x: Column, y: Column) -> Column:
        return try_multiply(
            coalesce(x.cast(data_type), zero), coalesce(y.cast(data_type), zero)
        )

    return aggregate(zip_with("query", "vector", multiply), zero, try_add)
