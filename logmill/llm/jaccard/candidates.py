"""Generate candidate pairs by joining on prefix tokens, then filter and verify them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from logmill.llm.batches import map_batches

# Tokens with more postings than this are salted into slices to limit join skew.
POSTINGS_PER_SLICE = 1_000
# Maximum number of pivot tokens the suffix filter uses to partition a pair of sets.
_PIVOTS = 16


def build_prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Emit one row per ``token`` in each set's prefix. Similar sets always share a prefix token.

    ``remaining`` counts the set's tokens from this one onward, and ``shared`` its non-unique
    tokens. ``first`` and ``previous`` are the first and last tokens preceding this one, if any.
    """
    min_overlap = expr(f"(size * {threshold_pct} + 99) div 100")
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    prefixes = sets.withColumns({"all": prefix, "shared": size("shared")})
    return prefixes.select("*", posexplode("all").alias("place", "token")).select(
        "token",
        "member",
        "group",
        "size",
        "shared",
        (col("shared") - col("place")).alias("remaining"),
        when(col("place") > 0, get("all", 0)).alias("first"),
        get("all", col("place") - 1).alias("previous"),
    )


def passes_candidate_filters(one: str, other: str, threshold_pct: int) -> Column:
    """Apply the length and positional filters to two postings of the sets' first common token."""
    sizes = col(f"{one}.size"), col(f"{other}.size")
    length_ok = 100 * least(*sizes) >= threshold_pct * greatest(*sizes)
    max_overlap = least(f"{one}.remaining", f"{other}.remaining").cast("long")
    return length_ok & (
        (100 + threshold_pct) * max_overlap >= threshold_pct * (sizes[0] + sizes[1])
    )


def find_leader_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each set with its best candidate ``leader`` from another group, if there is one."""
    candidates = postings.alias("a").filter(
        (col("group") != col("leader.group"))
        & passes_candidate_filters("a", "leader", threshold_pct)
    )
    best_leaders = candidates.groupBy("member").agg(
        F.max("leader")["member"].alias("leader")
    )
    return _distinct_pairs(best_leaders, "member", "leader")


def find_cross_group_pairs(
    postings: DataFrame, threshold_pct: int, slice_size: int
) -> DataFrame:
    """Return all candidate pairs whose sets are in different groups.

    Postings in a token's largest group are indexed but excluded from the probe side, which avoids
    comparing pairs within that group. A pair known to share an earlier token is handled there.
    """
    num_slices = ceil(col("postings") / slice_size)
    in_leader_group = col("group") == col("leader.group")
    columns = ["token", "member", "group", "size", "remaining", "first", "previous"]
    probes = postings.filter(~in_leader_group).select(
        *columns, explode(sequence(lit(0), num_slices - 1)).alias("slice")
    )
    indexed = postings.select(
        *columns,
        pmod(xxhash64("member"), num_slices).alias("slice"),
        in_leader_group.alias("leads"),
    )
    candidates = probes.alias("a").join(
        indexed.alias("b"),
        expr(
            "a.token = b.token AND a.slice = b.slice AND a.group != b.group"
            " AND (b.leads OR a.member < b.member)"
            " AND (a.first = b.first OR a.previous = b.previous) IS NOT TRUE"
        )
        & passes_candidate_filters("a", "b", threshold_pct),
    )
    return _distinct_pairs(candidates, "a.member", "b.member")


def _distinct_pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    ordered_pair = least(one, other).alias("low"), greatest(one, other).alias("high")
    return df.select(*ordered_pair).distinct()


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute Jaccard ``similarity`` per (``low``, ``high``) pair, or null below the threshold."""
    for side in ("low", "high"):
        lookup = sets.select("member", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = pairs.join(lookup, side)

    def compute_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_size = batch["low_size"].to_numpy() + batch["high_size"].to_numpy()
            min_overlap = -(-threshold_pct * total_size // (100 + threshold_pct))
            tokens = _to_numpy_arrays(batch["low_tokens"]), _to_numpy_arrays(
                batch["high_tokens"]
            )
            overlap = np.fromiter(map(_count_overlap, *tokens, min_overlap), np.int64)
            similarity = pa.array(
                overlap / (total_size - overlap), mask=overlap < min_overlap
            )
            yield batch.select(["low", "high"]).append_column("similarity", similarity)

    return map_batches(
        pairs, compute_similarity, "low long, high long, similarity double"
    )


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _count_overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if the suffix filter prunes the pair.

    The filter takes both suffixes from the larger of the two first tokens, partitions them at the
    same pivots, and bounds each partition's overlap by the size of its smaller side.
    """
    suffix = one[one.searchsorted(other[0]) :]
    pivot_indices = np.arange(0, len(suffix), len(suffix) // _PIVOTS + 1)
    sizes = np.diff(pivot_indices, append=len(suffix))
    other_sizes = np.diff(other.searchsorted(suffix[pivot_indices]), append=len(other))
    if np.minimum(sizes, other_sizes).sum() < needed:
        return 0
    return np.count_nonzero(
        other.take(other.searchsorted(suffix), mode="clip") == suffix
    )
