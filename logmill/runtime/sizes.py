"""Join helpers that choose a strategy based on the measured size of one side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from logmill.runtime.scratch import materialize

# Maximum number of narrow rows (keys and numbers, no log text) to broadcast.
BROADCAST_ROWS = 500_000
# Tables with more rows of log text than this are not broadcast, regardless of file size.
BROADCAST_TEXTS = 100_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def exceeds_broadcast_limit(count: int) -> bool:
    """Return whether ``count`` exceeds the broadcast limit for rows containing text."""
    return count > BROADCAST_TEXTS


def shuffle_if_large(rows: DataFrame, count: int) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` if ``count`` exceeds the broadcast limit for text.

    Spark estimates table size from file size, but compressed text expands many times over when
    it is collected on the driver for a broadcast.
    """
    return rows.hint("merge") if exceeds_broadcast_limit(count) else rows


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a computed lookup table with one row per key.

    The table is materialized first. If its files are small, Spark broadcasts it and ``rows`` are
    not shuffled. Otherwise, both join inputs come directly from a shuffle, which adaptive query
    execution requires to split a skewed key across tasks.
    """
    return rows.join(materialize(table), key, how)


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: list[str]
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter built from ``keys_df``, without shuffling ``rows``.

    Each key sets one bit in a bounded-size bitmap. More keys only raise the false positive rate,
    so an exact join must follow. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(BROADCAST_ROWS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def exclude_known_keys(rows: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Return the aggregated ``rows`` whose ``key`` is not in ``known``.

    Uses a left join because Spark would push an anti join below the aggregation, where a single
    key can account for a third of the rows.
    """
    joined = rows.join(known.select(*key, lit(True).alias("_known")), key, "left")
    return joined.filter(isnull("_known")).drop("_known")
