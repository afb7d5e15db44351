"""SparkSession setup and default configuration for logmill jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One template or cluster can account for a large share of all lines. Split skewed join
    # partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_CONF: "true",
    # Log text compresses so well that even 1 MB of shuffle data benefits from several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A labelling run has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Running totals have one key per template and never expire, so keep the state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    name: str = "logmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults in ``SETTINGS``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an existing session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set the config ``key`` to ``value``, unless it is already set."""
    if was_unset := spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this context as soon as the query finishes.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all
    of them at once. Has no effect if the user has explicitly set the option.
    """
    with _shuffle_cleanup_lock:
        owns_conf = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if owns_conf:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
