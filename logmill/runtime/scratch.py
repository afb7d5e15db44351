"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, supports column pruning and gives
the optimizer accurate size statistics for choosing broadcast joins.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logmill.runtime import files
from logmill.runtime.session import freeing_shuffles, enable_skew_join_optimization

_OBSERVATION_TIMEOUT_SECONDS = 10
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Scratch tables are mostly text, which compresses much better with Zstandard than with Snappy.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# Tasks read whole row groups, and a default-sized Parquet row group holds millions of log lines.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 20_000}

_roots: dict[tuple[str, str | None], str] = {}
_roots_lock = threading.Lock()
_temp_table_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _scratch_root(spark: SparkSession) -> str:
    """Get or create a directory under ``spark.checkpoint.dir``, deleted on application exit."""
    sc = spark.sparkContext
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _roots_lock:
        key = (sc.applicationId, checkpoint_dir)
        if key not in _roots:
            root = files.join(
                checkpoint_dir or tempfile.gettempdir(), f"logmill-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = files.resolve(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _roots[key] = root
        return _roots[key]


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path for temporary data that is deleted on application exit."""
    return files.join(_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def table_path(spark: SparkSession) -> str:
    """Return a scratch table path, registered for cleanup if inside ``short_lived_tables``."""
    path = scratch_path(spark)
    if (temp_paths := _temp_table_paths.get()) is not None:
        temp_paths.append(path)
    return path


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    path = table_path(spark)
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    enable_skew_join_optimization(spark)
    with freeing_shuffles(spark):
        df.write.options(**_NO_SUCCESS_MARKER, **_COMPRESSION, **size_options).parquet(
            path
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_col`` to allow partition pruning.

    Small row groups let many tasks read a partition in parallel, even if few tasks wrote it.
    """
    spark = df.sparkSession
    with freeing_shuffles(spark):
        writer = df.write.options(**_COMPRESSION, **_SMALL_ROW_GROUPS)
        writer.partitionBy(partition_col).parquet(path := table_path(spark))
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_sums(
    df: DataFrame, value_exprs: Mapping[str, Column], rows_per_file: int | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and sum each of ``value_exprs`` in the same pass. True counts as 1."""
    aggregates = {name: F.sum(expr.cast("long")) for name, expr in value_exprs.items()}
    materialized_df, sums = materialize_with_metrics(df, aggregates, rows_per_file)
    return materialized_df, {name: total or 0 for name, total in sums.items()}


def materialize_with_metrics(
    df: DataFrame, aggregates: Mapping[str, Column], rows_per_file: int | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *agg_exprs), rows_per_file)
    return (
        materialized_df,
        _await_observed_metrics(observation)
        or materialized_df.agg(*agg_exprs).first().asDict(),
    )


def _await_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Wait for the observed metrics, returning an empty dict on timeout.

    Metrics arrive over Spark's listener bus, which drops events when it is overloaded.
    """
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return dict(metrics)


def materialize_with_count(
    df: DataFrame, weight: Column | None = None, rows_per_file: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count its rows or sum ``weight`` if given."""
    value_exprs = {"total": lit(1) if weight is None else weight}
    materialized_df, sums = materialize_with_sums(df, value_exprs, rows_per_file)
    return materialized_df, sums["total"]


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables materialized in this context when it exits.

    Streaming jobs wrap each micro-batch in this context to keep scratch storage bounded.
    """
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.resolve(spark, path)
            fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
