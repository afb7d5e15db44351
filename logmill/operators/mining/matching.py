"""Match lines against a read-only catalog. Clusters are not updated, so order does not matter."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from logmill.functions.labels import NO_CLUSTER
from logmill.functions.text import has_text, token_count
from logmill.operators.mining.clusters import DEFAULT_SETTINGS, MiningSettings
from logmill.operators.mining.leaf import Leaf, split
from logmill.operators.mining.placing import split_by_task
from logmill.runtime.scratch import materialize

# Broadcast the catalog if its templates total at most this many characters.
BROADCAST_CHARACTERS = 8_000_000

_MATCH_SCHEMA = "cluster_id long, similarity double, fits boolean"
_MATCH_TYPE = pa.struct(
    {"cluster_id": pa.int64(), "similarity": pa.float64(), "fits": pa.bool_()}
)


def match_clusters(
    lines: DataFrame,
    column: str,
    saved: DataFrame,
    settings: MiningSettings = DEFAULT_SETTINGS,
    max_broadcast_chars: int = BROADCAST_CHARACTERS,
) -> DataFrame:
    """Compare each text with all saved clusters of the same token count, regardless of first token.

    Adds the best ``similarity`` (null if there are no candidates), that cluster's ``cluster_id``
    if it meets the threshold (else -1), and a ``fits`` flag for a full template match.

    A small catalog is broadcast. A large one is shuffled with the lines by token count, with
    salting to spread frequent token counts across tasks.
    """
    templates = saved.filter(has_text("cluster_template")).selectExpr(
        "cluster_id AS _saved_id", "cluster_template AS _text"
    )
    texts = lines.withColumn("_text", coalesce(column, lit("")))
    schema = StructType(
        [*lines.schema, *StructType.fromDDL(_MATCH_SCHEMA)]
    ).toNullable()
    if (templates.agg(F.sum(F.length("_text"))).first()[0] or 0) <= max_broadcast_chars:
        catalog = lines.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, templates.collect()))
        )
        match_fn = partial(_match_broadcast, catalog, lines.columns, settings.threshold)
        return texts.mapInArrow(match_fn, schema)
    match_fn = partial(_match_shuffled, lines.columns, settings.threshold)
    return _salt_and_replicate(texts, templates, settings.slice_rows).mapInArrow(
        match_fn, schema
    )


def _salt_and_replicate(
    texts: DataFrame, templates: DataFrame, rows_per_task: int
) -> DataFrame:
    """Salt texts within each token count and replicate templates to each bucket, sorted first."""
    length = token_count(col("_text")).alias("_length")
    num_buckets = ceil(count("*") / rows_per_task).alias("_shares")
    bucket_counts = materialize(texts.groupBy(length).agg(num_buckets))
    num_partitions = bucket_counts.agg(F.sum("_shares")).first()[0] or 1

    salt = pmod(xxhash64(*texts.columns), "_shares")
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    salted, replicated = (
        df.select("*", length)
        .join(bucket_counts, "_length")
        .withColumn("_salt", salt_expr)
        for df, salt_expr in ((texts, salt), (templates, all_salts))
    )
    return (
        salted.unionByName(replicated, allowMissingColumns=True)
        .withColumn("_task", concat_ws(" ", "_length", "_salt"))
        .repartition(num_partitions, "_task")
        .sortWithinPartitions("_task", asc_nulls_last("_saved_id"))
    )


def _match_broadcast(
    catalog, kept: list[str], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    leaves: dict[int, Leaf] = {}
    _load_clusters(leaves, catalog.value, threshold)
    for batch in batches:
        yield _match_batch(leaves, batch, kept)


def _match_shuffled(
    kept: list[str], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_task, leaves = None, {}
    for batch in batches:
        for task, task_batch in split_by_task(batch):
            if task != current_task:
                current_task, leaves = task, {}
            saved_ids = task_batch["_saved_id"].drop_null().to_pylist()
            templates = task_batch["_text"][: len(saved_ids)].to_pylist()
            _load_clusters(leaves, zip(saved_ids, templates, strict=True), threshold)
            yield _match_batch(leaves, task_batch[len(saved_ids) :], kept)


def _load_clusters(
    leaves: dict[int, Leaf], clusters: Iterable[tuple[int, str]], threshold: float
) -> None:
    for saved_id, template in clusters:
        length = len(split(template))
        if length not in leaves:
            leaves[length] = Leaf(length, threshold)
        leaves[length].add(template, saved_id)


def _match_batch(
    leaves: dict[int, Leaf], batch: pa.RecordBatch, kept: list[str]
) -> pa.RecordBatch:
    texts = batch["_text"].to_numpy(zero_copy_only=False)
    matches = pa.array(
        [_match_text(leaves.get(len(text.split())), text) for text in texts],
        _MATCH_TYPE,
    )
    names = [*kept, *_MATCH_TYPE.names]
    return pa.record_batch(
        [*batch.select(kept).columns, *matches.flatten()], names=names
    )


def _match_text(leaf: Leaf | None, text: str) -> tuple[int, float | None, bool]:
    if leaf is None:
        return NO_CLUSTER, None, False
    best = leaf.compare(text)
    if best is None:
        return NO_CLUSTER, 0.0, False
    if best.similarity < leaf.needed / leaf.length:
        return NO_CLUSTER, best.similarity, False
    is_full_match = best.similarity == len(best.cluster.terms) / leaf.length
    return best.cluster.saved_id, best.similarity, is_full_match
