"""Mine the slices of a leaf in parallel, with exactly the same result as mining sequentially.

A *change point* is a line that creates or generalizes a cluster. No other line modifies the leaf,
so its state at any position can be rebuilt by replaying only the preceding change points. They are
rare: a cluster is created once and generalized at most once per token.

Change points are found speculatively. Many slices run in parallel against the confirmed and
candidate change points found so far, and each reports its own. The first slice has its complete
history, so its result is correct. If it reports nothing unexpected, the second slice's history was
complete too, and so on up to the first misprediction. Change points from later slices become the
candidates for the next pass. Every pass finalizes at least one slice, so speculation affects only
run time.

Per-leaf progress is also kept in a table; each pass returns just three sums to the driver.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from logmill.operators.mining.placing import place_texts
from logmill.operators.mining.replaying import (
    replay_full_history,
    replay_relevant_history,
)
from logmill.operators.mining.slicing import Slices
from logmill.runtime.scratch import materialize, materialize_with_sums

logger = logging.getLogger(__name__)

# Early slices have little history and mostly report the same clusters, so trials start small.
_INITIAL_TRIAL_SLICES = 64
_TRIAL_GROWTH_FACTOR = 8

_LINE_COLUMNS = ["_leaf", "_slice", "_position", "_text", "_threshold"]
_CHANGE_POINT_COLUMNS = [*_LINE_COLUMNS, "_cluster"]
_IN_SPAN = "_slice >= _from AND _slice < _to"


def with_replays(texts: DataFrame, slices: Slices, slice_rows: int) -> DataFrame:
    """Assign routed texts to a ``_slice`` and add the history rows each slice must replay first."""
    sliced = slices.assign(texts)
    skewed_rows = sliced.filter(isnotnull("_slice")).select(
        *_LINE_COLUMNS, "_saved_id", "_own"
    )
    history = _LeafHistory(
        materialize(skewed_rows.sortWithinPartitions("_slice")), slice_rows // 4
    )
    pending_leaves = slices.leaves.withColumn("_from", lit(0))
    history.settle(pending_leaves)
    replay_rows = history.replays(
        history.spans(pending_leaves.withColumn("_to", col("_slices")))
    )
    base_rows = sliced.filter(col("_own") | isnull("_slice"))
    return base_rows.unionByName(replay_rows, allowMissingColumns=True)


@dataclass(frozen=True)
class _SliceSpans:
    """Per-leaf slice ranges ``[_from, _to)`` with a ``_long`` history flag, and their totals."""

    table: DataFrame
    slices: int
    later_slices: int
    long_leaves: int


def _filter_to_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return df.join(spans, "_leaf").filter(_IN_SPAN).select(df.columns)


class _LeafHistory:
    """The saved clusters and the confirmed or candidate change points of the skewed leaves.

    A leaf's history is *long* if it exceeds ``max_full_replay_rows`` rows. Each slice then receives
    only the clusters its lines could match, so no task has to hold them all.
    """

    def __init__(self, skewed_rows: DataFrame, max_full_replay_rows: int):
        placeholder_founder = col("_position").alias("_founder")
        keyed_rows = skewed_rows.withColumn(
            "_cluster", struct("_saved_id", placeholder_founder)
        )
        self._lines = skewed_rows.filter("_own")
        self._saved = keyed_rows.filter("NOT _own").drop("_slice")
        self._turning_points = keyed_rows.select(*_CHANGE_POINT_COLUMNS).limit(0)
        self._short_rows = max_full_replay_rows

    def settle(self, pending_leaves: DataFrame) -> None:
        """Find the change points of every slice except each leaf's last, which has no dependents."""
        parallelism = self._lines.sparkSession.sparkContext.defaultParallelism
        trial_size = f"least(greatest({_INITIAL_TRIAL_SLICES}, {_TRIAL_GROWTH_FACTOR} * _from), {parallelism})"
        trial_end = expr(f"least(_from + {trial_size}, _slices - 1)")
        while (trial := self.spans(pending_leaves.withColumn("_to", trial_end))).slices:
            logger.info("trying %d of %d open slices", trial.slices, trial.later_slices)
            pending_leaves = trial.table.join(self._try(trial), "_leaf", "left").select(
                "_leaf", "_slices", coalesce(col("_surprise") + 1, "_to").alias("_from")
            )

    def spans(self, leaves: DataFrame) -> _SliceSpans:
        """Materialize the non-empty spans of ``leaves`` and flag those with a long history."""
        long_flags = (
            self._rows()
            .groupBy("_leaf")
            .agg((count("*") > self._short_rows).alias("_long"))
        )
        spans_df, totals = materialize_with_sums(
            leaves.filter("_from < _to")
            .join(long_flags, "_leaf", "left")
            .fillna(False, "_long"),
            {
                "slices": expr("_to - _from"),
                "later_slices": expr("_slices - 1 - _from"),
                "long_leaves": col("_long"),
            },
        )
        return _SliceSpans(spans_df, **totals)

    def replays(self, spans: _SliceSpans) -> DataFrame:
        """Return the saved clusters and earlier change points each slice in ``spans`` needs."""
        replay_rows = replay_full_history(self._rows(), spans.table.filter("NOT _long"))
        if spans.long_leaves:
            long_leaves = spans.table.filter("_long")
            history = self._rows().join(long_leaves, "_leaf", "left_semi")
            replay_rows = replay_rows.unionByName(
                replay_relevant_history(history, self._lines_of(long_leaves))
            )
        return replay_rows.drop("_cluster").withColumn("_own", lit(False))

    def _rows(self) -> DataFrame:
        return self._saved.unionByName(self._turning_points, allowMissingColumns=True)

    def _lines_of(self, spans: DataFrame) -> DataFrame:
        """Return the lines in ``spans``. A min/max filter lets the scan skip most other slices."""
        start, stop = spans.agg(F.min("_from"), F.max("_to")).first()
        return _filter_to_spans(
            self._lines.filter(col("_slice").between(start, stop - 1)), spans
        )

    def _try(self, trial: _SliceSpans) -> DataFrame:
        """Run ``trial``, update the change points and return each leaf's first mispredicted slice.

        The slice is returned as ``_surprise``. With a full replay, only an unpredicted change point
        is a misprediction, since a false candidate replays as an ordinary line. With a replay
        filtered by cluster, the candidates must match the reported change points exactly.
        """
        trial_rows = self._lines_of(trial.table).unionByName(self.replays(trial))
        assignments = place_texts(
            trial_rows, _LINE_COLUMNS, partitions=2 * trial.slices
        )
        reported = assignments.filter(isnotnull("change")).select(
            *_LINE_COLUMNS, struct("_saved_id", "_founder").alias("_reported")
        )
        comparison = materialize(
            self._turning_points.join(reported, _LINE_COLUMNS, "full")
            .join(trial.table, "_leaf", "left")
            .select(
                *_CHANGE_POINT_COLUMNS,
                "_reported",
                "_long",
                expr(_IN_SPAN).alias("_tried"),
            )
        )
        cluster = when(col("_tried"), col("_reported")).otherwise(col("_cluster"))
        updated = comparison.select(*_LINE_COLUMNS, cluster.alias("_cluster"))
        self._turning_points = updated.filter(isnotnull("_cluster"))
        is_mispredicted = "_cluster IS NULL OR _long AND NOT _cluster <=> _reported"
        mispredictions = comparison.filter("_tried").filter(is_mispredicted)
        return mispredictions.groupBy("_leaf").agg(F.min("_slice").alias("_surprise"))
