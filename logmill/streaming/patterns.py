"""Streams that detect log patterns. Uploads must arrive complete and in ID order.

Their state is unbounded and useful to other jobs, so it is persisted in a store's tables, and
each micro-batch runs as a batch job against those tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from logmill.operators.mining.clusters import DEFAULT_SETTINGS, MiningSettings
from logmill.operators.parsing import clean_lines, drop_empty
from logmill.operators.templates import AnyPredictor, generate_templates
from logmill.plans.upkeep import TRACKED_CLUSTERS, tracked_changes
from logmill.runtime.sizes import exclude_known_keys
from logmill.sources.store import APPEND, UPSERT, Store
from logmill.sources.tables import TEMPLATE_MEMORY, UPLOAD_LINES, Table
from logmill.streaming.running import start_into_store

NEW_TEMPLATES = Table(
    "new_templates",
    f"model_template string, {UPLOAD_LINES.schema}",
    ("model_template",),
)


def stream_mine_clusters(
    lines: DataFrame,
    store: Store,
    settings: MiningSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally mine upload lines into ``TRACKED_CLUSTERS``, matching a single batch run."""
    compute_changes = partial(tracked_changes, store=store, settings=settings)
    return start_into_store(
        clean_lines(lines), store, TRACKED_CLUSTERS, UPSERT, every, compute_changes
    )


def stream_new_templates(
    lines: DataFrame,
    store: Store,
    predictor: AnyPredictor = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first line of each template not in template memory to ``NEW_TEMPLATES`` once."""

    def find_new_templates(batch_df: DataFrame) -> DataFrame:
        key = list(NEW_TEMPLATES.key)
        known_df = (
            store.read(TEMPLATE_MEMORY)
            .select(key)
            .union(store.read(NEW_TEMPLATES).select(key))
        )
        first_lines_df = (
            generate_templates(batch_df, predictor)
            .groupBy("model_template")
            .agg(F.min(struct(*UPLOAD_LINES.key, "raw")).alias("first"))
            .select("model_template", "first.*")
        )
        return exclude_known_keys(
            drop_empty(first_lines_df, "model_template"), known_df, key
        )

    return start_into_store(
        clean_lines(lines), store, NEW_TEMPLATES, APPEND, every, find_new_templates
    )
