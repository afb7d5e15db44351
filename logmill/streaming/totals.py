"""Streaming aggregations that maintain running totals for dashboards.

Spark's state store holds the totals, and those changed by a micro-batch are upserted into a
store. There is no watermark: lines can arrive days late and must still count in their event hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from logmill.functions.headers import truncate_to_hour
from logmill.operators.memory import enrich_labels
from logmill.operators.parsing import (
    clean_lines,
    drop_empty,
    filter_without_pushdown,
    with_bracket_time,
)
from logmill.operators.rules import RuleSet, apply_rules
from logmill.operators.templates import AnyPredictor, generate_templates
from logmill.sources.store import UPSERT, Store
from logmill.sources.tables import Table
from logmill.streaming.running import start_into_store

TEMPLATE_TOTALS = Table(
    "template_totals",
    "model_template string, lines long, first_event timestamp_ntz, last_event timestamp_ntz",
    ("model_template",),
)
LABEL_WINDOWS = Table(
    "label_windows",
    "hour timestamp_ntz, final_label string, severity string, lines long",
    ("hour", "final_label", "severity"),
)


def stream_template_counts(
    lines: DataFrame,
    store: Store,
    predictor: AnyPredictor = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each template's line count and first and last event time in ``TEMPLATE_TOTALS``."""
    templated_df = generate_templates(with_bracket_time(clean_lines(lines)), predictor)
    totals_df = (
        drop_empty(templated_df, "model_template")
        .groupBy(*TEMPLATE_TOTALS.key)
        .agg(
            count("*").alias("lines"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return start_into_store(totals_df, store, TEMPLATE_TOTALS, UPSERT, every)


def stream_label_windows(
    lines: DataFrame,
    rules: RuleSet,
    metadata: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Count timestamped lines by hour, label and severity in ``LABEL_WINDOWS``."""
    timestamped_df = filter_without_pushdown(
        with_bracket_time(clean_lines(lines)), isnotnull("event_time")
    )
    totals_df = (
        enrich_labels(apply_rules(timestamped_df, rules), metadata)
        .withColumn("hour", truncate_to_hour(col("event_time")))
        .groupBy(*LABEL_WINDOWS.key)
        .agg(count("*").alias("lines"))
    )
    return start_into_store(totals_df, store, LABEL_WINDOWS, UPSERT, every)
