"""Stateless streams that process each line and append it to Parquet files exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logmill.functions.labels import HIGH_SEVERITY
from logmill.functions.paths import safe_folder_name
from logmill.operators.memory import enrich_labels
from logmill.operators.parsing import (
    PARSED_SCHEMA,
    clean_lines,
    parse_logs,
    filter_without_pushdown,
    with_bracket_time,
)
from logmill.operators.rules import RuleSet, apply_rules
from logmill.sources.tables import UPLOAD_LINES, Table
from logmill.streaming.running import start

ALERTS = Table(
    "alerts",
    "upload_id long, line_no long, owner_team string, final_label string, tags string, "
    "event_time timestamp_ntz, raw string",
    UPLOAD_LINES.key,
)


def stream_parse_logs(
    lines: DataFrame, output_dir: str, year: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of ``source_file, line_no, line`` into a structured table."""
    parsed_df = parse_logs(lines, normalize_levels=True, year=year)
    return start(
        parsed_df.writeStream.format("parquet").option("path", output_dir),
        output_dir,
        every,
    )


def read_parsed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output that ``stream_parse_logs`` has written so far."""
    return spark.read.schema(PARSED_SCHEMA).parquet(output_dir)


def stream_severity_alerts(
    lines: DataFrame,
    rules: RuleSet,
    metadata: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each high-severity upload line to its owner's ``team=...`` partition."""
    labelled_df = enrich_labels(apply_rules(clean_lines(lines), rules), metadata)
    alerts_df = with_bracket_time(
        filter_without_pushdown(labelled_df, col("severity") == HIGH_SEVERITY)
    )
    routed_df = ALERTS.conform(alerts_df).withColumn(
        "team", safe_folder_name(col("owner_team"))
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("team")
        .option("path", output_dir)
    )
    return start(writer, output_dir, every)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts that ``stream_severity_alerts`` has written so far, for all teams."""
    return (
        spark.read.schema(f"{ALERTS.schema}, team string")
        .parquet(output_dir)
        .drop("team")
    )
