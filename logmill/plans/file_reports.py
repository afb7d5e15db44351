"""Build the summary, top-template and anomaly reports for each parsed log file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logmill.operators import template_reports
from logmill.plans.preprocess import read_per_file
from logmill.runtime import files
from logmill.runtime.ordering import with_row_numbers
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    run_concurrently,
)
from logmill.sources.stage_files import write_csv, write_partitioned_csv

SUMMARY = "summary_metrics"
TOP = "top_templates"
ANOMALIES = "anomalies"

_FILE_KEY = ["source_file", "dataset"]


@dataclass(frozen=True)
class FileReports:
    """The per-file reports. ``position`` orders each file's rows in ``top`` and ``rare``."""

    summary: DataFrame
    top: DataFrame
    rare: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union the reports, adding a ``report`` name and filling missing columns with nulls."""
        top = self.top.withColumn("report", lit("top"))
        rare = self.rare.withColumn("report", lit("rare"))
        summary = self.summary.selectExpr("*", "'summary' AS report", "1L AS position")
        df = top.unionByName(rare, True).unionByName(summary, True)
        return df.select(
            *dict.fromkeys(["report", "source_file", "position", *df.columns])
        )


def build_file_reports(parsed: DataFrame) -> FileReports:
    """Build all three reports from a single aggregation of template counts per file."""
    counts = materialize(template_reports.template_counts(parsed, _FILE_KEY))
    rare, rare_count = materialize_with_count(
        template_reports.rare_counts(counts.filter(col("template") != ""), _FILE_KEY)
    )
    return FileReports(
        summary=template_reports.summarize(counts, _FILE_KEY),
        top=template_reports.top_templates(counts, _FILE_KEY).withColumnRenamed(
            "rank", "position"
        ),
        rare=with_row_numbers(
            rare, "position", _FILE_KEY, ["count", "template"], rare_count
        ),
    )


def report_parsed_logs(
    spark: SparkSession, parsed_dir: str, output_dir: str
) -> FileReports:
    """Build reports from the output of ``preprocess_log_tree`` and write them as CSV.

    Only files with rare templates get a partition under ``anomalies``.
    """
    reports = build_file_reports(read_per_file(spark, parsed_dir))
    summary, top, anomalies = (
        files.join(output_dir, name) for name in (SUMMARY, TOP, ANOMALIES)
    )
    run_concurrently(
        spark,
        lambda: write_csv(reports.summary.orderBy("dataset", "source_file"), summary),
        lambda: write_partitioned_csv(reports.top, top, "source_file", "position"),
        lambda: write_partitioned_csv(
            reports.rare, anomalies, "source_file", "position"
        ),
    )
    return reports
