"""Queries for exact and approximate template counts."""

from pyspark.sql import DataFrame, SparkSession

from logmill.functions import masks
from logmill.functions.paths import parent_folder
from logmill.operators import sketches
from logmill.operators import template_reports as reports
from logmill.operators.parsing import drop_empty, with_template
from logmill.operators.templates import generate_templates
from logmill.queries.inputs import (
    load_corpus_messages,
    load_parsed_corpus,
    upload_lines,
)
from logmill.runtime.scratch import materialize
from logmill.sources.tables import UPLOADS, read_table

_SYSTEM = ["dataset"]


def template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines per dataset and non-empty baseline template."""
    return drop_empty(_counts(spark, tables_dir), "template")


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the line count, distinct template count and template density per dataset."""
    return reports.summarize(_counts(spark, tables_dir), _SYSTEM)


def top_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent templates per dataset."""
    return reports.top_templates(_counts(spark, tables_dir), _SYSTEM)


def rare_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return templates with counts at least three standard deviations below the dataset mean."""
    return reports.rare_counts(materialize(template_counts(spark, tables_dir)), _SYSTEM)


def level_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count corpus lines by hour, dataset and log level."""
    return reports.level_timeline(load_parsed_corpus(spark, tables_dir))


def approx_template_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct messages and baseline and model templates, per dataset and overall."""
    df = load_corpus_messages(spark, tables_dir).withColumn(
        "dataset", parent_folder("source_file")
    )
    df = with_template(df, "baseline", "message", masks.BASELINE_MASKS)
    df = with_template(df, "model", "message", masks.WEAK_MASKS)
    metric_columns = {
        "messages": "message",
        "baseline_templates": "baseline",
        "model_templates": "model",
    }
    return sketches.approx_cardinality(df, "dataset", metric_columns)


def approx_frequent_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return templates that cover at least 0.5% of upload lines, with approximate counts."""
    return sketches.approx_frequent(
        _upload_templates(spark, tables_dir), "model_template"
    )


def approx_template_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct template counts for each upload date."""
    upload_dates_df = read_table(spark, tables_dir, UPLOADS).selectExpr(
        "upload_id", "date(created_at) AS day"
    )
    templates_df = _upload_templates(spark, tables_dir).join(
        upload_dates_df, "upload_id"
    )
    return sketches.approx_growth(templates_df, "model_template")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.template_counts(load_parsed_corpus(spark, tables_dir), _SYSTEM)


def _upload_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_empty(
        generate_templates(upload_lines(spark, tables_dir)), "model_template"
    )
