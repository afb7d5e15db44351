"""Label reports for the upload lines, and audits of the rules and memory tables."""

from pyspark.sql import DataFrame, SparkSession

from logmill.operators import label_reports as reports
from logmill.operators import memory
from logmill.operators.labelling import (
    BOTH,
    RULES,
    LabellingResult,
    compare_modes,
    label_logs,
    predict_logs,
)
from logmill.operators.rules import apply_rules
from logmill.operators.templates import generate_templates
from logmill.plans.labelling import load_knowledge
from logmill.queries.inputs import (
    UPLOAD_KEY,
    load_active_rules,
    create_scratch_store,
    upload_lines,
)
from logmill.sources.tables import TEMPLATE_MEMORY, read_table


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines per label after applying the rules, and again after learning."""
    return reports.label_distribution(_run_labelling(spark, tables_dir).groups)


def label_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines by label and source: a rule, an existing memory entry or a new one."""
    return reports.label_sources(_run_labelling(spark, tables_dir).groups)


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate lines, high-severity lines and labels per tag."""
    return reports.tag_counts(_run_labelling(spark, tables_dir).groups)


def learning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each memory table's existing entries and those learned from the uploads."""
    result = _run_labelling(spark, tables_dir)
    learned_counts = {kind: updates.count for kind, updates in result.lessons.items()}
    return memory.learning_summary(result.knowledge.memory, learned_counts)


def team_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines that the rules and metadata assign to each team, by label and severity."""
    return reports.team_workload(
        _run_labelling(spark, tables_dir, RULES).lines, "upload_id"
    )


def unlabelled_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clusters whose lines are still unlabelled, largest first."""
    return reports.unlabelled_backlog(
        _run_labelling(spark, tables_dir).lines, UPLOAD_KEY
    )


def detect_label_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hours when a label's count is 3+ standard deviations above its trailing-day baseline."""
    return reports.find_label_bursts(
        _run_labelling(spark, tables_dir).lines, UPLOAD_KEY
    )


def mode_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines by the combination of labels assigned by the three labelling modes."""
    context = load_knowledge(create_scratch_store(spark, tables_dir))
    comparison = compare_modes(upload_lines(spark, tables_dir), UPLOAD_KEY, context)
    return reports.mode_agreement(comparison)


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines each rule matches and those where it takes precedence."""
    context = load_knowledge(create_scratch_store(spark, tables_dir))
    predictions = predict_logs(upload_lines(spark, tables_dir), UPLOAD_KEY, context)
    return reports.rule_coverage(predictions, context.rules)


def rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rule pairs where one shadows the other on lines that both match."""
    lines = upload_lines(spark, tables_dir)
    return reports.rule_overlaps(
        lines, UPLOAD_KEY, load_active_rules(spark, tables_dir)
    )


def memory_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored template labels that conflict with the active rules."""
    templated = generate_templates(upload_lines(spark, tables_dir))
    labelled = apply_rules(templated, load_active_rules(spark, tables_dir))
    return reports.memory_conflicts(
        labelled, read_table(spark, tables_dir, TEMPLATE_MEMORY)
    )


def memory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the usage of each template memory entry to identify stale entries."""
    templated = generate_templates(upload_lines(spark, tables_dir))
    template_memory = read_table(spark, tables_dir, TEMPLATE_MEMORY)
    return reports.memory_usage(templated, "upload_id", template_memory)


def _run_labelling(
    spark: SparkSession, tables_dir: str, mode: str = BOTH
) -> LabellingResult:
    context = load_knowledge(create_scratch_store(spark, tables_dir))
    return label_logs(upload_lines(spark, tables_dir), UPLOAD_KEY, context, mode)
