"""Reports on labelled lines, and audits of the rules and the memory that labelled them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode_outer,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from logmill.functions.headers import truncate_to_hour
from logmill.functions.labels import HIGH_SEVERITY, UNKNOWN, is_resolved, parse_tags
from logmill.operators.labelling import MODES
from logmill.operators.parsing import drop_empty, with_bracket_time
from logmill.operators.rules import MODEL_FIELDS, Fields, RuleSet
from logmill.operators.training import correct_templates
from logmill.runtime.ordering import with_running_totals
from logmill.runtime.scratch import materialize, materialize_with_sums


def label_distribution(groups: DataFrame) -> DataFrame:
    """Count lines per label after the rules and after learning, from ``LabellingResult.groups``."""
    unpivoted = groups.selectExpr(
        "stack(2, label_after_rules, lines, 0L, final_label, 0L, lines) "
        "AS (final_label, after_rules, after_learning)"
    )
    totals = (F.sum(stage).alias(stage) for stage in ("after_rules", "after_learning"))
    return unpivoted.groupBy("final_label").agg(*totals)


def label_sources(groups: DataFrame) -> DataFrame:
    """Count lines per label and source (rule or memory), from ``LabellingResult.groups``."""
    return groups.groupBy("final_label", "label_source").agg(
        F.sum("lines").alias("lines")
    )


def tag_counts(groups: DataFrame) -> DataFrame:
    """Count lines, high-severity lines and unique labels per tag in ``LabellingResult.groups``."""
    high_lines = when(col("severity") == HIGH_SEVERITY, col("lines")).otherwise(0)
    return (
        groups.groupBy("tags", "final_label")
        .agg(F.sum("lines").alias("all"), F.sum(high_lines).alias("high"))
        .withColumn("tag", explode(parse_tags("tags")))
        .groupBy("tag")
        .agg(
            F.sum("all").alias("lines"),
            F.sum("high").alias("high_lines"),
            count_distinct("final_label").alias("labels"),
        )
    )


def team_workload(labelled: DataFrame, upload_col: str) -> DataFrame:
    """Count lines per team, label and severity, with their share of the team's total.

    ``uploads`` counts the distinct values of ``upload_col``.
    """
    group_keys = ["owner_team", "final_label", "severity"]
    per_upload = labelled.groupBy(*group_keys, upload_col).count()
    totals = per_upload.groupBy(*group_keys).agg(
        F.sum("count").alias("lines"), count("*").alias("uploads")
    )
    team_lines = F.sum("lines").over(Window.partitionBy("owner_team"))
    return totals.withColumn("team_share", col("lines") / team_lines)


def unlabelled_backlog(labelled: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rank the clusters with unlabelled lines by how many lines a new rule would label.

    ``uploads`` counts the distinct values of the first ``order`` column, and
    ``cumulative_share`` is the fraction of all unlabelled lines up to and including this rank.
    """
    is_unlabelled = ~is_resolved("final_label")
    per_upload = labelled.groupBy("cluster_id", order[0]).agg(
        count_if(is_unlabelled).alias("open"),
        F.min(when(is_unlabelled, struct(*order, "raw"))).alias("first"),
        F.max(struct(*order, "cluster_template")).alias("last"),
    )
    clusters = per_upload.groupBy("cluster_id").agg(
        F.max("last")["cluster_template"].alias("template"),
        F.min("first")["raw"].alias("example"),
        F.sum("open").alias("lines"),
        count("first").alias("uploads"),
    )
    amounts = {"rank": lit(1), "covered": col("lines")}
    backlog, totals = materialize_with_sums(clusters.filter("lines > 0"), amounts)
    ranked = with_running_totals(
        backlog, [desc("lines"), "cluster_id"], amounts, totals["rank"]
    )
    share = try_divide("covered", lit(totals["covered"])).alias("cumulative_share")
    return ranked.select(
        "cluster_id", "rank", "template", "example", "lines", "uploads", share
    )


def find_label_bursts(
    labelled: DataFrame, order: Sequence[str], hours: int = 24, min_z: int = 3
) -> DataFrame:
    """Find the hours in which a label's line count spikes relative to the preceding ``hours``.

    Lines are bucketed by timestamp, and empty hours count as 0. ``z_score`` uses the population
    standard deviation, with a minimum of 1, and is compared with ``min_z`` in exact integers.
    ``example`` is the hour's first line. The window runs over one row per label and hour.
    """
    counts = (
        with_bracket_time(labelled)
        .groupBy("final_label", truncate_to_hour(col("event_time")).alias("hour"))
        .agg(count("*").alias("lines"), min_by("raw", struct(*order)).alias("example"))
    )
    epoch_hour = expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', hour)")
    window = (
        Window.partitionBy("final_label").orderBy(epoch_hour).rangeBetween(-hours, -1)
    )
    lines = col("lines").cast("decimal(14, 0)")
    total, sum_sq = (
        coalesce(F.sum(x).over(window), lit(0)) for x in (lines, lines * lines)
    )
    # Scale the deviation by ``hours`` and the variance by its square so that both stay integers.
    deviation = hours * lines - total
    variance = greatest(hours * sum_sq - total * total, lit(hours**2))
    scored = counts.filter(isnotnull("hour")).select(
        "final_label",
        "hour",
        "lines",
        (total.cast("double") / hours).alias("baseline_mean"),
        (deviation / sqrt(variance)).alias("z_score"),
        "example",
        ((deviation > 0) & (deviation * deviation >= min_z**2 * variance)).alias(
            "is_burst"
        ),
    )
    return scored.filter("is_burst").drop("is_burst")


def mode_agreement(compared: DataFrame) -> DataFrame:
    """Count ``compare_modes`` lines by their three labels, and flag whether the labels ``agree``.

    Every unresolved label is reported as ``unknown``.
    """
    label_cols = [f"{mode}_label" for mode in MODES]
    normalized = (
        when(is_resolved(c), col(c)).otherwise(UNKNOWN).alias(c) for c in label_cols
    )
    counts = compared.groupBy(*normalized).agg(F.sum("lines").alias("lines"))
    return counts.withColumn("agree", least(*label_cols) == greatest(*label_cols))


def rule_coverage(predicted: DataFrame, rules: RuleSet) -> DataFrame:
    """Count how often each rule matches and wins (matches first) in ``predict_logs`` output.

    ``status`` is ``dead`` if it never matches, ``shadowed`` if it never wins, else ``active``.
    """
    match_counts = (
        rules.match_all(predicted, Fields.of_line(predicted, *MODEL_FIELDS))
        .select(posexplode_outer("rule_priorities").alias("place", "priority"))
        .groupBy("priority")
        .agg(
            count("*").alias("matched_lines"),
            count_if(col("place") == 0).alias("won_lines"),
        )
    )
    status = (
        when(col("matched_lines") == 0, "dead")
        .when(col("won_lines") == 0, "shadowed")
        .otherwise("active")
    )
    coverage = rules.table.select("priority", "rule_id").join(
        match_counts, "priority", "left"
    )
    return coverage.fillna(0, ["matched_lines", "won_lines"]).withColumn(
        "status", status
    )


def rule_overlaps(lines: DataFrame, order: Sequence[str], rules: RuleSet) -> DataFrame:
    """Count the lines on which one rule shadows another, with the first as an ``example``."""
    shadowed_priorities = F.slice("rule_priorities", 2, size("rule_priorities"))
    pairs = (
        rules.match_all(lines, Fields.of_line(lines))
        .withColumn("loser_priority", explode(shadowed_priorities))
        .groupBy(get("rule_priorities", 0).alias("winner_priority"), "loser_priority")
        .agg(count("*").alias("lines"), min_by("raw", struct(*order)).alias("example"))
    )
    for side in ("winner", "loser"):
        pairs = rules.with_outcome(pairs, side, col(f"{side}_priority"))
    same_label = expr("winner.final_label <=> loser.final_label").alias("same_label")
    return pairs.select(
        "winner_priority", "loser_priority", "lines", same_label, "example"
    )


def memory_conflicts(labelled: DataFrame, templates: DataFrame) -> DataFrame:
    """Find the templates whose saved label differs from one the rules assign to their lines.

    ``labelled`` holds lines with ``model_template`` and the ``final_label`` of ``apply_rules``. The
    window runs over at most one row per rule for each template.
    """
    saved = templates.filter(col("model_template") != "")
    counts = labelled.groupBy(
        "model_template", col("final_label").alias("rule_label")
    ).agg(count("*").alias("lines"))
    totals = counts.withColumn(
        "template_lines", F.sum("lines").over(Window.partitionBy("model_template"))
    )
    return (
        materialize(totals.filter(is_resolved("rule_label")))
        .join(
            saved.select("model_template", col("label").alias("saved_label")),
            "model_template",
        )
        .filter("rule_label != saved_label")
        .select(
            "model_template", "rule_label", "saved_label", "lines", "template_lines"
        )
    )


def memory_usage(
    templated: DataFrame, upload_col: str, templates: DataFrame
) -> DataFrame:
    """Return the matched line count and last matching upload for each template memory entry.

    An entry is not ``well_formed`` if repairing its template would change it. The default
    predictor is unlikely ever to produce such a template. This happens with imported label maps.
    """
    usage = templated.groupBy("model_template").agg(
        count("*").alias("lines"), F.max(upload_col).alias(f"last_{upload_col}")
    )
    entries = templates.select(
        "model_template", "label", col("model_template").alias("repaired")
    )
    validated = correct_templates(entries, "repaired").selectExpr(
        "model_template", "label", "repaired = model_template AS well_formed"
    )
    non_empty_usage = drop_empty(usage, "model_template")
    return validated.join(non_empty_usage, "model_template", "left").fillna(0, "lines")
