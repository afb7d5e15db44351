"""Convert the template memory into human-readable substring rules that need no model.

The output directory contains ``label_rules.json`` (the active rules followed by the drafts) and
``conflicts`` (the substrings dropped because their entries have conflicting labels).
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    desc,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from logmill.functions.labels import METADATA_DEFAULTS, is_resolved, resolved
from logmill.functions.masks import ALLOWED_TAGS
from logmill.functions.text import strip
from logmill.operators.memory import look_up_template_labels
from logmill.operators.rules import Fields, RuleSet
from logmill.operators.templates import AnyPredictor, generate_templates
from logmill.plans.labelling import require_predictor
from logmill.runtime import files
from logmill.runtime.ordering import with_row_numbers
from logmill.runtime.scratch import materialize, materialize_with_sums
from logmill.sources.config import read_rules, write_rules
from logmill.sources.stage_files import write_csv
from logmill.sources.store import Store
from logmill.sources.tables import LABEL_RULES, TEMPLATE_MEMORY

logger = logging.getLogger(__name__)

RULE_FILE = "label_rules.json"
CONFLICTS = "conflicts"


def draft_rules(
    lines: DataFrame, store: Store, output_dir: str, predictor: AnyPredictor = None
) -> DataFrame:
    """Write draft substring rules from the template memory and evaluate them on the ``raw`` lines.

    Returns each draft's substring (``needle``), ``position`` and ``label``. Longer substrings take
    precedence. ``matched_lines`` counts all matches regardless of other rules, ``won_lines`` counts
    the lines where the draft is the rule applied, and ``gained_lines`` counts the subset of those
    that the memory leaves unlabelled. The store is not modified.
    """
    require_predictor(store, predictor)
    memory = store.read(TEMPLATE_MEMORY)
    active_rules = store.read(LABEL_RULES)
    labels_agree = col("label") == col("other_label")
    substrings, counts = materialize_with_sums(
        _needles(memory), {"drafts": labels_agree, "dropped": ~labels_agree}
    )
    logger.info(
        "%(drafts)d rules drafted, %(dropped)d needles dropped for conflicts", counts
    )
    write_csv(substrings.filter(~labels_agree), files.join(output_dir, CONFLICTS))

    order = [desc(length("needle")), "needle"]
    drafts = with_row_numbers(
        substrings.filter(labels_agree), "position", [], order, counts["drafts"]
    )
    drafts = materialize(drafts.select("needle", "position", "label"))
    rule_dfs = [
        active_rules.selectExpr("*", "false is_draft"),
        _drafts_to_rules(drafts).selectExpr("*", "true"),
    ]
    path = files.join(output_dir, RULE_FILE)
    write_rules(DataFrame.union(*rule_dfs), path, order=["is_draft", "priority"])

    auto_labelled = look_up_template_labels(
        generate_templates(lines.select("raw"), predictor), memory
    )
    hits = _count_rule_matches(
        auto_labelled, RuleSet(read_rules(store.spark, path, strict=True))
    )
    hits = hits.withColumn("position", col("priority") - active_rules.count() + 1).drop(
        "priority"
    )
    report = drafts.join(hits, "position", "left").fillna(0)
    return report.select(*drafts.columns, *hits.drop("position").columns)


def longest_literal(template: Column | str) -> Column:
    """Split a template on its tags and return the longest stripped literal (the first on a tie)."""
    literals = transform(split(template, "|".join(ALLOWED_TAGS)), strip)
    return aggregate(
        literals,
        lit(""),
        lambda acc, literal: when(length(literal) > length(acc), literal).otherwise(
            acc
        ),
    )


def _needles(memory: DataFrame) -> DataFrame:
    """Return each candidate substring with its entry count and minimum and maximum label."""
    candidates = memory.select(
        lower(longest_literal("model_template")), resolved("label")
    )
    valid = candidates.toDF("needle", "label").filter(
        "needle != '' AND label IS NOT NULL"
    )
    return valid.groupBy("needle").agg(
        F.min("label").alias("label"),
        F.max("label").alias("other_label"),
        count("*").alias("entries"),
    )


def _drafts_to_rules(drafts: DataFrame) -> DataFrame:
    rules = drafts.select(
        col("position").alias("priority"),
        format_string("draft-%d", "position").alias("rule_id"),
        lit("Drafted from the template memory").alias("description"),
        array(struct(lit("raw"), "needle")).alias("match_any"),
        struct("label", *(lit(None) for _ in METADATA_DEFAULTS)).alias("outcome"),
    )
    return LABEL_RULES.conform(rules)


def _count_rule_matches(auto_labelled: DataFrame, rules: RuleSet) -> DataFrame:
    lines = auto_labelled.select(
        "raw", (~is_resolved("auto_label")).alias("unlabelled")
    )
    matches = rules.match_all(lines, Fields.of_line(lines))
    is_first_match = col("place") == 0
    return (
        matches.select(
            "unlabelled", posexplode("rule_priorities").alias("place", "priority")
        )
        .groupBy("priority")
        .agg(
            count("*").alias("matched_lines"),
            count_if(is_first_match).alias("won_lines"),
            count_if(is_first_match & col("unlabelled")).alias("gained_lines"),
        )
    )
