"""Queries that label upload lines and update the label memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from logmill.functions import masks
from logmill.functions.labels import METADATA_DEFAULTS
from logmill.models.serving import load_model
from logmill.operators import labelling, memory, rules, spreading
from logmill.operators.labelling import BOTH, ML, RULES
from logmill.operators.mining.clusters import mine_clusters
from logmill.operators.parsing import drop_empty, with_template
from logmill.operators.templates import SIGNATURES, WEAK_TEMPLATES, generate_templates
from logmill.plans import bundle, migration, rule_drafts, upkeep
from logmill.plans.labelling import label_batch, load_knowledge, read_labelled
from logmill.plans.model_training import train_template_masker
from logmill.queries.inputs import (
    CORPUS_KEY,
    UPLOAD_KEY,
    load_active_rules,
    create_scratch_store,
    training_corpus,
    upload_lines,
)
from logmill.queries.parsing import csv_records
from logmill.runtime.scratch import scratch_path
from logmill.sources.config import RULES_KIND, parse_rules
from logmill.sources.tables import (
    CONFIG_FILES,
    LABEL_METADATA,
    TEMPLATE_MEMORY,
    read_table,
)

_LABEL_COLUMNS = ["final_label", *METADATA_DEFAULTS]


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first matching rule for each line and the labels it assigns."""
    lines_df = upload_lines(spark, tables_dir)
    return rules.apply_rules(lines_df, load_active_rules(spark, tables_dir)).drop("raw")


def apply_rules_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the active rules to inbox CSV records. Rules can match on any CSV column."""
    labelled_df = rules.apply_rules(
        csv_records(spark, tables_dir), load_active_rules(spark, tables_dir)
    )
    return labelled_df.select("file_id", "row_no", "rule_priority", *_LABEL_COLUMNS)


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label upload lines with the active rules and enrich them with saved metadata."""
    labelled_df = rules.apply_rules(
        upload_lines(spark, tables_dir), load_active_rules(spark, tables_dir)
    )
    return memory.enrich_labels(
        labelled_df, read_table(spark, tables_dir, LABEL_METADATA)
    )


def enrich_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rule labels with severity, owner and tags filled in from saved metadata."""
    return enriched_lines(spark, tables_dir).select(*UPLOAD_KEY, *_LABEL_COLUMNS)


def recall_by_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each line's label in the saved template memory."""
    templated_df = generate_templates(upload_lines(spark, tables_dir)).drop("raw")
    return memory.look_up_template_labels(
        templated_df, read_table(spark, tables_dir, TEMPLATE_MEMORY)
    )


def predict_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each line's template and cluster, and look up its label in the saved memory."""
    knowledge = load_knowledge(create_scratch_store(spark, tables_dir))
    predictions_df = labelling.predict_logs(
        upload_lines(spark, tables_dir), UPLOAD_KEY, knowledge
    )
    return predictions_df.select(*UPLOAD_KEY, "raw", *rules.MODEL_FIELDS)


def label_logs_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all upload lines in one batch using only rules and metadata."""
    return _label_and_export(spark, tables_dir, RULES)


def label_logs_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all upload lines in one batch using only templates, clusters and label memory."""
    return _label_and_export(spark, tables_dir, ML)


def label_logs_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all upload lines in one batch using both label memory and rules."""
    return _label_and_export(spark, tables_dir, BOTH)


def train_and_serve_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a masker on the corpus, reload its checkpoint and label uploads in ``BOTH`` mode."""
    messages_df = training_corpus(spark, tables_dir).select(*CORPUS_KEY, "message")
    pairs_df = drop_empty(
        with_template(messages_df, "template", "message", masks.WEAK_MASKS), "template"
    )
    train_template_masker(
        pairs_df, CORPUS_KEY, model_dir := scratch_path(spark, "masker")
    )
    return label_with_model(spark, tables_dir, model_dir)


def label_with_model(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Label uploads in ``BOTH`` mode with a saved model and an initially empty template memory."""
    model = load_model(spark, model_dir)
    store = create_scratch_store(spark, tables_dir)
    migration.start_template_memory(store, model)
    result = label_batch(
        upload_lines(spark, tables_dir), UPLOAD_KEY, store, predictor=model
    )
    return result.lines.select(*UPLOAD_KEY, *labelling.LABELLED_COLUMNS)


def migrate_template_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate from weak templates to signatures and report the outcome for each saved label."""
    lines_df = upload_lines(spark, tables_dir)
    store = create_scratch_store(spark, tables_dir)
    return migration.migrate_template_memory(
        lines_df, UPLOAD_KEY, store, WEAK_TEMPLATES, SIGNATURES
    )


def learn_template_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the template memory after labelling uploads, with each new entry's source line."""
    templates_df = _label_and_get_memory(spark, tables_dir).templates
    return templates_df.select("model_template", "label", _is_new(), "first.*")


def learn_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cluster memory after labelling uploads, with each new entry's source line."""
    clusters_df = _label_and_get_memory(spark, tables_dir).clusters
    return clusters_df.select("cluster_id", "label", _is_new(), "first.*")


def learn_label_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the label metadata after labelling uploads."""
    metadata_df = _label_and_get_memory(spark, tables_dir).metadata
    return metadata_df.select("label", *METADATA_DEFAULTS, _is_new())


def propagate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propagate rule labels transitively across lines that share a template or cluster."""
    templated_df = generate_templates(upload_lines(spark, tables_dir))
    labelled_df = rules.apply_rules(templated_df, load_active_rules(spark, tables_dir))
    clustered_df = mine_clusters(
        labelled_df.select(*templated_df.columns, "final_label"), "raw", UPLOAD_KEY
    )
    return spreading.propagate_labels(clustered_df, UPLOAD_KEY).select(
        *UPLOAD_KEY, "label", "round"
    )


def load_label_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid rules and conditions from all pending JSON rule files."""
    return parse_rules(read_table(spark, tables_dir, CONFIG_FILES)).select(
        "file_name",
        "priority",
        "rule_id",
        col("match_any.field_name").alias("field_names"),
        col("match_any.needle").alias("needles"),
        "outcome.*",
    )


def import_label_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge pending JSON label maps into the three memory tables and return their contents."""
    config_files_df = read_table(spark, tables_dir, CONFIG_FILES)
    return upkeep.import_label_memory(
        config_files_df, create_scratch_store(spark, tables_dir)
    )


def relabel_after_rule_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel stored lines with the first pending rule file and return those that changed."""
    store = create_scratch_store(spark)
    lines_df = upload_lines(spark, tables_dir)
    old_rules = load_active_rules(spark, tables_dir)
    upkeep.store_ruled_lines(lines_df, old_rules, store)
    pending_df = read_table(spark, tables_dir, CONFIG_FILES).filter(
        col("kind") == RULES_KIND
    )
    first_file_df = pending_df.filter(
        col("file_name") == pending_df.select(F.min("file_name")).scalar()
    )
    changed_df = upkeep.relabel(rules.RuleSet(parse_rules(first_file_df)), store)
    return changed_df.select(*UPLOAD_KEY, "old_label", *_LABEL_COLUMNS)


def draft_rules_from_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft a rule per match substring from the template memory and report its line coverage."""
    lines_df = upload_lines(spark, tables_dir)
    store = create_scratch_store(spark, tables_dir)
    return rule_drafts.draft_rules(lines_df, store, scratch_path(spark, "drafts"))


def export_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all uploads, export a bundle, load it into an empty store and describe that store."""
    source_store = create_scratch_store(spark, tables_dir)
    target_store = create_scratch_store(spark)
    label_batch(upload_lines(spark, tables_dir), UPLOAD_KEY, source_store)
    bundle.export_bundle(source_store, bundle_dir := scratch_path(spark, "bundle"))
    bundle.load_bundle(bundle_dir, target_store)
    return bundle.describe_state(target_store)


def _label_and_export(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    lines_df = upload_lines(spark, tables_dir)
    store = create_scratch_store(spark, tables_dir)
    output_dir = scratch_path(spark, "labelled")
    label_batch(lines_df, UPLOAD_KEY, store, mode, output_dir)
    return read_labelled(spark, output_dir, "upload_id long, line_no long")


def _label_and_get_memory(spark: SparkSession, tables_dir: str) -> memory.Memory:
    lines_df = upload_lines(spark, tables_dir)
    store = create_scratch_store(spark, tables_dir)
    return label_batch(lines_df, UPLOAD_KEY, store).memory


def _is_new() -> Column:
    return isnotnull("first").alias("is_new")
