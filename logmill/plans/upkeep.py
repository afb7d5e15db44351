"""Jobs that set up and maintain a store's rules, memory tables, catalog and labelled lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from logmill.functions.labels import KINDS
from logmill.operators.examples import bootstrap_memory
from logmill.operators.memory import Memory, select_new_entries
from logmill.operators.mining.catalog import compute_catalog_changes, saved_cluster_size
from logmill.operators.mining.clusters import (
    DEFAULT_SETTINGS,
    MiningSettings,
    mine_clusters,
)
from logmill.operators.rules import RuleSet, apply_rules, find_changed_labels
from logmill.operators.templates import AnyPredictor, as_model
from logmill.plans.labelling import MEMORY_TABLES, PREDICTOR, load_memory
from logmill.runtime.scratch import materialize_with_count, materialize_with_sums
from logmill.sources.config import memory_entries, parse_memory_files, read_rules
from logmill.sources.stage_files import MissingColumnsError, read_in_file_order
from logmill.sources.store import Store
from logmill.sources.tables import (
    LABEL_RULES,
    LABELLED_EXAMPLES,
    SAVED_CLUSTERS,
    TEMPLATE_MEMORY,
    UPLOAD_LINES,
    Table,
)

logger = logging.getLogger(__name__)

BOOTSTRAPPED_MEMORY = TEMPLATE_MEMORY.extended("examples long, conflicts long")
UPDATED_CLUSTERS = SAVED_CLUSTERS.extended("new_lines long, change string")
TRACKED_CLUSTERS = SAVED_CLUSTERS.extended(
    "first_upload_id long, first_line_no long, last_upload_id long"
)
SKIPPED_FILES = Table("skipped_files", "file_name string", ("file_name",))
RULED_LINES = Table(
    "ruled_lines",
    f"{UPLOAD_LINES.schema}, rule_priority long, final_label string, severity string, "
    "owner_team string, tags string",
    UPLOAD_LINES.key,
)


def load_rules(path: str, store: Store) -> None:
    """Replace the active rules with those in a JSON file, unless the file contains no rules."""
    rules, count = materialize_with_count(read_rules(store.spark, path))
    if not count:
        logger.warning("%s holds no rules; the rules in force stay", path)
        return
    store.commit(snapshot={LABEL_RULES: rules})
    logger.info("%d rules are now in force", count)


def load_catalog(catalog: DataFrame, store: Store) -> None:
    """Seed the store's cluster catalog. It cannot be replaced, as cluster labels depend on it."""
    if store.holds(SAVED_CLUSTERS):
        raise ValueError(f"{store.root} already has a cluster catalog")
    store.commit(snapshot={SAVED_CLUSTERS: catalog})


def build_memory_from_examples(
    spark: SparkSession, examples_csv: str, predictor: AnyPredictor = None
) -> DataFrame:
    """Build a template memory from a CSV of hand-labelled ``raw`` lines and their ``final_label``.

    Examples are ordered by ``example_id`` if present, otherwise by their position in the file.
    """
    numbered, _ = read_in_file_order(
        spark,
        examples_csv,
        LABELLED_EXAMPLES.schema,
        "place",
        required=["raw", "final_label"],
    )
    ordered = numbered.withColumn("example_id", struct("example_id", "place"))
    return bootstrap_memory(ordered, predictor)


def bootstrap_template_memory(
    examples_csv: str, store: Store, predictor: AnyPredictor = None
) -> DataFrame:
    """Seed the store's template memory using ``build_memory_from_examples`` and return it.

    An existing template memory is left unchanged.
    """
    if store.holds(TEMPLATE_MEMORY):
        return store.read(BOOTSTRAPPED_MEMORY)
    try:
        entries = build_memory_from_examples(store.spark, examples_csv, predictor)
    except (FileNotFoundError, MissingColumnsError) as error:
        logger.warning("no template memory built: %s", error)
        return store.read(BOOTSTRAPPED_MEMORY)
    memory, totals = materialize_with_sums(
        entries.withColumn("origin", lit("examples")),
        {"templates": lit(1), "conflicts": col("conflicts")},
    )
    logger.info(
        "template memory built: %(templates)d templates, %(conflicts)d conflicts",
        totals,
    )
    notes = {PREDICTOR: as_model(predictor).identity}
    store.commit(notes=notes, snapshot={BOOTSTRAPPED_MEMORY: memory})
    return store.read(BOOTSTRAPPED_MEMORY)


def import_label_memory(config_files: DataFrame, store: Store) -> DataFrame:
    """Append entries from JSON label maps to the memory tables and return all stored entries.

    Existing entries are never overwritten. Unreadable files are skipped and recorded in
    ``SKIPPED_FILES``.
    """
    is_unreadable = isnull("entries")
    parsed, failures = materialize_with_count(
        parse_memory_files(config_files), weight=is_unreadable
    )
    entries, counts = materialize_with_sums(
        select_new_entries(memory_entries(parsed), load_memory(store)),
        {kind: col("kind") == kind for kind in KINDS},
    )
    by_kind = Memory.from_entries(entries).by_kind()
    appends = {MEMORY_TABLES[kind]: by_kind[kind] for kind in KINDS if counts[kind]}
    if failures:
        skipped = parsed.filter(is_unreadable).select("file_name").distinct()
        first_file, count = skipped.agg(F.min("file_name"), F.count("*")).first()
        logger.warning(
            "skipping %s and %d more files without a JSON object", first_file, count - 1
        )
        if not (newly_skipped := skipped.subtract(store.read(SKIPPED_FILES))).isEmpty():
            appends[SKIPPED_FILES] = newly_skipped
    if appends:
        store.commit(append=appends)
    return load_memory(store).entries().fillna("saved", "origin")


def update_cluster_catalog(
    lines: DataFrame,
    order: Sequence[str],
    store: Store,
    batch_id: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster a batch's ``raw`` lines and upsert into the catalog. Idempotent per ``batch_id``.

    Returns every cluster as of that batch, with its ``new_lines`` count and ``change`` type.
    """
    tag = f"catalog update {batch_id}"
    if not (version := store.tagged(tag)):
        catalog = store.read(SAVED_CLUSTERS)
        mined = mine_clusters(lines, "raw", order, catalog, settings=settings)
        version = store.commit(
            tag,
            upsert={UPDATED_CLUSTERS: compute_catalog_changes(mined, order, catalog)},
        )
    changed = store.read_changes(UPDATED_CLUSTERS, version).selectExpr(
        "cluster_id",
        "cluster_template AS template",
        "cluster_size AS size",
        "new_lines",
        "change",
    )
    unchanged = store.read(SAVED_CLUSTERS, version.number - 1).join(
        changed, "cluster_id", "left_anti"
    )
    return changed.union(
        unchanged.select(
            "cluster_id",
            "cluster_template",
            saved_cluster_size(),
            lit(0),
            lit("unchanged"),
        )
    )


def tracked_changes(
    lines: DataFrame, store: Store, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally cluster upload lines against the stored catalog and return the rows to upsert.

    The rows are ``TRACKED_CLUSTERS``: each records the line that created the cluster and the last
    upload that added to it.
    """
    order = UPLOAD_LINES.key
    catalog = store.read(TRACKED_CLUSTERS)
    mined = mine_clusters(lines, "raw", order, catalog, settings=settings)
    first_line = when(col("change") == "new", col("first"))
    first_seen = {
        f"first_{name}": coalesce(f"first_{name}", first_line[name]) for name in order
    }
    return (
        compute_catalog_changes(mined, order, catalog)
        .join(catalog.select("cluster_id", *first_seen), "cluster_id", "left")
        .withColumns({**first_seen, "last_upload_id": col("last.upload_id")})
    )


def store_ruled_lines(lines: DataFrame, rules: RuleSet, store: Store) -> None:
    """Apply ``rules`` to upload lines and append the result to the store's ``RULED_LINES``."""
    store.commit(append={RULED_LINES: apply_rules(lines, rules)})


def relabel(rules: RuleSet, store: Store) -> DataFrame:
    """Apply new rules to the stored lines, then upsert and return only the changed rows.

    The old labels remain readable at the previous version.
    """
    changed, count = materialize_with_count(
        find_changed_labels(store.read(RULED_LINES), rules)
    )
    if count:
        store.commit(upsert={RULED_LINES: changed})
    return changed
