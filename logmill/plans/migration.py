"""Migrate a store's template memory, which is keyed by predictor output, to a new predictor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from logmill.operators.templates import AnyPredictor, as_model, generate_templates
from logmill.plans.labelling import PREDICTOR, require_predictor, get_stored_predictor
from logmill.runtime.scratch import materialize
from logmill.sources.store import Store
from logmill.sources.tables import TEMPLATE_MEMORY, Table, empty_dataframe

MIGRATION = Table(
    "template_migration",
    "old_template string, new_template string, old_label string, new_label string, lines long, "
    "status string",
    ("old_template", "new_template"),
)


def start_template_memory(store: Store, predictor: AnyPredictor) -> None:
    """Switch to ``predictor`` and reset the template memory. Earlier versions keep the old one."""
    empty = empty_dataframe(store.spark, TEMPLATE_MEMORY.schema)
    store.commit(
        notes={PREDICTOR: as_model(predictor).identity},
        snapshot={TEMPLATE_MEMORY: empty},
    )


def migrate_template_memory(
    lines: DataFrame,
    order: Sequence[str],
    store: Store,
    old: AnyPredictor,
    new: AnyPredictor,
) -> DataFrame:
    """Re-key the template memory for the ``new`` predictor and return a migration report.

    Lines are matched to memory entries by their old template. Each new template takes the label of
    its first matched line. The report has one row per entry and new template, with status
    ``carried`` if the label is preserved, ``overruled`` if another entry's label took precedence,
    or ``orphaned`` if no line matches the entry.

    The old memory remains readable at the previous version. The migration is idempotent.
    """
    old_id = as_model(old).identity
    new_id = as_model(new).identity
    tag = f"template memory from {old_id} to {new_id}"
    prior_migrations = [version for version in store.versions() if version.tag == tag]
    if prior_migrations and get_stored_predictor(store) == new_id:
        return store.read_changes(MIGRATION, prior_migrations[-1])
    require_predictor(store, old)

    old_memory = store.read(TEMPLATE_MEMORY).selectExpr(
        "model_template old_template", "label old_label"
    )
    for name, predictor in (("old_template", old), ("new_template", new)):
        lines = generate_templates(lines, predictor).withColumnRenamed(
            "model_template", name
        )
    pairs = lines.groupBy(*MIGRATION.key).agg(
        count("*").alias("lines"), F.min(struct(*order)).alias("first")
    )
    valid_pairs = materialize(pairs).filter(col("old_template") != "")
    joined = materialize(old_memory.join(valid_pairs, "old_template", "left"))
    new_memory = materialize(
        joined.filter(isnotnull("lines"))
        .groupBy("new_template")
        .agg(min_by("old_label", "first").alias("new_label"))
    )
    status = (
        when(isnull("lines"), "orphaned")
        .when(col("old_label") == col("new_label"), "carried")
        .otherwise("overruled")
    )
    report = joined.join(new_memory, "new_template", "left").withColumn(
        "status", status
    )
    tables = {
        TEMPLATE_MEMORY: new_memory.toDF("model_template", "label").withColumn(
            "origin", lit(old_id)
        ),
        MIGRATION: report.fillna({"new_template": "", "lines": 0}),
    }
    return store.read_changes(
        MIGRATION, store.commit(tag, {PREDICTOR: new_id}, snapshot=tables)
    )
