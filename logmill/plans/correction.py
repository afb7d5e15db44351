"""Apply retroactive corrections to the template memory and backfill the affected labels.

An incorrect entry propagates from lines to their clusters, then to other templates, and so on. All
learned entries are therefore recomputed from the store's seed entries and its master table.
Templates and clusters do not depend on labels and are not recomputed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from logmill.functions.labels import METADATA_DEFAULTS, is_resolved
from logmill.operators.labelling import (
    LabellingContext,
    LabellingResult,
    relabel_batches,
)
from logmill.operators.memory import Memory
from logmill.plans.labelling import LEARNED, MEMORY_TABLES, load_knowledge
from logmill.plans.master import (
    DONE,
    LEDGER,
    LESSON_COUNTS,
    MASTER,
    STORED_MASTER,
    Master,
)
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.sources.store import Store
from logmill.sources.tables import LABEL_RULES

CORRECTED = "corrected"
LABEL_COLUMNS = ("final_label", *METADATA_DEFAULTS, "auto_label")


def correct_label_history(corrections: DataFrame, store: Store, **options) -> DataFrame:
    """Relabel the master table as if the template memory had always contained ``corrections``.

    Each correction is a ``model_template`` and its ``label``; unresolved labels are ignored. Active
    rules still take precedence over the memory. Returns the changed master rows with their
    ``old_label`` and a ``direct`` flag, which is true if the row's own template was corrected.

    Only changed rows are upserted, in the same version as the memory tables and ledger counts.
    Earlier versions and result files are not modified. Reapplying corrections is a no-op.
    """
    context = load_knowledge(store, **options)
    is_seed = ~col("origin").eqNullSafe(LEARNED)
    seed_memory = Memory(
        *(table.filter(is_seed) for table in context.memory.by_kind().values())
    )
    valid = corrections.filter(is_resolved("label")).select("model_template", "label")
    existing = seed_memory.templates.select(*valid.columns, lit(True).alias("in_force"))
    valid, pending_count = materialize_with_count(
        valid.join(existing, valid.columns, "left"), isnull("in_force")
    )
    master = store.read(STORED_MASTER).withColumn("old", struct(*LABEL_COLUMNS))
    changed = master.limit(0)
    if pending_count:
        result = _relabel(master, store, context, _with_corrections(seed_memory, valid))
        changed = materialize(result.changed_lines("old"))
        _publish(store, result, changed)
    direct = valid.select("model_template", lit(True).alias("direct"))
    return changed.join(direct, "model_template", "left").select(
        *MASTER.key,
        col("old.final_label").alias("old_label"),
        *LABEL_COLUMNS,
        isnotnull("direct").alias("direct"),
    )


def _with_corrections(memory: Memory, corrections: DataFrame) -> Memory:
    unchanged = memory.templates.join(corrections, "model_template", "left_anti")
    corrected = corrections.select("model_template", "label", lit(CORRECTED))
    return replace(memory, templates=unchanged.union(corrected))


def _relabel(
    master: DataFrame, store: Store, context: LabellingContext, seed_memory: Memory
) -> LabellingResult:
    """Relabel the master rows, reusing a stored rule match only if it postdates the active rules."""
    rule_versions = [
        version.number
        for version in store.versions()
        if LABEL_RULES.name in version.tables
    ]
    priority = when(
        col("_version") > max(rule_versions, default=0), col("rule_priority")
    )
    lines = master.drop(*LABEL_COLUMNS).withColumn("rule_priority", priority)
    return relabel_batches(
        lines, MASTER.key, replace(context, memory=seed_memory), "old"
    )


def _publish(store: Store, result: LabellingResult, changed: DataFrame) -> None:
    learned = {
        kind: updates.entries.withColumn("origin", lit(LEARNED))
        for kind, updates in result.lessons.items()
    }
    memories = result.knowledge.memory.plus(learned).by_kind()

    labelled_count = F.sum(when(is_resolved("final_label"), col("lines")))
    counts = {
        LESSON_COUNTS[kind]: df.groupBy("batch").count() for kind, df in learned.items()
    }
    counts["labelled_rows"] = result.groups.groupBy("batch").agg(labelled_count)
    jobs = Master(store).ledger().filter(col("status") == DONE).drop(*counts)
    for name, batch_counts in counts.items():
        jobs = jobs.join(batch_counts.toDF("batch_seq", name), "batch_seq", "left")
    store.commit(
        upsert={STORED_MASTER: changed, LEDGER: jobs.fillna(0, list(counts))},
        snapshot={MEMORY_TABLES[kind]: entries for kind, entries in memories.items()},
    )
