"""Label logs using the rules, clusters and memory tables persisted in a store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logmill.functions.labels import CLUSTER, METADATA, TEMPLATE
from logmill.operators.label_reports import label_distribution
from logmill.operators.labelling import (
    BOTH,
    LABELLED_COLUMNS,
    LABELLED_SCHEMA,
    LabellingContext,
    LabellingResult,
    label_logs,
)
from logmill.operators.memory import Memory
from logmill.operators.mining.catalog import compute_catalog_changes
from logmill.operators.rules import RuleSet
from logmill.operators.templates import WEAK_TEMPLATES, AnyPredictor, as_model
from logmill.runtime import files
from logmill.runtime.scratch import run_concurrently
from logmill.sources.stage_files import read_csv, write_csv
from logmill.sources.store import Store, Version
from logmill.sources.tables import (
    CLUSTER_MEMORY,
    LABEL_METADATA,
    LABEL_RULES,
    SAVED_CLUSTERS,
    TEMPLATE_MEMORY,
)

logger = logging.getLogger(__name__)

MEMORY_TABLES = {
    TEMPLATE: TEMPLATE_MEMORY,
    CLUSTER: CLUSTER_MEMORY,
    METADATA: LABEL_METADATA,
}
LEARNED = "learned"
LABELLED = "labelled"
LABEL_COUNTS = "label_counts"

# Key of the store note that records which predictor generated the template memory's keys.
PREDICTOR = "predictor"


class WrongPredictorError(ValueError):
    """The template memory was built with a different predictor, so key lookups would miss."""


def get_stored_predictor(store: Store) -> str | None:
    """Return the identity of the store's predictor, or None if none has been set yet.

    A template memory in the base directory is assumed to use the default predictor.
    """
    is_seeded = store.base and files.exists(
        store.spark, TEMPLATE_MEMORY.path(store.base)
    )
    return store.note(PREDICTOR) or (WEAK_TEMPLATES.identity if is_seeded else None)


def require_predictor(store: Store, predictor: AnyPredictor) -> None:
    """Raise ``WrongPredictorError`` if the template memory was built with another predictor."""
    expected = get_stored_predictor(store)
    actual = as_model(predictor).identity
    if expected not in (None, actual):
        raise WrongPredictorError(
            f"the template memory of {store.root} belongs to the predictor {expected}, not {actual}; "
            "use that one, or migrate the memory"
        )


def load_memory(store: Store) -> Memory:
    """Load the store's three memory tables. A table that was never written is empty."""
    return Memory(*map(store.read, MEMORY_TABLES.values()))


def load_knowledge(store: Store, **options) -> LabellingContext:
    """Load the store's rules, memory and catalog, passing ``options`` to ``LabellingContext``."""
    require_predictor(store, options.get("predictor"))
    rules = RuleSet(store.read(LABEL_RULES))
    return LabellingContext(
        rules, load_memory(store), store.read(SAVED_CLUSTERS), **options
    )


def write_learned(store: Store, version: Version, result: LabellingResult) -> None:
    """Append the learned memory entries and upsert the changed clusters in a single version.

    They must be committed together: cluster labels depend on the catalog that assigned the
    cluster IDs, and template labels depend on the predictor that generated the templates.
    """
    appends = {}
    for kind, updates in result.lessons.items():
        logger.info("%d new %s entries", updates.count, kind)
        if updates.count:
            appends[MEMORY_TABLES[kind]] = updates.entries.withColumn(
                "origin", lit(LEARNED)
            )
    upserts = {}
    if result.mined is not None:
        version.notes[PREDICTOR] = as_model(result.knowledge.predictor).identity
        catalog = result.knowledge.catalog
        upserts[SAVED_CLUSTERS] = compute_catalog_changes(
            result.mined, result.order, catalog
        )
    store.write(version, append=appends, upsert=upserts)


def label_batch(
    lines: DataFrame,
    order: Sequence[str],
    store: Store,
    mode: str = BOTH,
    output_dir: str | None = None,
    **options,
) -> LabellingResult:
    """Label a batch using the state in ``store`` and persist the newly learned entries.

    If ``output_dir`` is set, also write the labelled lines and label counts there as CSV.
    """
    version = store.begin()
    result = label_logs(lines, order, load_knowledge(store, **options), mode)
    writers = [lambda: write_learned(store, version, result)]
    if output_dir:
        lines_dir, counts_dir = (
            files.join(output_dir, name) for name in (LABELLED, LABEL_COUNTS)
        )
        writers += [
            lambda: write_csv(
                result.lines.select(*order, *LABELLED_COLUMNS), lines_dir
            ),
            lambda: write_csv(label_distribution(result.groups), counts_dir),
        ]
    run_concurrently(store.spark, *writers)
    if version.tables:
        store.publish(version)
    return result


def read_labelled(spark: SparkSession, output_dir: str, key_schema: str) -> DataFrame:
    """Read lines written by ``label_batch``. ``key_schema`` is the DDL of the ``order`` columns."""
    return read_csv(
        spark, files.join(output_dir, LABELLED), f"{key_schema}, {LABELLED_SCHEMA}"
    )
