"""Export and import a store's full labelling state as a portable folder of JSON files."""

import json
from functools import partial

from pyspark.sql import DataFrame

from logmill.functions.labels import CLUSTER, METADATA, TEMPLATE
from logmill.operators.memory import Memory
from logmill.operators.mining.catalog import saved_cluster_size
from logmill.plans.labelling import (
    MEMORY_TABLES,
    PREDICTOR,
    load_memory,
    get_stored_predictor,
)
from logmill.runtime import files
from logmill.runtime.scratch import run_concurrently
from logmill.sources import config
from logmill.sources.catalog_files import read_catalog_document, write_catalog_document
from logmill.sources.store import Store
from logmill.sources.tables import LABEL_RULES, SAVED_CLUSTERS

MAP_FILES = {
    TEMPLATE: "template_label_map.json",
    CLUSTER: "cluster_label_map.json",
    METADATA: "label_meta_map.json",
}
RULES_FILE = "label_rules.json"
CATALOG_FILE = "cluster_catalog.json"
# Manifest identifying the predictor. Written last, so a folder without it is an incomplete export.
DESCRIPTION_FILE = "bundle.json"


def export_bundle(store: Store, bundle_dir: str) -> None:
    """Write the store's rules, catalog and label maps to ``bundle_dir``, one JSON document each.

    Files get their final names only once fully written, and existing files are never overwritten.
    """
    bundle_path = partial(files.join, bundle_dir)
    catalog = store.read(SAVED_CLUSTERS).withColumn(
        "cluster_size", saved_cluster_size()
    )
    label_maps = load_memory(store).by_kind().items()
    run_concurrently(
        store.spark,
        partial(config.write_rules, store.read(LABEL_RULES), bundle_path(RULES_FILE)),
        partial(write_catalog_document, catalog, bundle_path(CATALOG_FILE)),
        *(
            partial(config.write_map, df, kind, bundle_path(MAP_FILES[kind]))
            for kind, df in label_maps
        ),
    )
    temp_path = bundle_path(f".{DESCRIPTION_FILE}")
    files.create_text(
        store.spark, temp_path, json.dumps({PREDICTOR: get_stored_predictor(store)})
    )
    files.rename_to_new(store.spark, temp_path, bundle_path(DESCRIPTION_FILE))


def load_bundle(bundle_dir: str, store: Store) -> None:
    """Atomically load a bundle into a store that has no catalog or label memory yet.

    A missing or corrupt file is an error, since a partial bundle would produce different labels.
    """
    spark = store.spark
    bundle_path = partial(files.join, bundle_dir)
    if any(map(store.holds, (SAVED_CLUSTERS, *MEMORY_TABLES.values()))):
        raise ValueError(
            f"{store.root} already has a cluster catalog or a label memory"
        )
    for filename in (DESCRIPTION_FILE, RULES_FILE, CATALOG_FILE, *MAP_FILES.values()):
        files.require_exists(spark, bundle_path(filename))

    def read_label_map(kind: str) -> DataFrame:
        entries = config.read_map(spark, bundle_path(MAP_FILES[kind]), kind)
        return Memory.from_entries(entries).by_kind()[kind]

    readers = {
        LABEL_RULES: partial(
            config.read_rules, spark, bundle_path(RULES_FILE), strict=True
        ),
        SAVED_CLUSTERS: partial(
            read_catalog_document, spark, bundle_path(CATALOG_FILE)
        ),
        **{
            table: partial(read_label_map, kind)
            for kind, table in MEMORY_TABLES.items()
        },
    }
    tables = dict(zip(readers, run_concurrently(spark, *readers.values()), strict=True))
    predictor = json.loads(files.read_text(spark, bundle_path(DESCRIPTION_FILE)))[
        PREDICTOR
    ]
    store.commit(notes={PREDICTOR: predictor} if predictor else None, snapshot=tables)


def describe_state(store: Store) -> DataFrame:
    """Return the label maps, catalog and rules as one table keyed by ``kind`` and ``entry_key``."""
    catalog = store.read(SAVED_CLUSTERS).selectExpr(
        "'catalog' AS kind",
        "string(cluster_id) AS entry_key",
        "cluster_template AS template",
        "cluster_size AS size",
    )
    rules = store.read(LABEL_RULES).selectExpr(
        "'rule' AS kind",
        "string(priority) AS entry_key",
        "outcome.*",
        "rule_id",
        "match_any.field_name AS field_names",
        "match_any.needle AS needles",
    )
    entries = load_memory(store).entries().drop("origin").unionByName(catalog, True)
    return entries.unionByName(rules.withColumnRenamed("final_label", "label"), True)
