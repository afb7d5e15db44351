"""The label memory: template, cluster and label mappings learned from earlier batches.

Entries are insert-only: the first labelled line with a given key sets the entry for that key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from logmill.functions.labels import (
    CLUSTER,
    KINDS,
    METADATA,
    METADATA_DEFAULTS,
    NO_CLUSTER,
    TEMPLATE,
    UNKNOWN,
    is_resolved,
    resolved,
)
from logmill.functions.text import strip
from logmill.runtime.sizes import exclude_known_keys

ENTRY_COLUMNS = ("kind", "entry_key", "label", *METADATA_DEFAULTS)

# For each label lookup table: its join key and a SQL predicate that excludes placeholder keys.
_KEYS = {
    TEMPLATE: ("model_template", "model_template != ''"),
    CLUSTER: ("cluster_id", f"cluster_id != {NO_CLUSTER}"),
}


@dataclass(frozen=True)
class Memory:
    """Three tables: ``model_template`` to label, ``cluster_id`` to label, and label to metadata.

    They grow with the data, so they are always joined, never collected.
    """

    templates: DataFrame
    clusters: DataFrame
    metadata: DataFrame

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Memory":
        """Split a DataFrame of ``ENTRY_COLUMNS`` by kind, preserving any extra columns."""
        key = col("entry_key")
        extra_cols = [name for name in entries.columns if name not in ENTRY_COLUMNS]
        projections = (
            [key.alias("model_template"), "label"],
            [key.try_cast("long").alias("cluster_id"), "label"],
            ["label", *METADATA_DEFAULTS],
        )
        return cls(
            *(
                entries.filter(col("kind") == kind).select(*kind_cols, *extra_cols)
                for kind, kind_cols in zip(KINDS, projections, strict=True)
            )
        )

    def by_kind(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by kind."""
        return {
            TEMPLATE: self.templates,
            CLUSTER: self.clusters,
            METADATA: self.metadata,
        }

    def entries(self) -> DataFrame:
        """Union the three tables into one with ``ENTRY_COLUMNS``, preserving any extra columns."""
        templates, clusters, metadata = (
            table.withColumn("kind", lit(kind))
            for kind, table in self.by_kind().items()
        )
        merged = _union(
            templates.withColumnRenamed("model_template", "entry_key"),
            clusters.withColumn("entry_key", col("cluster_id").cast("string")).drop(
                "cluster_id"
            ),
            metadata.withColumn("entry_key", col("label")),
        )
        return merged.select(*dict.fromkeys([*ENTRY_COLUMNS, *merged.columns]))

    def plus(self, new_entries: Mapping[str, DataFrame]) -> "Memory":
        """Return a copy with ``new_entries`` appended by kind. Their keys must not exist yet."""
        tables = self.by_kind()
        updated = {
            kind: _union(tables[kind], entries) for kind, entries in new_entries.items()
        }
        return Memory(*(tables | updated).values())


def with_entries(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join ``df`` to the template and cluster lookups in ``tables``, which is keyed by kind.

    Adds the structs ``by_template`` and ``by_cluster``, each with a ``label`` and the ``batch``
    it was learned in (null for saved entries). Existing non-null entries are preserved. The
    empty template and cluster -1 never match.
    """
    for kind, (key, valid_key_sql) in _KEYS.items():
        if (table := tables.get(kind)) is None:
            continue
        entry_col = f"by_{kind}"
        batch_sql = "batch" if "batch" in table.columns else "bigint(NULL) AS batch"
        entries = table.filter(valid_key_sql).selectExpr(
            key, f"struct(label, {batch_sql}) AS _entry"
        )
        entry = (
            coalesce(entry_col, "_entry") if entry_col in df.columns else col("_entry")
        )
        other_cols = [column for column in df.columns if column != entry_col]
        df = df.join(entries, key, "left").select(*other_cols, entry.alias(entry_col))
    return df


def recall(initial_label: str, template_label: str, cluster_label: str) -> Column:
    """Return ``initial_label`` if resolved, falling back to the template, then the cluster label.

    Missing entries are null. An unresolved template label is used unless the cluster label is
    non-empty.
    """
    return (
        when(is_resolved(initial_label), col(initial_label))
        .when(is_resolved(template_label), col(template_label))
        .otherwise(
            coalesce(nullif(cluster_label, lit("")), template_label, initial_label)
        )
    )


def look_up_template_labels(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Add whether ``model_template`` is ``remembered``, and its label as ``auto_label``."""
    return with_entries(df, {TEMPLATE: templates}).select(
        *df.columns,
        isnotnull("by_template").alias("remembered"),
        coalesce("by_template.label", lit(UNKNOWN)).alias("auto_label"),
    )


def look_up_cluster_labels(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each unresolved ``auto_label`` with the non-empty label of its ``cluster_id``."""
    label = recall("auto_label", "auto_label", "by_cluster.label")
    joined = with_entries(df, {CLUSTER: clusters})
    return joined.withColumn("auto_label", label).select(*df.columns)


def effective_label(df: DataFrame) -> Column:
    """Return the first resolved value of ``final_label`` and ``auto_label``, stripped, or null."""
    label_cols = (name for name in ("final_label", "auto_label") if name in df.columns)
    return coalesce(*map(resolved, label_cols))


def promote_labels(df: DataFrame) -> DataFrame:
    """Replace each unresolved ``final_label`` with ``auto_label``, if that is resolved."""
    promoted = when(~is_resolved("final_label"), resolved("auto_label"))
    return df.withColumn("final_label", coalesce(promoted, "final_label"))


def enrich_labels(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fill severity, owner and tags from the effective label's metadata.

    Each column is filled independently, and only where it is empty or has its default value.
    Supports streaming DataFrames.
    """
    metadata_lookup = metadata.select(
        col("label").alias("_label"), struct(*METADATA_DEFAULTS).alias("_described")
    )
    fill_exprs = {
        name: expr(
            f"CASE WHEN {name} IN ('{default}', '') AND _described.{name} != '' "
            f"THEN _described.{name} ELSE {name} END"
        )
        for name, default in METADATA_DEFAULTS.items()
    }
    labelled = df.withColumn("_label", effective_label(df))
    return (
        labelled.join(metadata_lookup, "_label", "left")
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def learn_template_labels(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build entries for the templates that ``with_entries`` did not match.

    Each entry takes the effective label and ``order`` columns of the template's first labelled row.
    """
    return _learn_labels(df, TEMPLATE, order)


def learn_cluster_labels(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build entries for unmatched clusters. See ``learn_template_labels``."""
    return _learn_labels(df, CLUSTER, order)


def normalized_metadata_columns() -> dict[str, Column]:
    """Return expressions that strip severity, owner and tags, defaulting null or blank values."""
    return {
        name: coalesce(nullif(strip(name), lit("")), lit(default))
        for name, default in METADATA_DEFAULTS.items()
    }


def learn_label_metadata(
    df: DataFrame, metadata: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build an entry from the first row of each effective label missing from ``metadata``."""
    metadata_exprs = normalized_metadata_columns()
    labelled = df.withColumn("label", effective_label(df))
    first_rows = _first_labelled_per_key(labelled, "label", [*order, *metadata_exprs])
    return exclude_known_keys(first_rows, metadata, ["label"]).withColumns(
        metadata_exprs
    )


def key_and_unmatched_condition(kind: str) -> tuple[str, Column]:
    """Return the join key and a predicate for valid keys that ``with_entries`` did not match."""
    key, valid_key_sql = _KEYS[kind]
    return key, expr(f"{valid_key_sql} AND by_{kind} IS NULL")


def get_candidate_labels(df: DataFrame, kind: str) -> tuple[str, DataFrame]:
    """Return the join key for ``kind`` and the unmatched rows with their effective ``label``."""
    key, is_unmatched = key_and_unmatched_condition(kind)
    return key, df.filter(is_unmatched).withColumn("label", effective_label(df))


def _learn_labels(df: DataFrame, kind: str, order: Sequence[str]) -> DataFrame:
    key, candidates = get_candidate_labels(df, kind)
    return _first_labelled_per_key(candidates, key, [*order, "label"])


def _first_labelled_per_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first labelled row per ``key``, ordered by those columns."""
    first_labelled = F.min(when(isnotnull("label"), struct(*columns))).alias("teacher")
    first_rows = df.groupBy(key).agg(first_labelled)
    return first_rows.filter("teacher IS NOT NULL").select(key, "teacher.*")


def select_new_entries(candidates: DataFrame, memory: Memory) -> DataFrame:
    """Return ``candidates`` with keys not in ``memory``, deduplicated by lowest ``origin``."""
    key_cols = ["kind", "entry_key"]
    first_entry = F.min(struct("origin", "label", *METADATA_DEFAULTS)).alias("first")
    deduplicated = (
        candidates.groupBy(*key_cols).agg(first_entry).select(*key_cols, "first.*")
    )
    return exclude_known_keys(deduplicated, memory.entries(), key_cols)


def learning_summary(memory: Memory, new_counts: Mapping[str, int]) -> DataFrame:
    """Return the saved, new and total entry counts for each kind."""
    saved_count = count("*")
    return _union(
        *(
            table.agg(
                lit(kind).alias("kind"),
                saved_count.alias("saved_entries"),
                lit(new_counts.get(kind, 0)).cast("long").alias("new_entries"),
                (saved_count + new_counts.get(kind, 0)).alias("total_entries"),
            )
            for kind, table in memory.by_kind().items()
        )
    )


def _union(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
