"""Build cluster catalogs from mined lines, and update, merge and query them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lead,
    lit,
    max_by,
    nullif,
    replace,
    row_number,
    split,
    struct,
    when,
    zip_with,
)

from logmill.functions.text import WILDCARD, tokens
from logmill.operators.mining.clusters import (
    DEFAULT_SETTINGS,
    MiningSettings,
    mine_clusters,
)
from logmill.operators.mining.leaf import FOUNDED, WIDENED
from logmill.operators.templates import TEMPLATED_SCHEMA
from logmill.runtime.scratch import materialize
from logmill.runtime.sizes import join_lookup_table
from logmill.sources.tables import CORPUS_LINES

CLUSTERED_SCHEMA = f"{TEMPLATED_SCHEMA}, template_id string, fuzzy_score double"

NOVEL_ID = "T-1"


def template_id(cluster_id: Column | str) -> Column:
    """Format a cluster id for display, e.g. ``T00000042``."""
    return format_string("T%08d", cluster_id)


def build_cluster_catalog(
    mined: DataFrame, order: Sequence[str], per: str | None = None
) -> DataFrame:
    """Aggregate ``mined`` to one row per cluster, with its final ``template`` and ``size``.

    ``first`` and ``last`` hold the ``order`` columns of its first and last line. ``founded``
    and ``widened`` flag whether any line created the cluster or generalized its template.
    """
    position = struct(*order)
    return mined.groupBy(*filter(None, [per, "cluster_id"])).agg(
        max_by("cluster_template", position).alias("template"),
        count("*").alias("size"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        *(
            (count_if(col("change") == kind) > 0).alias(kind)
            for kind in (FOUNDED, WIDENED)
        ),
    )


def compute_catalog_changes(
    mined: DataFrame, order: Sequence[str], saved: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the ``saved`` catalog after mining resumed from it.

    The output has the saved catalog's columns plus ``new_lines``, the ``change`` type, and
    ``first`` and ``last`` as in ``build_cluster_catalog``.
    """
    saved_sizes = saved.select("cluster_id", saved_cluster_size().alias("saved_size"))
    change = when(col(FOUNDED), "new").when(col(WIDENED), "widened").otherwise("grown")
    return (
        build_cluster_catalog(mined, order)
        .join(saved_sizes, "cluster_id", "left")
        .select(
            "cluster_id",
            col("template").alias("cluster_template"),
            (col("size") + coalesce("saved_size", lit(0))).alias("cluster_size"),
            (col("template") == "").alias("takes_blank"),
            col("size").alias("new_lines"),
            change.alias("change"),
            "first",
            "last",
        )
    )


def saved_cluster_size() -> Column:
    """Return a saved cluster's size. Null and 0 become 1, as a cluster has at least one line."""
    return coalesce(nullif("cluster_size", lit(0)), lit(1))


def template_history(mined: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each ``version`` of every cluster's template, with its first line and line count.

    Templates only gain wildcards and never revert, so grouping by template identifies a version.
    The window then sees at most one row per token, regardless of cluster size.
    """
    version_window = Window.partitionBy("cluster_id").orderBy("first")
    versions = mined.groupBy(
        "cluster_id", col("cluster_template").alias("template")
    ).agg(F.min(struct(*order)).alias("first"), count("*").alias("lines"))
    return versions.select(
        "cluster_id",
        row_number().over(version_window).cast("long").alias("version"),
        "template",
        "first.*",
        "lines",
        lead("lines").over(version_window).isNull().alias("is_current"),
    )


def with_final_template(
    df: DataFrame, mined: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Join each cluster's latest ``template`` in ``mined`` to ``df`` on ``cluster_id``."""
    templates = build_cluster_catalog(mined, order).select("cluster_id", "template")
    return join_lookup_table(df, templates, "cluster_id")


def extract_parameters(
    mined: DataFrame, column: str, order: Sequence[str]
) -> DataFrame:
    """Add the cluster's final ``template`` and the tokens at its wildcards as ``parameters``."""
    wildcard_values = zip_with(
        split("template", " "),
        tokens(column),
        lambda template_token, token: when(template_token == WILDCARD, token),
    )
    return with_final_template(mined, mined, order).withColumn(
        "parameters", array_compact(wildcard_values)
    )


def merge_catalogs(
    lines: DataFrame,
    column: str,
    order: Sequence[str],
    per: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine each ``per`` group independently, then cluster the resulting templates.

    Returns one row per local cluster, with the global cluster it was merged into.
    """
    mined = mine_clusters(lines, column, order, per=per, settings=settings)
    local = build_cluster_catalog(mined, order, per).selectExpr(
        per,
        "cluster_id AS local_id",
        "template AS local_template",
        "size AS local_size",
    )
    local_order = [per, "local_id"]
    merged = mine_clusters(
        materialize(local), "local_template", local_order, settings=settings
    )
    totals = merged.groupBy("cluster_id").agg(
        max_by("cluster_template", struct(*local_order)).alias("cluster_template"),
        F.sum("local_size").alias("cluster_size"),
    )
    members = merged.select(*local.columns, "cluster_id")
    return join_lookup_table(members, totals, "cluster_id").select(
        *local.columns, *totals.columns
    )


def cluster_records(
    templated: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Cluster the non-empty templates of a corpus in file and line order.

    Returns the records as ``CLUSTERED_SCHEMA`` and their catalog. ``templated`` is read twice.
    """
    records = templated.filter(col("template") != "")
    mined = mine_clusters(records, "template", CORPUS_LINES.key, settings=settings)
    clustered = mined.select(
        *templated.columns,
        template_id("cluster_id").alias("template_id"),
        col("similarity").alias("fuzzy_score"),
    )
    catalog = build_cluster_catalog(mined, CORPUS_LINES.key).select(
        "cluster_id", "template", "size"
    )
    return clustered, catalog


def attach_cluster_templates(clustered: DataFrame, saved: DataFrame) -> DataFrame:
    """Parse ``cluster_id`` from ``template_id`` and add its ``saved`` template ('' if missing)."""
    cluster_id = replace("template_id", lit("T")).try_cast("long")
    return (
        clustered.withColumn("cluster_id", cluster_id)
        .join(saved.select("cluster_id", "cluster_template"), "cluster_id", "left")
        .select(*clustered.columns, "cluster_id", "cluster_template")
        .fillna("", "cluster_template")
    )


def detect_novel(
    lines: DataFrame,
    column: str,
    order: Sequence[str],
    saved: DataFrame,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume mining from ``saved`` and flag lines not assigned to a saved cluster as ``is_novel``.

    ``cluster_id`` is formatted with ``template_id``. Novel lines get ``NOVEL_ID`` and an
    empty cluster template, even if their pattern recurs.
    """
    known_clusters = saved.select("cluster_id", lit(False).alias("is_novel"))
    mined = mine_clusters(lines, column, order, saved, settings=settings)
    is_novel = isnull("is_novel")
    return mined.join(known_clusters, "cluster_id", "left").withColumns(
        {
            "cluster_id": when(is_novel, NOVEL_ID).otherwise(template_id("cluster_id")),
            "cluster_template": when(is_novel, "").otherwise(col("cluster_template")),
            "is_novel": is_novel,
        }
    )


def novelty_summary(scored: DataFrame, group_col: str) -> DataFrame:
    """Summarize ``detect_novel`` output with the count and share of novel lines per group."""
    per_cluster = scored.groupBy(group_col, "cluster_id", "is_novel").agg(
        count("*").alias("lines"), count_if(col("change") == FOUNDED).alias("founded")
    )
    summary = per_cluster.groupBy(group_col).agg(
        F.sum("lines").alias("lines"),
        F.sum(when(col("is_novel"), col("lines")).otherwise(0)).alias("novel_lines"),
        count_if(~col("is_novel")).alias("known_clusters"),
        F.sum("founded").alias("founded_clusters"),
    )
    return summary.withColumn("novel_share", col("novel_lines") / col("lines"))
