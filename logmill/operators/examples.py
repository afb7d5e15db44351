"""Bootstrap a template memory from hand-labelled examples, and evaluate methods against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
    when,
)

from logmill.functions import masks
from logmill.functions.labels import UNLABELED, is_resolved
from logmill.functions.text import strip
from logmill.operators.mining.clusters import (
    DEFAULT_SETTINGS,
    MiningSettings,
    mine_clusters,
)
from logmill.operators.mining.signatures import mine_by_signature
from logmill.operators.parsing import clean_lines, with_template
from logmill.operators.templates import AnyPredictor, generate_templates
from logmill.runtime.scratch import materialize
from logmill.runtime.sizes import join_lookup_table


def usable_examples(examples: DataFrame) -> DataFrame:
    """Return stripped ``example_id, raw, label`` for examples with text and a resolved label."""
    labelled = clean_lines(examples.filter(is_resolved("final_label")))
    return labelled.select("example_id", "raw", strip("final_label").alias("label"))


def bootstrap_memory(examples: DataFrame, predictor: AnyPredictor = None) -> DataFrame:
    """Build a template memory that maps each template to the ``label`` of its first example.

    A missing label counts as ``unlabeled``. ``conflicts`` is the number of a template's
    ``examples`` that disagree with the selected label.
    """
    label = coalesce(nullif(strip("final_label"), lit("")), lit(UNLABELED))
    votes = _count_votes(clean_lines(examples).withColumn("label", label), predictor)
    return _select_first_votes(votes).select(
        "model_template",
        "kept.label",
        col("total").alias("examples"),
        (col("total") - col("kept.examples")).alias("conflicts"),
    )


def evaluate_memory(examples: DataFrame, predictor: AnyPredictor = None) -> DataFrame:
    """Compute per-label coverage and accuracy of a memory built from the preceding examples.

    An example is ``covered`` if an earlier one has its template, and ``correct`` if the first of
    those also has its label.
    """
    votes = _count_votes(usable_examples(examples), predictor)
    is_first_label = col("label") == col("kept.label")
    covered = col("examples") - is_first_label.cast("long")
    totals = (
        join_lookup_table(votes, _select_first_votes(votes), "model_template")
        .groupBy("label")
        .agg(
            F.sum("examples").alias("examples"),
            F.sum(covered).alias("covered"),
            F.sum(when(is_first_label, covered)).alias("correct"),
        )
        .fillna(0, ["covered", "correct"])
    )
    return totals.withColumns(
        {
            "coverage": col("covered") / col("examples"),
            "accuracy": try_divide("correct", "covered"),
        }
    )


def cluster_purity(
    examples: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the examples and compute the label purity of each cluster.

    ``purity`` is the share of ``top_label``. ``first_label`` is what cluster memory would store.
    """
    mined = mine_clusters(
        usable_examples(examples), "raw", ["example_id"], settings=settings
    )
    per_label = mined.groupBy("cluster_id", "label").agg(
        count("*").alias("votes"),
        F.min("example_id").alias("first"),
        F.max(struct("example_id", "cluster_template")).alias("last"),
    )
    return per_label.groupBy("cluster_id").agg(
        F.max("last")["cluster_template"].alias("template"),
        F.sum("votes").alias("examples"),
        count("*").alias("labels"),
        min_by("label", struct(-col("votes"), "label")).alias("top_label"),
        (F.max("votes") / F.sum("votes")).alias("purity"),
        min_by("label", "first").alias("first_label"),
    )


def grouping_accuracy(
    examples: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise precision and recall of four grouping methods against the example labels.

    ``precision`` is the fraction of same-group pairs that also share a label, and ``recall`` is
    the converse. Compression alone would favour a method that puts everything in one group.
    Pair counts are derived from group sizes, so the pairs are never materialized.
    """
    order = ["example_id"]
    lines = generate_templates(usable_examples(examples))
    lines = with_template(lines, "baseline_template", "raw", masks.BASELINE_MASKS)
    for method, mine in (
        ("signature_cluster", mine_by_signature),
        ("cluster", mine_clusters),
    ):
        mined = mine(lines, "raw", order, settings=settings)
        lines = mined.select(
            *lines.columns, col("cluster_id").cast("string").alias(method)
        )

    memberships = lines.drop(*order, "raw").unpivot("label", None, "method", "group")
    contingency = materialize(memberships.groupBy("method", "group", "label").count())

    def count_pairs(name: str, *keys: str) -> DataFrame:
        size = F.sum("count").cast("double")
        per_key = contingency.groupBy("method", *keys).agg(
            (size * (size - 1) / 2).alias("pairs")
        )
        return per_key.groupBy("method").agg(
            F.sum("pairs").alias(name), count("*").alias(f"{name}s")
        )

    return (
        count_pairs("group", "group")
        .join(count_pairs("label", "label"), "method")
        .join(count_pairs("cell", "group", "label"), "method")
        .select(
            "method",
            "groups",
            try_divide("cell", "group").alias("precision"),
            try_divide("cell", "label").alias("recall"),
        )
    )


def _count_votes(labelled: DataFrame, predictor: AnyPredictor) -> DataFrame:
    """Return the example count and first example ID for each template and label."""
    grouped = generate_templates(labelled, predictor).groupBy("model_template", "label")
    return materialize(
        grouped.agg(F.min("example_id").alias("first"), count("*").alias("examples"))
    )


def _select_first_votes(votes: DataFrame) -> DataFrame:
    first_vote = F.min(struct("first", "label", "examples")).alias("kept")
    templated = votes.filter(col("model_template") != "")
    return templated.groupBy("model_template").agg(
        first_vote, F.sum("examples").alias("total")
    )
