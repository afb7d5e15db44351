"""A label classifier for templates, trained on hand-labelled lines.

A template with several training examples is assigned their majority label. All others, including
unseen templates, are classified by naive Bayes over their tokens. The model consists of two tables
that are joined rather than collected, so it scales to any number of labels and tokens.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    exp,
    explode,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from logmill.runtime import files
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.runtime.sizes import broadcast_if_small, join_lookup_table

SMOOTHING = 0.1
VOTES_FOR_MAJORITY = 2
# Approximate upper bound on the (template, label) pairs scored by one task.
SCORES_PER_TASK = 500_000

_VOTE_SCHEMA = "model_template string, label string, votes long"
_WEIGHTS_SCHEMA = "word string, label string, gain long, prior long, cost long"
_TOKEN_PATTERN = r"[\p{L}_]++|[\p{P}\p{S}]"
# Store logarithms as fixed-point integers (millionths) so that sums do not depend on row order.
_FIXED_POINT_SCALE = 1e6


@dataclass(frozen=True)
class LabelClassifier:
    """A saved model: label counts per template (``votes``) and token weights (``evidence``).

    A label's score is its ``prior``, plus the ``gain`` of each token seen with it in training,
    minus its ``cost`` per token. An empty-string sentinel token is added to every template and
    maps to the most frequent label, so that label is always a candidate.
    """

    votes: DataFrame
    evidence: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "LabelClassifier":
        """Learn from rows of ``model_template`` and ``label``, save to ``path`` and reload."""
        spark = examples.sparkSession
        votes = examples.groupBy("model_template", "label").agg(
            F.count("*").alias("votes")
        )
        votes.write.parquet(files.join(path, "votes"))
        _compute_word_weights(_read_votes(spark, path)).write.parquet(
            files.join(path, "evidence")
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelClassifier":
        """Load the model that ``train`` saved at ``path``."""
        votes = _read_votes(spark, path)
        return cls(
            votes,
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(files.join(path, "evidence")),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``confidence`` for each ``model_template``.

        Only the commonest label and those that share a word with the template are considered.
        """
        num_weights, num_labels = self.evidence.agg(
            F.count("*"), count_distinct("label")
        ).first()
        templates = _repartition_templates(rows, num_labels).withColumn(
            "words", _words()
        )
        score = F.sum("gain") + F.max(col("prior") - col("cost") * col("length"))
        ranked = sort_array(
            collect_list(struct((-col("score")).alias("loss"), "label"))
        )
        best = col("ranked")[0]
        weights = transform(
            "ranked", lambda x: exp((best.loss - x.loss) / _FIXED_POINT_SCALE)
        )
        normalizer = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        bayes_prediction = struct(
            best.label.alias("predicted_label"), (1 / normalizer).alias("confidence")
        )
        predictions = (
            templates.select(
                "model_template",
                size("words").alias("length"),
                explode(array_append("words", "")).alias("word"),
            )
            .join(broadcast_if_small(self.evidence, num_weights), "word")
            .groupBy("model_template", "label")
            .agg(score.alias("score"))
            .groupBy("model_template")
            .agg(ranked.alias("ranked"))
            .join(self._majorities(), "model_template", "left")
            .select(
                "model_template", coalesce("majority", bayes_prediction).alias("answer")
            )
        )
        labelled_rows = join_lookup_table(rows, predictions, "model_template").select(
            *rows.columns, "answer.*"
        )
        return labelled_rows.fillna(0.0, "confidence")

    def _majorities(self) -> DataFrame:
        total_votes = F.sum("votes")
        majority = struct(
            min_by("label", struct(-col("votes"), "label")).alias("predicted_label"),
            (F.max("votes") / total_votes).alias("confidence"),
        )
        majority_or_null = when(total_votes >= VOTES_FOR_MAJORITY, majority)
        return self.votes.groupBy("model_template").agg(
            majority_or_null.alias("majority")
        )


def _repartition_templates(rows: DataFrame, labels: int) -> DataFrame:
    """Repartition the distinct templates, sizing partitions by score count rather than bytes."""
    templates, num_templates = materialize_with_count(
        rows.select("model_template").distinct()
    )
    required_partitions = min(
        num_templates, math.ceil(num_templates * labels / SCORES_PER_TASK)
    )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, required_partitions
    )
    return templates.repartition(num_partitions, "model_template")


def _read_votes(spark: SparkSession, path: str) -> DataFrame:
    files.require_exists(spark, path)
    return spark.read.schema(_VOTE_SCHEMA).parquet(files.join(path, "votes"))


def _words() -> Column:
    tokens = regexp_extract_all(lower("model_template"), lit(_TOKEN_PATTERN), 0)
    return array_distinct(tokens)


def _compute_word_weights(votes: DataFrame) -> DataFrame:
    def fixed_point_log(value: Column) -> Column:
        return F.round(log(value) * _FIXED_POINT_SCALE).cast("long")

    word_votes = votes.select(
        "label", "votes", explode(array_append(_words(), "")).alias("word")
    )
    word_counts = materialize(
        word_votes.groupBy("word", "label").agg(F.sum("votes").alias("count"))
    )
    is_word = col("word") != ""
    count = col("count")
    example_count = F.sum(when(~is_word, count))
    smoothed_total = (
        F.sum(count)
        - example_count
        + SMOOTHING * word_counts.select("word").distinct().count()
    )
    label_stats = word_counts.groupBy("label").agg(
        fixed_point_log(example_count).alias("prior"),
        fixed_point_log(smoothed_total).alias("cost"),
    )
    most_frequent_label = (
        word_counts.filter(~is_word).orderBy(desc("count"), "label").limit(1)
    )
    gain = when(is_word, fixed_point_log(1 + count / SMOOTHING)).otherwise(0)
    return join_lookup_table(
        word_counts.filter(is_word).union(most_frequent_label), label_stats, "label"
    ).withColumn("gain", gain)
