"""Train models on a training split and evaluate them on a validation split."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from logmill.functions.labels import is_resolved
from logmill.models.checkpoints import latest_checkpoint
from logmill.models.classifier import LabelClassifier
from logmill.models.masker import load_masker, train_masker
from logmill.operators.examples import usable_examples
from logmill.operators.parsing import filter_without_pushdown
from logmill.operators.templates import generate_templates, with_prediction
from logmill.operators.training import TRAIN, VAL, split_train_val
from logmill.runtime import files
from logmill.runtime.scratch import materialize, materialize_with_sums

logger = logging.getLogger(__name__)

MODEL = "model"
VALIDATION_REPORT = "validation.json"


def train_template_masker(
    pairs: DataFrame, key: Sequence[str], model_dir: str
) -> DataFrame:
    """Train and save a masker on the training split of ``pairs``, then predict on all rows.

    Adds the ``split``, ``predicted_template`` and ``correct`` columns, and writes the validation
    report to the new checkpoint in ``model_dir``. Predictions are evaluated lazily because
    materializing them would store another copy of the corpus.
    """
    split = materialize(split_train_val(pairs, key))
    train_masker(split.filter(col("split") == TRAIN), model_dir)
    checkpoint, _ = latest_checkpoint(pairs.sparkSession, model_dir)
    masker = load_masker(pairs.sparkSession, checkpoint)
    predictions = with_prediction(split, "predicted_template", col("message"), masker)
    is_correct = col("predicted_template") == col("template")
    validation = predictions.filter(col("split") == VAL)
    counts = validation.agg(
        count("*").alias("rows"), count_if(is_correct).alias("correct")
    )
    _report_accuracy(pairs.sparkSession, counts.first().asDict(), checkpoint)
    return predictions.withColumn("correct", is_correct)


def train_label_classifier(examples: DataFrame, output_dir: str) -> DataFrame:
    """Train a ``LabelClassifier`` on the usable examples' training split and score both splits."""
    templated = generate_templates(usable_examples(examples))
    split = materialize(split_train_val(templated, ["example_id"]))
    train = split.filter(col("split") == TRAIN)
    scored = LabelClassifier.train(train, files.join(output_dir, MODEL)).predict(split)
    predictions = scored.select(
        "example_id", "label", "split", "predicted_label", "confidence"
    )
    return _save_and_evaluate(
        predictions, col("predicted_label") == col("label"), output_dir
    )


def suggest_labels(lines: DataFrame, examples: DataFrame, output_dir: str) -> DataFrame:
    """Suggest a label for each template among the lines that the rules left unlabelled."""
    classifier = LabelClassifier.train(
        generate_templates(usable_examples(examples)), files.join(output_dir, MODEL)
    )
    unlabelled = generate_templates(
        filter_without_pushdown(lines, ~is_resolved("final_label"))
    )
    templates = materialize(
        unlabelled.groupBy("model_template").agg(count("*").alias("lines"))
    )
    suggestions = classifier.predict(templates.filter(col("model_template") != ""))
    return suggestions.withColumnRenamed("predicted_label", "suggested_label")


def _save_and_evaluate(
    predictions: DataFrame, is_correct: Column, output_dir: str
) -> DataFrame:
    """Materialize the predictions and report accuracy on the validation split."""
    is_validation = col("split") == VAL
    weights = {"rows": is_validation, "correct": is_validation & is_correct}
    materialized, counts = materialize_with_sums(predictions, weights)
    _report_accuracy(predictions.sparkSession, counts, output_dir)
    return materialized


def _report_accuracy(
    spark: SparkSession, counts: Mapping[str, int], output_dir: str
) -> None:
    report = {
        **counts,
        "accuracy": counts["correct"] / counts["rows"] if counts["rows"] else None,
    }
    logger.info("validation: %s", report)
    files.create_text(
        spark, files.join(output_dir, VALIDATION_REPORT), json.dumps(report)
    )
