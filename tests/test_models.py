"""Tests for train/validation splits, trained models and user-supplied models."""

import json
import math

import numpy as np
import pytest

from logmill.models import classifier
from logmill.models.classifier import LabelClassifier
from logmill.operators.templates import generate_templates
from logmill.plans import model_training
from logmill.queries import labelling
from logmill.sources.tables import (
    CORPUS_LINES,
    LABELLED_EXAMPLES,
    SUBWORD_VOCAB,
    read_table,
)
from tests.brute_force import labels, text
from tests.brute_force.tables import load
from tests.support import assert_same_rows, make_df, settings, values

PAIR_SCHEMA = "message string, template string"


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def held_out(rows):
    val_rows = [row for row in rows if row.split == "val"]
    assert {row.split for row in rows} == {"train", "val"}
    assert abs(len(val_rows) - 0.15 * len(rows)) <= 2 * math.sqrt(len(rows))
    return val_rows


def predict_templates(spark, model, *messages):
    lines_df = make_df(spark, enumerate(messages), "n long, raw string")
    return [
        template
        for _, template in values(
            generate_templates(lines_df, model), "n", "model_template"
        )
    ]


def test_model_trained_on_corpus_labels_unseen_uploads(spark, folder):
    result_df = labelling.train_and_serve_model(spark, folder)
    tables = load(folder)
    predictions = dict(values(result_df, "raw", "model_template"))
    num_correct = sum(
        predictions[row["raw"]] == row["model_template"] for row in tables.described
    )
    assert num_correct / len(tables.lines) > 0.9
    labeller = labels.Labeller(tables, predictions.get)
    labeller.memory["template"].clear()
    assert_same_rows(result_df, labeller.label(tables.lines, "both"))


def test_classifier_is_accurate_on_validation_set(spark, folder, tmp_path):
    examples_df = read_table(spark, folder, LABELLED_EXAMPLES)
    result_df = model_training.train_label_classifier(
        examples_df, str(tmp_path / "one")
    )
    assert_same_rows(
        result_df.select("example_id", "label"), load(folder).usable_examples
    )
    rows = result_df.collect()
    val_rows = held_out(rows)
    accuracy = sum(row.predicted_label == row.label for row in val_rows) / len(val_rows)
    assert accuracy > 0.9
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert (
        json.loads((tmp_path / "one" / "validation.json").read_text())["accuracy"]
        == accuracy
    )

    model = LabelClassifier.load(spark, str(tmp_path / "one" / "model"))
    assert sum(values(model.votes, "votes")) == len(rows) - len(val_rows)
    rerun_df = model_training.train_label_classifier(
        examples_df.repartition(5), str(tmp_path / "two")
    )
    assert sorted(rerun_df.collect()) == sorted(rows)


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    examples_df = spark.range(3000).selectExpr(
        f"'at ' || {word_expr} model_template", f"{word_expr} label"
    )
    unseen_df = make_df(
        spark, [("cjjj at last",), ("nothing known",)], "model_template string"
    )
    predictions_df = LabelClassifier.train(
        examples_df, str(tmp_path / "model")
    ).predict(unseen_df)
    assert values(predictions_df, "predicted_label") == ["a", "cjjj"]


def test_partition_count_scales_with_score_count(spark, monkeypatch):
    monkeypatch.setattr(classifier, "SCORES_PER_TASK", 1000)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    templates_df = spark.range(40 * num_tasks).selectExpr(
        "string(id div 2) AS model_template"
    )
    result_df = classifier._repartition_templates(templates_df, labels=50)
    assert (result_df.count(), result_df.rdd.getNumPartitions()) == (
        20 * num_tasks,
        num_tasks,
    )


def test_failed_prediction_returns_empty_template(spark):
    def load_model():
        def predict(messages):
            if "boom" in messages:
                raise RuntimeError("out of memory")
            return [
                None if message == "none" else f" {message.upper()} "
                for message in messages
            ]

        return predict

    lines_df = make_df(
        spark,
        [("[1] a",), ("[2] a",), ("[3]",), ("b",), ("boom",), ("none",)],
        "raw string",
    )
    predictions = values(
        generate_templates(lines_df, load_model), "raw", "model_template"
    )
    assert [template for _, template in predictions] == ["A", "A", "", "B", "", ""]
