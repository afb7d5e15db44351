"""Test that the masker's validation report matches its predictions, which are not persisted."""

import json

import pyarrow.parquet as pq

from logmill.plans.model_training import VALIDATION_REPORT, train_template_masker


def test_report_counts_validation_predictions_without_persisting_them(spark, tmp_path):
    template_expr = "if(id % 10 = 0, 'slow <NUM>', 'took <NUM>') AS template"
    pairs_df = spark.range(1000, 1400).selectExpr(
        "id", "'took ' || id AS message", template_expr
    )
    predictions_df = train_template_masker(pairs_df, ["id"], str(tmp_path))
    stored_columns = {
        name
        for part in predictions_df.inputFiles()
        for name in pq.read_schema(part).names
    }
    assert stored_columns == {"id", "message", "template", "split"}
    rows = predictions_df.collect()
    assert [row.predicted_template for row in rows] == ["took <NUM>"] * 400
    validation_results = [row.correct for row in rows if row.split == "val"]
    num_rows = len(validation_results)
    num_correct = sum(validation_results)
    (report_path,) = tmp_path.glob(f"**/{VALIDATION_REPORT}")
    expected = {
        "rows": num_rows,
        "correct": num_correct,
        "accuracy": num_correct / num_rows,
    }
    assert json.loads(report_path.read_text()) == expected
