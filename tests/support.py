"""Test helpers for building small DataFrames and comparing rows."""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmill.sources.tables import LABEL_RULES


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples, padding short rows with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_rules_df(spark: SparkSession, *rules: tuple) -> DataFrame:
    """Build a rule table matching on ``raw`` from ``(substring, label[, severity])`` tuples."""
    rows = [
        (priority, None, None, [("raw", substring)], (*outcome, None, None, None)[:4])
        for priority, (substring, *outcome) in enumerate(rules)
    ]
    return make_df(spark, rows, LABEL_RULES.schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert multiset equality on ``actual``'s columns, rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    def count_rows(rows):
        return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)

    columns = actual.columns
    actual_counts = count_rows(actual.toArrow().to_pylist())
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{columns}: {len(extra)} unexpected, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_documented_columns(actual: DataFrame, query_name: str) -> None:
    """The names, order and types of a query's columns are those of ``result_columns.txt``."""
    entries = (
        Path(__file__)
        .with_name("result_columns.txt")
        .read_text()
        .replace("\n    ", " ")
    )
    documented_schemas = dict(entry.split(": ") for entry in entries.splitlines())
    assert ", ".join(map(" ".join, actual.dtypes)) == documented_schemas[query_name]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
