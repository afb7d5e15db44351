"""Read and write hand-edited JSON config files: rule lists and label maps.

These files are loosely typed. Entries of the wrong type are skipped without affecting the others,
and duplicate keys resolve to the last value. ``from_json`` would coerce numbers to strings and the
variant type rejects duplicate keys, so tasks parse the text with ``json.loads``. A file may be
split into chunks, ordered by ``piece``, so that no task has to load a large file in full.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import starmap
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    create_map,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pandas_udf,
    size,
    struct,
    to_json,
    transform,
    when,
)

from logmill.functions.labels import CLUSTER, KINDS, METADATA, METADATA_DEFAULTS
from logmill.runtime import files
from logmill.runtime.scratch import materialize_with_count
from logmill.sources.json_documents import (
    ARRAY,
    OBJECT,
    read_json_chunks,
    write_document,
)
from logmill.sources.tables import CONFIG_FILES, LABEL_RULES, empty_dataframe

logger = logging.getLogger(__name__)

RULES_KIND = "rules"

# Legacy field names that rule files may still use.
FIELD_ALIASES = {"t5_template": "model_template"}

_ENTRY_SCHEMA = (
    "entry_key string, label string, severity string, owner_team string, tags string"
)


def read_config_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a JSON file, or a folder of them, as rows of ``file_name, piece, json_text, kind``.

    Logs a warning and returns an empty DataFrame if the path does not exist.
    """
    if not files.exists(spark, path):
        logger.warning("no %s file at %s; going on without it", kind, path)
        return empty_dataframe(spark, CONFIG_FILES.schema)
    chunks = read_json_chunks(spark, path, ARRAY if kind == RULES_KIND else OBJECT)
    return chunks.withColumn("kind", lit(kind))


def parse_rules(config_files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse rule files into a rule table with an additional ``file_name`` column.

    A rule's priority is its position in the file. Malformed files are skipped, or raise
    ``ValueError`` if ``strict`` is set.
    """
    rule_files = config_files.where(col("kind") == RULES_KIND)
    parsed = _materialize_parsed(
        _parse_pieces(rule_files, _rules, LABEL_RULES.schema), strict
    )
    sizes = parsed.select("file_name", "piece", size("entries").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("file_name").orderBy("piece")) - col(
        "size"
    )
    return (
        _filter_readable_files(parsed)
        .join(sizes.withColumn("before", offset), ["file_name", "piece"])
        .select("file_name", "before", inline(array_compact("entries")))
        .withColumn("priority", col("priority") + col("before"))
        .drop("before")
    )


def read_rules(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a rule table from a JSON file."""
    return parse_rules(read_config_files(spark, path, RULES_KIND), strict).drop(
        "file_name"
    )


def write_rules(
    rules: DataFrame, path: str, order: Sequence[str] = ("priority",)
) -> None:
    """Write a rule table to a new file as a JSON array, one rule per line, omitting null values."""

    def to_file_format(condition: Column) -> Column:
        field = condition.field_name
        for legacy_name, name in FIELD_ALIASES.items():
            field = when(field == name, legacy_name).otherwise(field)
        return struct(field.alias("field"), condition.needle.alias("contains"))

    conditions = transform(array_compact("match_any"), to_file_format).alias(
        "match_any"
    )
    rule = struct(
        expr("rule_id AS id"), "description", conditions, expr("outcome AS set")
    )
    write_document(rules.orderBy(*order).select(to_json(rule)), path, ARRAY)


def parse_memory_files(config_files: DataFrame) -> DataFrame:
    """Parse template, cluster and metadata file chunks into ``entries`` (null if malformed)."""
    return _parse_pieces(
        config_files.where(col("kind").isin(*KINDS)), _entries, _ENTRY_SCHEMA
    )


def memory_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode and deduplicate the entries from ``parse_memory_files``, skipping malformed files.

    ``origin`` is the source file name. Cluster keys are kept only if they are 64-bit integers in
    canonical decimal form.
    """
    key = col("entry_key")
    last_value = max_by(struct("label", *METADATA_DEFAULTS), "piece").alias("last")
    return (
        _filter_readable_files(parsed_files)
        .select("kind", "piece", inline("entries"), col("file_name").alias("origin"))
        .where((col("kind") != CLUSTER) | (key.try_cast("long").cast("string") == key))
        .groupBy("kind", "entry_key", "origin")
        .agg(last_value)
        .select("kind", "entry_key", "last.*", "origin")
        .where(isnotnull("label"))
    )


def read_map(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a label map of any size as ``memory_entries``. Raises ``ValueError`` if malformed."""
    parsed = parse_memory_files(read_config_files(spark, path, kind))
    return memory_entries(_materialize_parsed(parsed, strict=True))


def write_map(memory: DataFrame, kind: str, path: str) -> None:
    """Write ``memory`` to a new file as a JSON object, keyed and sorted by its first column."""
    key = col(memory.columns[0])
    value = struct(*METADATA_DEFAULTS) if kind == METADATA else col("label")
    entries = memory.orderBy(key).select(to_json(create_map(key, value)).alias("entry"))
    write_document(
        entries.selectExpr("substring(entry, 2, length(entry) - 2)"), path, OBJECT
    )


def _parse_pieces(config_files: DataFrame, parser: Callable, schema: str) -> DataFrame:
    chunk_id = col("piece") if "piece" in config_files.columns else lit(0)
    entries = _parse(parser, schema).alias("entries")
    return config_files.select("file_name", chunk_id.alias("piece"), "kind", entries)


def _materialize_parsed(parsed: DataFrame, strict: bool) -> DataFrame:
    materialized, malformed_count = materialize_with_count(parsed, isnull("entries"))
    if malformed_count and strict:
        raise ValueError(
            f"{materialized.where(isnull('entries')).first().file_name} is damaged"
        )
    return materialized


def _filter_readable_files(parsed: DataFrame) -> DataFrame:
    return parsed.join(parsed.where(isnull("entries")), "file_name", "left_anti")


def _parse(parser: Callable[[Any, str], Iterator[dict] | None], schema: str) -> Column:
    """Parse ``json_text`` into an array of records using ``parser``, or null if it is malformed."""

    def normalize_document(text: str | None, kind: str) -> str | None:
        try:
            records = parser(json.loads(text or "", parse_int=float), kind)
        except (ValueError, RecursionError):
            return None
        return None if records is None else json.dumps(list(records))

    @pandas_udf("string")
    def normalize_json_udf(texts: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series(map(normalize_document, texts, kinds), dtype=object)

    return from_json(
        normalize_json_udf("json_text", "kind"), f"array<struct<{schema}>>"
    )


def _rules(document: Any, _kind: str) -> Iterator[dict | None] | None:
    return (
        starmap(_parse_rule, enumerate(document))
        if isinstance(document, list)
        else None
    )


def _parse_rule(position: int, rule: Any) -> dict | None:
    if not isinstance(rule, dict):
        return None
    return {
        "priority": position,
        "rule_id": _get_typed_field(rule, "id", str),
        "description": _get_typed_field(rule, "description", str),
        "match_any": list(
            _parse_conditions(_get_typed_field(rule, "match_any", list) or [])
        ),
        "outcome": _get_string_fields(
            rule.get("set"), "final_label", *METADATA_DEFAULTS
        ),
    }


def _parse_conditions(conditions: list) -> Iterator[dict]:
    for condition in conditions:
        field, substring = _get_string_fields(condition, "field", "contains").values()
        if substring:
            name = "raw" if field is None else FIELD_ALIASES.get(field, field)
            yield {"field_name": name, "needle": substring}


def _entries(document: Any, kind: str) -> Iterator[dict] | None:
    if not isinstance(document, dict):
        return None
    # Keep entries of the wrong type with a null label, so they still override earlier chunks.
    if kind == METADATA:
        return (
            {"entry_key": label, "label": label if isinstance(value, dict) else None}
            | _get_string_fields(value, *METADATA_DEFAULTS)
            for label, value in document.items()
        )
    return (
        {"entry_key": key, "label": _get_typed_field(document, key, str)}
        for key in document
    )


def _get_string_fields(obj: Any, *names: str) -> dict[str, str | None]:
    return {name: _get_typed_field(obj, name, str) for name in names}


def _get_typed_field(obj: Any, name: str, expected_type: type) -> Any:
    """Return ``obj[name]`` if ``obj`` is a dict and the value has ``expected_type``, else None."""
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else None
