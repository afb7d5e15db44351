"""Priority-ordered substring rules.

A rule matches a line if any of its conditions does. A condition matches if its ``needle`` is a
literal, case-insensitive substring of the named field. Only the first matching rule applies.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_arrays,
    struct,
    transform_values,
    when,
)

from logmill.functions.headers import extract_bracketed_timestamp
from logmill.functions.labels import METADATA_DEFAULTS, UNKNOWN
from logmill.operators.gram_index import BYTES_PER_PART, NGramIndex
from logmill.operators.needles import matching_priorities
from logmill.operators.parsing import filter_without_pushdown
from logmill.runtime.task_files import build_side_table
from logmill.sources.inbox import EXTRA_FIELDS

# Maximum number of conditions to inline in the query plan.
MAX_INLINE_RULES = 128
CONDITIONS_PER_PART = 200_000

# Fields present on every line, and fields available only after templating and clustering.
LINE_FIELDS = ("raw", "timestamp")
MODEL_FIELDS = ("model_template", "cluster_id", "cluster_template", "auto_label")

_OUTCOME_SCHEMA = (
    "priority long, final_label string, severity string, owner_team string, tags string"
)


@dataclass(frozen=True)
class Fields:
    """Fields that rules can match: ``named`` columns and ``extra`` map entries not in ``hidden``."""

    named: Mapping[str, Column]
    extra: str | None = None
    hidden: Sequence[str] = ()

    @classmethod
    def of_columns(cls, *names: str) -> "Fields":
        """Build fields from the given columns only."""
        return cls({name: F.col(name) for name in names})

    @classmethod
    def of_line(
        cls, lines: DataFrame, *columns: str, hidden: Sequence[str] = ()
    ) -> "Fields":
        """Build fields from ``raw``, its timestamp, any extra fields and the given ``columns``."""
        named = {
            "timestamp": extract_bracketed_timestamp("raw"),
            **cls.of_columns("raw", *columns).named,
        }
        return cls(
            named, EXTRA_FIELDS if EXTRA_FIELDS in lines.columns else None, hidden
        )

    def offers(self, name: str | None) -> bool:
        """Return whether a row can have this field. None represents any non-standard field."""
        return name in self.named or (
            self.extra is not None and name not in self.hidden
        )

    def text(self, name: str) -> Column:
        """Return an available field as a lowercase string."""
        value = self.named[name] if name in self.named else F.col(self.extra)[name]
        return lower(value.cast("string"))

    def as_map(self) -> Column:
        """Return a map column from each field name to its lowercased value."""
        named_map = map_from_arrays(
            lit(list(self.named)), array(*map(self.text, self.named))
        )
        if self.extra is None:
            return named_map
        visible_extras = map_filter(
            self.extra, lambda name, _: ~name.isin(*self.named, *self.hidden)
        )
        extra_map = transform_values(visible_extras, lambda _, value: lower(value))
        return coalesce(map_concat(named_map, extra_map), named_map)


class RuleSet:
    """A matcher for a rule table of any size.

    Small tables are inlined as native expressions, which need no shuffle. Larger tables stay as
    DataFrames so the plan does not grow with them: an n-gram join finds the matches, and a second
    join adds the outcomes. Streams cannot aggregate matches per line, so they use an automaton.
    """

    def __init__(
        self,
        table: DataFrame,
        max_inline: int = MAX_INLINE_RULES,
        bytes_per_part: int = BYTES_PER_PART,
    ):
        self.table = table
        self._bytes_per_part = bytes_per_part
        self._outcomes = table.select("priority", struct("priority", "outcome.*"))
        condition = expr("explode_outer(filter(match_any, c -> c.needle != ''))").alias(
            "test"
        )
        conditions = table.select("priority", "outcome", condition).selectExpr(
            "priority",
            "coalesce(test.field_name, 'raw') AS field",
            "lower(test.needle) AS needle",
            "struct(priority, outcome.*) AS outcome",
        )
        self._needles = conditions.filter(isnotnull("needle")).drop("outcome")
        self._inline = sorted(
            conditions.take(max_inline + 1), key=lambda row: row.priority
        )
        self._as_data = len(self._inline) > max_inline

    def match_first(
        self, df: DataFrame, fields: Fields, into: str = "rule_priority"
    ) -> DataFrame:
        """Set the column ``into`` to the priority of the first matching rule, or to null.

        An existing lower ``rule_priority`` takes precedence, so fields can be matched
        incrementally as they become available.
        """
        if self._as_data:
            prepared = self._looked_up(df, fields)
            first_match = get("_found", 0)
        else:
            prepared, predicates = self._tests(df, fields)
            first_match = when(lit(False), lit(0).cast("long"))
            for priority, predicate in predicates.items():
                first_match = first_match.when(predicate, priority)
        min_priority = (
            least("rule_priority", first_match)
            if "rule_priority" in df.columns
            else first_match
        )
        return prepared.select(
            *(name for name in df.columns if name != into), min_priority.alias(into)
        )

    def match_all(self, df: DataFrame, fields: Fields) -> DataFrame:
        """Add ``rule_priorities``, the priorities of all matching rules in ascending order."""
        if self._as_data:
            prepared = self._looked_up(df, fields)
            matches = F.col("_found")
        else:
            prepared, predicates = self._tests(df, fields)
            rule_results = array(
                *(
                    when(predicate, priority)
                    for priority, predicate in predicates.items()
                )
            )
            matches = array_compact(rule_results.cast("array<long>"))
        return prepared.select(*df.columns, matches.alias("rule_priorities"))

    def with_outcome(self, df: DataFrame, name: str, priority: Column) -> DataFrame:
        """Set the column ``name`` to a struct of a rule's ``priority`` and four outcome values."""
        if self._as_data:
            keyed = df.withColumn("_priority", priority).drop(name)
            outcomes = self._outcomes.toDF("_priority", name)
            return keyed.join(outcomes, "_priority", "left").drop("_priority")
        outcomes = json.dumps(
            {row.priority: row.outcome.asDict() for row in self._inline}
        )
        outcome_map = from_json(
            lit(outcomes), f"map<string, struct<{_OUTCOME_SCHEMA}>>"
        )
        outcome_map = outcome_map.cast(f"map<long, struct<{_OUTCOME_SCHEMA}>>")
        return df.withColumn(name, outcome_map[priority])

    @cached_property
    def _index(self) -> NGramIndex:
        return NGramIndex(
            self._needles, (*LINE_FIELDS, *MODEL_FIELDS), self._bytes_per_part
        )

    def _looked_up(self, df: DataFrame, fields: Fields) -> DataFrame:
        """Add ``_found``, the priorities of all matching conditions in the rule table."""
        if df.isStreaming:
            conditions = build_side_table(self._needles, CONDITIONS_PER_PART)
            return df.withColumn(
                "_found", matching_priorities(conditions, fields.as_map())
            )
        if not any(map(fields.offers, self._index.fields)):
            return df.withColumn("_found", array().cast("array<long>"))
        indexed_cols = {
            name: col
            for name, col in fields.named.items()
            if name in self._index.fields
        }
        pruned_fields = replace(fields, named=indexed_cols) if indexed_cols else fields
        return self._index.with_matches(df, pruned_fields.as_map(), "_found")

    def _tests(
        self, df: DataFrame, fields: Fields
    ) -> tuple[DataFrame, dict[int, Column]]:
        """Return ``df`` with each referenced field lowercased once, and a predicate per rule."""
        applicable = [
            row for row in self._inline if row.needle and fields.offers(row.field)
        ]
        aliases = {
            name: f"_field{i}"
            for i, name in enumerate(sorted({r.field for r in applicable}))
        }
        predicates = {
            priority: reduce(
                or_,
                (F.col(aliases[row.field]).contains(row.needle) for row in conditions),
            )
            for priority, conditions in groupby(applicable, lambda row: row.priority)
        }
        lowercase_cols = {alias: fields.text(name) for name, alias in aliases.items()}
        return df.withColumns(lowercase_cols), predicates


def rule_columns(outcome_col: str, default_label: Column) -> dict[str, Column]:
    """Return the outcome's ``final_label``, ``severity``, ``owner_team`` and ``tags``, or defaults."""
    defaults = {"final_label": default_label} | {
        k: lit(v) for k, v in METADATA_DEFAULTS.items()
    }
    return {
        name: coalesce(f"{outcome_col}.{name}", default)
        for name, default in defaults.items()
    }


def apply_rules(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the ``rule_priority`` and the four outcome columns of the first matching rule.

    Defaults fill any column the rule leaves unset, or all four if none matches. Works on streams.
    """
    matched = rules.match_first(lines.drop("rule_priority"), Fields.of_line(lines))
    enriched = rules.with_outcome(matched, "_rule", F.col("rule_priority"))
    return enriched.withColumns(rule_columns("_rule", lit(UNKNOWN))).drop("_rule")


def find_changed_labels(stored: DataFrame, rules: RuleSet) -> DataFrame:
    """Relabel a stored ``apply_rules`` result and return the changed rows with their new values.

    ``old_label`` holds the stored label. A different rule with the same outcome is not a change.
    """
    labels = struct("final_label", *METADATA_DEFAULTS)
    relabelled = apply_rules(stored.withColumn("_old", labels), rules)
    changed = filter_without_pushdown(relabelled, labels != F.col("_old"))
    return changed.withColumn("old_label", F.col("_old.final_label")).drop("_old")
