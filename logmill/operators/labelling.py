"""The labelling job: rules, templates, clusters and a label memory updated by every batch.

For each batch of lines:

1. Assign each line a template and a cluster, and look up a label for either in the memory.
2. Override that label with the first matching rule.
3. Add every unseen template, cluster and label to the memory.
4. Repeat the lookup for lines that are still unlabelled, so a later line can label an earlier one.
5. Fill severity, owner and tags from the label's metadata.

Mode ``rules`` skips templates and clusters, and mode ``ml`` skips the rules.

Multiple batches are labelled in one run, each using the entries learned from earlier ones.
Clustering does not depend on labels, so it runs once over all of them. Lines with the same batch,
template, cluster and matching rule are then equivalent, so learning works on one row per group.
Each learned entry records its source batch and is hidden from earlier ones. Cluster entries depend
only on template entries and vice versa, so the two are computed alternately until they reach a
fixed point. Each iteration propagates labels one hop along each dependency chain. If convergence is
slow, ``chains`` speculatively resolves whole chains, and later iterations only verify the result.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from logmill.functions.headers import extract_bracketed_timestamp
from logmill.functions.labels import (
    CLUSTER,
    KINDS,
    METADATA,
    METADATA_DEFAULTS,
    NO_CLUSTER,
    TEMPLATE,
    UNKNOWN,
    UNLABELED,
    is_resolved,
)
from logmill.operators import memory
from logmill.operators.chains import follow_chains
from logmill.operators.memory import Memory
from logmill.operators.mining.clusters import (
    DEFAULT_SETTINGS,
    MiningSettings,
    mine_clusters,
)
from logmill.operators.rules import (
    MODEL_FIELDS,
    Fields,
    RuleSet,
    apply_rules,
    rule_columns,
)
from logmill.operators.templates import AnyPredictor, generate_templates
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_with_sums,
    run_concurrently,
)
from logmill.runtime.sizes import (
    bloom_filter_by_keys,
    shuffle_if_large,
    exceeds_broadcast_limit,
)
from logmill.sources.inbox import EXTRA_FIELDS

logger = logging.getLogger(__name__)

RULES, ML, BOTH = "rules", "ml", "both"
MODES = (RULES, ML, BOTH)

LABELLED_SCHEMA = (
    "timestamp string, raw string, final_label string, severity string, owner_team string, "
    "tags string, cluster_id long, model_template string, cluster_template string, "
    "auto_label string"
)
LABELLED_COLUMNS = [column.split()[0] for column in LABELLED_SCHEMA.split(",")]

_GROUP_KEY = ["batch", "job_mode", "model_template", "cluster_id", "rule_priority"]
_GROUP_ORDER = ["batch", "first"]
# Speculation costs about ten iterations, so it runs only if changes have not halved in this many.
_ITERATIONS_PER_SPECULATION = 6
# Broadcasting the labels of many groups only pays off if groups average about this many lines.
_LINES_PER_BROADCAST_GROUP = 8


@dataclass(frozen=True)
class LabellingContext:
    """The initial state and settings of a labelling run.

    With ``use_cluster_memory`` off, cluster labels are still learned but never applied.
    """

    rules: RuleSet
    memory: Memory
    catalog: DataFrame
    predictor: AnyPredictor = None
    settings: MiningSettings = DEFAULT_SETTINGS
    use_cluster_memory: bool = True


@dataclass(frozen=True)
class LearnedEntries:
    """New entries for one kind of memory, each with its source ``batch`` and ``first`` line."""

    entries: DataFrame
    count: int


@dataclass(frozen=True)
class LabellingResult:
    """The result of a labelling run.

    ``lessons`` holds the learned entries by kind of memory. ``mined`` holds the clustered
    lines, or None in mode ``rules``.
    """

    knowledge: LabellingContext
    order: Sequence[str]
    mined: DataFrame | None
    lessons: Mapping[str, LearnedEntries]
    _lines: DataFrame
    _groups: DataFrame

    @cached_property
    def memory(self) -> Memory:
        """The memory with the learned entries added."""
        return self.knowledge.memory.plus(_entries(self.lessons))

    @cached_property
    def lines(self) -> DataFrame:
        """The input lines with their ``job_mode``, ``rule_priority`` and ``LABELLED_COLUMNS``."""
        return self._lines_of(self.groups)

    def changed_lines(self, prev_col: str) -> DataFrame:
        """Return the ``lines`` whose labels differ from the struct ``prev_col``.

        The groups must also have that column. Unchanged lines, usually nearly all, are filtered
        out as they are read.
        """
        labels = struct(*self._groups.schema[prev_col].dataType.names)
        return self._lines_of(
            self.groups.filter(labels != col(prev_col)), prev_col, whole=False
        )

    def _lines_of(
        self, groups: DataFrame, *extra_keys: str, whole: bool = True
    ) -> DataFrame:
        # Wrap these keys in a struct to make the join null-safe.
        rule_key = struct("rule_priority", *extra_keys).alias("_rule")
        join_keys = [name for name in _GROUP_KEY if name != "rule_priority"]
        label_cols = ["final_label", "auto_label", *METADATA_DEFAULTS]
        labels, counts = materialize_with_sums(
            groups.select(*join_keys, rule_key, *label_cols, "lines"),
            {"groups": lit(1), "lines": col("lines")},
        )
        lines = self._lines.select("*", rule_key)
        if not whole:
            lines = bloom_filter_by_keys(lines, labels, join_keys)
        if counts["lines"] < _LINES_PER_BROADCAST_GROUP * counts["groups"]:
            labels = shuffle_if_large(labels, counts["groups"])
        lines, labels = (
            df.select("*", _hash_sort_prefix(join_keys))
            for df in (lines, labels.drop("lines"))
        )
        labelled = lines.join(
            labels, ["_hash", *join_keys, "_rule"], "left" if whole else "inner"
        )
        passthrough_cols = (
            c for c in self._lines.columns if c not in {*LABELLED_COLUMNS, "batch"}
        )
        timestamped = labelled.withColumn(
            "timestamp", extract_bracketed_timestamp("raw")
        )
        return timestamped.select(*passthrough_cols, *LABELLED_COLUMNS)

    @cached_property
    def groups(self) -> DataFrame:
        """The labels with one row per group of equivalent lines, which is all that reports need.

        A group has its number of ``lines``, its ``label_after_rules`` and its ``label_source``.
        """
        resolved = _resolve_final_labels(self._groups, self.lessons, self.knowledge)
        return memory.enrich_labels(resolved, self.memory.metadata)


def validate_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is one of ``MODES``."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")


def predict_logs(
    lines: DataFrame, order: Sequence[str], knowledge: LabellingContext
) -> DataFrame:
    """Assign each line a template and a cluster, and look up their ``auto_label`` in the memory."""
    mined = _template_and_cluster(lines, order, knowledge)
    predicted = memory.look_up_template_labels(mined, knowledge.memory.templates).drop(
        "remembered"
    )
    if knowledge.use_cluster_memory:
        return memory.look_up_cluster_labels(predicted, knowledge.memory.clusters)
    return predicted


def label_logs(
    lines: DataFrame,
    order: Sequence[str],
    knowledge: LabellingContext,
    mode: str = BOTH,
) -> LabellingResult:
    """Label the ``raw`` text of one batch, ordered by the unique key ``order``."""
    validate_mode(mode)
    batch = _as_single_batch(lines, mode)
    if mode == RULES:
        mined = None
        annotated = _annotate_rules_only(batch, knowledge.rules)
    else:
        mined, annotated = _annotate_with_clusters(batch, order, knowledge)
    groups = _group_and_look_up(annotated, F.min(struct(*order)), knowledge)
    learned = _learn_single_batch(
        [METADATA] if mode == RULES else KINDS, groups, knowledge
    )
    return LabellingResult(knowledge, order, mined, learned, annotated, groups)


def label_batches(
    lines: DataFrame, order: Sequence[str], knowledge: LabellingContext
) -> LabellingResult:
    """Label multiple batches as if they were processed sequentially.

    The first column of ``order`` is the batch number, and ``job_mode`` holds each batch's mode.
    """
    batches = lines.withColumn("batch", col(order[0]))
    is_rules_only = col("job_mode") == RULES
    mined, annotated = _annotate_with_clusters(
        batches.filter(~is_rules_only), order, knowledge
    )
    annotated = annotated.unionByName(
        _annotate_rules_only(batches.filter(is_rules_only), knowledge.rules)
    )
    groups = _group_and_look_up(annotated, _first_in_batch(order), knowledge)
    learned = _learn_iteratively(groups, knowledge)
    return LabellingResult(knowledge, order, mined, learned, annotated, groups)


def relabel_batches(
    stored: DataFrame,
    order: Sequence[str],
    knowledge: LabellingContext,
    *extra_keys: str,
) -> LabellingResult:
    """Label lines like ``label_batches``, reusing their existing templates and clusters.

    A non-null ``rule_priority`` is a rule known to match, possibly on a field since dropped.
    The ``extra_keys`` columns are added to the grouping key and retained in the groups.
    """
    rules = knowledge.rules
    batches = stored.withColumn("batch", col(order[0]))
    uses_model = col("job_mode") != RULES
    derived = {c: when(uses_model, col(c)) for c in MODEL_FIELDS if c != "auto_label"}
    annotated = rules.match_first(
        batches, Fields({**Fields.of_line(batches).named, **derived})
    )
    groups = _group_and_look_up(
        annotated, _first_in_batch(order), knowledge, *extra_keys
    )
    return LabellingResult(
        knowledge, order, None, _learn_iteratively(groups, knowledge), annotated, groups
    )


def compare_modes(
    lines: DataFrame, order: Sequence[str], knowledge: LabellingContext
) -> DataFrame:
    """Label one batch in all three modes, without sharing learned entries between them.

    Returns groups of ``lines`` with their ``rules_label``, ``ml_label`` and ``both_label``. The
    lines are templated and clustered only once.
    """
    with_rules = apply_rules(lines, knowledge.rules)
    batch = _as_single_batch(
        with_rules.selectExpr(*lines.columns, "final_label AS rules_label"), BOTH
    )
    _, annotated = _annotate_with_clusters(batch, order, knowledge)
    groups = _group_and_look_up(
        annotated, F.min(struct(*order)), knowledge, "rules_label"
    )

    def learn(mode: str) -> dict[str, LearnedEntries]:
        return _learn_single_batch(
            [TEMPLATE, CLUSTER], _as_single_batch(groups, mode), knowledge
        )

    modes = (ML, BOTH)
    results = run_concurrently(
        lines.sparkSession, *(partial(learn, mode) for mode in modes)
    )
    saved = struct("by_template", "by_cluster").alias("saved")
    compared = groups.select(*_GROUP_KEY, saved, "lines", "rules_label")
    for mode, learned in zip(modes, results, strict=True):
        mode_groups = _as_single_batch(compared.select("*", "saved.*"), mode)
        labelled = _resolve_final_labels(mode_groups, learned, knowledge)
        compared = labelled.selectExpr(
            *compared.columns, f"final_label AS {mode}_label"
        )
    return compared.drop(*_GROUP_KEY, "saved")


def _as_single_batch(df: DataFrame, mode: str) -> DataFrame:
    return df.withColumns({"batch": lit(0).cast("long"), "job_mode": lit(mode)})


def _template_and_cluster(
    lines: DataFrame, order: Sequence[str], knowledge: LabellingContext
) -> DataFrame:
    templated = generate_templates(lines, knowledge.predictor)
    return mine_clusters(
        templated, "raw", order, knowledge.catalog, settings=knowledge.settings
    )


def _annotate_rules_only(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Add each line's first matching rule, and placeholders for template and cluster."""
    placeholders = {
        "model_template": lit(""),
        "cluster_id": lit(NO_CLUSTER).cast("long"),
        "cluster_template": lit(""),
    }
    matched = rules.match_first(lines, Fields.of_line(lines))
    return matched.drop(EXTRA_FIELDS).withColumns(placeholders)


def _annotate_with_clusters(
    lines: DataFrame, order: Sequence[str], knowledge: LabellingContext
) -> tuple[DataFrame, DataFrame]:
    """Return the mined lines, and the same with their first rule match, ignoring ``auto_label``."""
    rules = knowledge.rules
    input_fields = Fields.of_line(lines, hidden=MODEL_FIELDS)
    matched = rules.match_first(lines, input_fields).drop(EXTRA_FIELDS)
    mined = _template_and_cluster(matched, order, knowledge)
    derived = Fields.of_columns(
        *(name for name in MODEL_FIELDS if name != "auto_label")
    )
    return mined, rules.match_first(mined.drop("similarity", "change"), derived)


def _hash_sort_prefix(keys: Sequence[str]) -> Column:
    """Build a hash to prepend to ``keys`` wherever Spark sorts only to bring equal rows together.

    Sorting is fast if the eight-byte sort prefix distinguishes rows, but it would otherwise be
    constant within a batch. The batch still occupies the high bits, because keeping its rows
    together improves compression in later shuffles.
    """
    low_bits = shiftrightunsigned(xxhash64(*keys), 32)
    return (
        shiftleft(F.hash("batch").cast("long"), 32).bitwiseOR(low_bits).alias("_hash")
    )


def _first_in_batch(order: Sequence[str]) -> Column:
    """Build an aggregate for the minimum ``order`` among lines of one batch.

    Taking the minimum of a struct forces a sort aggregate, while a number allows a hash aggregate.
    """
    if len(order) != 2:
        return F.min(struct(*order))
    batch_col, line_col = order
    nulls_first = when(F.count(line_col) == F.count("*"), F.min(line_col))
    return struct(col("batch").alias(batch_col), nulls_first.alias(line_col))


def _group_and_look_up(
    annotated: DataFrame, first: Column, knowledge: LabellingContext, *extra_keys: str
) -> DataFrame:
    """Group equivalent lines and join their saved entries, so the lookup runs only once."""
    groups = annotated.groupBy(
        _hash_sort_prefix(_GROUP_KEY), *_GROUP_KEY, *extra_keys
    ).agg(first.alias("first"), F.count("*").alias("lines"))
    saved = knowledge.memory.by_kind()
    saved[TEMPLATE] = shuffle_if_large(saved[TEMPLATE], saved[TEMPLATE].count())
    return materialize(memory.with_entries(groups.drop("_hash"), saved))


def _learn_single_batch(
    kinds: Sequence[str], groups: DataFrame, knowledge: LabellingContext
) -> dict[str, LearnedEntries]:
    """Run step 3 for a single batch, where learned entries cannot depend on each other."""
    ruled = _apply_memory_and_rules(groups, knowledge)
    tasks = (partial(_learn_entries, kind, ruled, knowledge) for kind in kinds)
    return dict(zip(kinds, run_concurrently(groups.sparkSession, *tasks), strict=True))


def _learn_iteratively(
    groups: DataFrame, knowledge: LabellingContext
) -> dict[str, LearnedEntries]:
    """Run step 3 for multiple batches. Each iteration finalizes at least one more batch.

    A batch's entries depend only on those of earlier batches. They are therefore final up to the
    first batch that an iteration changed, and the next iteration reads only the groups after it.
    """
    learned: dict[str, LearnedEntries] = {}
    converged_batch = None
    speculated = False
    changes = []
    for iteration, kind in enumerate(cycle((CLUSTER, TEMPLATE)), 1):
        previous = learned.pop(kind, None)
        pending = groups.filter(col("batch") > converged_batch) if previous else groups
        ruled = _apply_memory_and_rules(
            memory.with_entries(pending, _to_lookup_tables(learned)), knowledge
        )
        learned[kind], first_change, num_changed = _relearn_entries(
            kind, ruled, previous, converged_batch
        )
        # Results based on speculated entries are not final until the next iteration verifies them.
        converged_batch = converged_batch if speculated else first_change
        if iteration > 1 and converged_batch is None:
            logger.info("learning settled after %d turns", iteration)
            break
        changes = [*changes, num_changed][-_ITERATIONS_PER_SPECULATION:]
        if speculated := len(changes) == _ITERATIONS_PER_SPECULATION and 2 * sum(
            changes[-2:]
        ) > sum(changes[:2]):
            learned[kind], changes = (
                _speculate_entries(kind, groups, learned, converged_batch, knowledge),
                [],
            )
    ruled = _apply_memory_and_rules(_join_learned_entries(groups, learned), knowledge)
    return learned | {METADATA: _learn_entries(METADATA, ruled, knowledge)}


def _speculate_entries(
    kind: str,
    groups: DataFrame,
    learned: Mapping[str, LearnedEntries],
    converged_batch: int,
    knowledge: LabellingContext,
) -> LearnedEntries:
    """Predict the final entries of one kind. Only a rule on ``auto_label`` can make them wrong."""

    def build_unmatched_key(entry_kind: str) -> Column:
        key, is_unmatched = memory.key_and_unmatched_condition(entry_kind)
        tagged = struct(
            lit(entry_kind).alias("kind"), col(key).cast("string").alias("name")
        )
        return when(is_unmatched, tagged)

    is_final = col("batch") <= converged_batch
    final = {
        entry_kind: df.filter(is_final) for entry_kind, df in _entries(learned).items()
    }
    ruled = _apply_memory_and_rules(
        memory.with_entries(groups.filter(~is_final), final), knowledge
    )
    template = build_unmatched_key(TEMPLATE)
    cluster = build_unmatched_key(CLUSTER)
    edges = stack(lit(2), template, cluster, cluster, template).alias("key", "source")
    candidates = ruled.select(
        edges, *_GROUP_ORDER, memory.effective_label(ruled).alias("label")
    )
    resolved = follow_chains(candidates.filter(isnotnull("key"))).filter(
        col("key.kind") == kind
    )
    key = col("key.name").try_cast(final[kind].schema[0].dataType)
    entries = final[kind].union(resolved.select(key, *_GROUP_ORDER, "label"))
    return LearnedEntries(*materialize_with_count(entries))


def _relearn_entries(
    kind: str,
    ruled: DataFrame,
    previous: LearnedEntries | None,
    converged_batch: int | None,
) -> tuple[LearnedEntries, int | None, int]:
    """Merge the entries up to ``converged_batch`` with those learned from ``ruled``.

    Returns the merged entries, the first batch that changed and the number of changed entries.
    """
    key, labels = memory.get_candidate_labels(ruled, kind)
    entry = struct(*_GROUP_ORDER, "label")
    candidates = labels.select(
        key, when(isnotnull("label"), entry), when(lit(False), entry)
    )
    if previous:
        final_entry = when(col("batch") <= converged_batch, entry)
        candidates = candidates.union(previous.entries.select(key, final_entry, entry))
    earliest_entries = (F.min(name).alias(name) for name in ("new", "old"))
    merged, metrics = materialize_with_metrics(
        candidates.toDF(key, "new", "old").groupBy(key).agg(*earliest_entries),
        {
            "count": F.count("new"),
            "changed": expr("count_if(NOT new <=> old)"),
            "differs": expr("min(if(new <=> old, NULL, least(new.batch, old.batch)))"),
        },
    )
    entries = merged.filter("new IS NOT NULL").select(key, "new.*")
    return (
        LearnedEntries(entries, metrics["count"]),
        metrics["differs"],
        metrics["changed"],
    )


def _learn_entries(
    kind: str, ruled: DataFrame, knowledge: LabellingContext
) -> LearnedEntries:
    if kind == TEMPLATE:
        entries = memory.learn_template_labels(ruled, _GROUP_ORDER)
    elif kind == CLUSTER:
        entries = memory.learn_cluster_labels(ruled, _GROUP_ORDER)
    else:
        entries = memory.learn_label_metadata(
            ruled, knowledge.memory.metadata, _GROUP_ORDER
        )
    return LearnedEntries(*materialize_with_count(entries))


def _entries(learned: Mapping[str, LearnedEntries]) -> dict[str, DataFrame]:
    return {kind: result.entries for kind, result in learned.items()}


def _to_lookup_tables(learned: Mapping[str, LearnedEntries]) -> dict[str, DataFrame]:
    """Prepare entries for a lookup. It runs every iteration, so large tables bypass the driver."""
    return {
        kind: shuffle_if_large(result.entries, result.count)
        for kind, result in learned.items()
    }


def _join_learned_entries(
    groups: DataFrame, learned: Mapping[str, LearnedEntries]
) -> DataFrame:
    """Join groups to the learned entries. Groups with a saved template skip the shuffle."""
    entries = _to_lookup_tables(learned)
    if TEMPLATE in learned and exceeds_broadcast_limit(learned[TEMPLATE].count):
        is_unmatched = isnull("by_template")
        joined = memory.with_entries(
            groups.filter(is_unmatched), {TEMPLATE: entries.pop(TEMPLATE)}
        )
        groups = joined.unionByName(groups.filter(~is_unmatched))
    return memory.with_entries(groups, entries)


def _fill_auto_label(
    df: DataFrame, knowledge: LabellingContext, from_own_batch: bool
) -> DataFrame:
    """Fill ``auto_label`` from a row's entries, ignoring those not yet visible to its batch."""
    cutoff_op = ">" if from_own_batch else ">="
    labels = {
        f"{kind}_label": expr(
            f"if(by_{kind}.batch {cutoff_op} batch, NULL, by_{kind}.label)"
        )
        for kind in (TEMPLATE, CLUSTER)
    }
    if not knowledge.use_cluster_memory:
        labels["cluster_label"] = lit("")
    return df.withColumns(labels).withColumn(
        "auto_label", memory.recall("auto_label", *labels)
    )


def _apply_memory_and_rules(df: DataFrame, knowledge: LabellingContext) -> DataFrame:
    """Run steps 1 and 2: look up labels from earlier batches, then apply rule overrides."""
    rules = knowledge.rules
    df = _fill_auto_label(
        df.withColumn("auto_label", lit(UNKNOWN)), knowledge, from_own_batch=False
    )
    df = rules.match_first(df, Fields.of_columns("auto_label"), into="winner")

    rule_priority = expr(f"if(job_mode = '{ML}', NULL, winner)")
    default_label = expr(f"if(job_mode = '{ML}', '{UNLABELED}', auto_label)")
    with_outcome = rules.with_outcome(df, "outcome", rule_priority)
    return with_outcome.withColumns(rule_columns("outcome", default_label))


def _resolve_final_labels(
    df: DataFrame, learned: Mapping[str, LearnedEntries], knowledge: LabellingContext
) -> DataFrame:
    """Join the ``learned`` entries, run steps 1, 2 and 4, and record each label's source."""
    initial_source = (
        when(is_resolved("outcome.final_label"), "rule")
        .when(is_resolved("template_label"), "saved_template")
        .when(is_resolved("cluster_label"), "saved_cluster")
    )
    fallback_source = (
        when(is_resolved("template_label"), "learned_template")
        .when(is_resolved("cluster_label"), "learned_cluster")
        .otherwise("none")
    )
    ruled = _apply_memory_and_rules(
        _join_learned_entries(df, learned), knowledge
    ).withColumns(
        {"label_source": initial_source, "label_after_rules": col("final_label")}
    )
    backfilled = _fill_auto_label(ruled, knowledge, from_own_batch=True)
    with_source = backfilled.withColumn(
        "label_source", coalesce("label_source", fallback_source)
    )
    return memory.promote_labels(with_source)
