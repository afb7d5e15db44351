"""Tests that distributed template mining exactly matches a sequential Drain run."""

import logging
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logmill.operators.mining import catalog, clusters
from logmill.operators.mining.clusters import MiningSettings, mine_clusters
from logmill.operators.mining.leaf import Leaf
from logmill.operators.mining.matching import match_clusters
from logmill.operators.mining.placing import place_texts
from logmill.operators.mining.slicing import split_skewed_leaves
from logmill.sources.tables import SAVED_CLUSTERS
from tests.brute_force import drain
from tests.support import assert_same_rows, make_df, settings, values

SAVED_TEMPLATES = [
    (9, "<*> a b c d"),
    (4, "<*> a b c d"),
    (5, None),
    (6, " "),
    (7, "go\ta  b"),
    (-3, "<*> <*>"),
]


def random_texts(count, seed, lengths=(1, 2, 3, 5, 5, 5, 5), letters="abcdefg"):
    """Generate messages from a small vocabulary so that clustering is highly order-dependent."""
    rng = random.Random(seed)
    prefixes = [
        "t1",
        "t2",
        "٣",
        "<*>",
        "t3",
        "t4",
        "t5",
        "go",
        "stop",
        "wait",
        "Go",
        "a<*>",
    ]
    return [
        rng.choice([" ", " ", "\t", "　 "]).join(
            [
                rng.choice(prefixes),
                *rng.choices([*letters, "<*>"], k=rng.choice(lengths) - 1),
            ]
        )
        for _ in range(count)
    ]


def make_rows(texts):
    return [
        {"file": f"f{n // 97:03d}", "n": n % 97, "raw": text}
        for n, text in enumerate(texts)
    ]


def make_shuffled_df(spark, rows):
    shuffled_rows = random.Random(0).sample(
        [tuple(row.values()) for row in rows], len(rows)
    )
    return make_df(spark, shuffled_rows, "file string, n long, raw string")


def run_mining(spark, rows, saved_templates=None, **options):
    catalog_df = saved_templates and make_df(
        spark, saved_templates, SAVED_CLUSTERS.schema
    )
    lines_df = make_shuffled_df(spark, rows)
    return mine_clusters(
        lines_df, "raw", ["file", "n"], catalog_df, settings=MiningSettings(**options)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["1", "2", "3", "4", "<*>"]), min_size=5, max_size=5)
    ),
    st.sampled_from([0.2, 0.4, 0.5, 0.6, 1.0]),
)
def test_leaf_index_and_cache_preserve_results(token_lists, threshold):
    leaf = Leaf(5, threshold)
    reference = drain.Drain(threshold=threshold)
    id_map = {}
    for text in map(" ".join, token_lists):
        actual = leaf.place(text)
        expected = reference.add(text)
        assert (
            id_map.setdefault(actual.cluster, len(id_map) + 1) == expected["cluster_id"]
        )
        assert actual.template == expected["cluster_template"]
        assert actual.similarity == expected["similarity"]


@pytest.mark.parametrize(("threshold", "common"), [(0.4, 0), (0.6, 1), (0.75, 3)])
def test_leaf_similarity_is_exact_with_many_clusters(threshold, common):
    rng = random.Random(common)
    leaf = Leaf(8, threshold)
    reference = drain.Drain(threshold=threshold)
    for _ in range(900):
        tokens = [0] * common + [rng.randrange(2 + 3 * n) for n in range(8 - common)]
        text = " ".join(map(str, tokens))
        actual = leaf.place(text)
        expected = reference.add(text)
        assert (actual.cluster.age + 1, actual.similarity) == (
            expected["cluster_id"],
            expected["similarity"],
        )


def test_each_line_gets_point_in_time_template(spark):
    expected = [
        ("t1 link up on a1", 1, "t1 link up on a1", 1.0, "founded"),
        ("t2 link up on a2", 1, "<*> link up on <*>", 0.6, "widened"),
        ("t3 job x1 y1 z1", 2, "t3 job x1 y1 z1", 1.0, "founded"),
        ("t4 job x2 y2 z2", 3, "t4 job x2 y2 z2", 1.0, "founded"),
        ("t5 link up", 4, "t5 link up", 1.0, "founded"),
        ("t6 link down on a3", 1, "<*> link <*> on <*>", 0.4, "widened"),
        ("t7 link up on a1", 1, "<*> link <*> on <*>", 0.4, None),
    ]
    mined_df = run_mining(spark, make_rows(row[0] for row in expected))
    assert (
        values(
            mined_df, "raw", "cluster_id", "cluster_template", "similarity", "change"
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.4, 0.6])
def test_mining_matches_sequential_drain(spark, threshold):
    rows = make_rows([*random_texts(1500, seed=1), "", " ", "go a b"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        mined_df = run_mining(
            spark, rows, SAVED_TEMPLATES, threshold=threshold, max_children=3
        )
    assert_same_rows(
        mined_df,
        drain.Drain(SAVED_TEMPLATES, threshold, max_children=3).run(rows, "raw"),
    )


@pytest.mark.parametrize(
    ("letters", "slice_rows"),
    [
        ("abc", 60),
        ("abcdefg", 200),
        ("abcdefghijklmnopqrstuvwxyz", 150),
        ([f"w{n}" for n in range(900)], 100),
    ],
    ids=["settling", "short history", "ever changing", "nearly all founders"],
)
def test_splitting_skewed_leaves_preserves_results(spark, caplog, letters, slice_rows):
    rows = make_rows(random_texts(1500, seed=2, letters=letters))
    with caplog.at_level(logging.INFO, "logmill"):
        mined_df = run_mining(
            spark, rows, SAVED_TEMPLATES, max_children=3, slice_rows=slice_rows
        )
    assert "open slices" in caplog.text
    assert_same_rows(
        mined_df, drain.Drain(SAVED_TEMPLATES, max_children=3).run(rows, "raw")
    )


def test_collected_rows_and_plan_size_do_not_grow_with_slice_count(spark, monkeypatch):
    collect_sizes = []
    original_collect = type(spark.range(0)).collect

    def spy_collect(df):
        collect_sizes.append(len(rows := original_collect(df)))
        return rows

    def measure_plan_size(count):
        texts_df = spark.range(count).selectExpr(
            "'leaf' _leaf", "struct(id) _position", "true _own"
        )
        sliced_df = split_skewed_leaves(texts_df, slice_rows=2).assign(texts_df)
        assert sliced_df.filter("NOT _slice <=> _position.id div 2").isEmpty()
        return len(sliced_df._jdf.queryExecution().optimizedPlan().toJSON())

    monkeypatch.setattr(type(spark.range(0)), "collect", spy_collect)
    assert measure_plan_size(30_000) < 1.05 * measure_plan_size(300)
    assert max(collect_sizes) == 1


def test_small_batch_processes_only_affected_leaves(spark, monkeypatch):
    templates = [(n, " ".join([f"t{n}"] * (n % 20 + 1))) for n in range(200)]
    rows, input_counts = make_rows(["t22 t22 x"]), []

    def spy_place_texts(texts, kept, partitions):
        input_counts.append(texts.count())
        return place_texts(texts, kept, partitions)

    monkeypatch.setattr(clusters, "place_texts", spy_place_texts)
    assert_same_rows(
        run_mining(spark, rows, templates, slice_rows=1000),
        drain.Drain(templates).run(rows, "raw"),
    )
    assert input_counts == [11]


def test_single_high_volume_template_converges_within_two_passes(spark, caplog):
    rows = make_rows(f"t{n} pulse ok from node{n % 7}" for n in range(20_000))
    num_slices = spark.sparkContext.defaultParallelism
    with caplog.at_level(logging.INFO, "logmill"):
        mined_df = run_mining(spark, rows, slice_rows=len(rows) // num_slices)
    assert caplog.text.count("open slices") <= 2
    assert_same_rows(mined_df, drain.Drain().run(rows, "raw"))


def test_slice_size_stays_bounded_with_large_catalog(spark, monkeypatch):
    templates = [(n, f"t{n} intake: ticket={n} rank={n} wait={n}") for n in range(3000)]
    rows = make_rows(
        f"u{n} intake: ticket=-{n} rank={n * 50} wait=-{n % 350}" for n in range(400)
    )
    task_sizes = []

    def spy_place_texts(texts, kept, partitions):
        task_sizes.extend(values(texts.groupBy("_leaf", "_slice").count(), "count"))
        return place_texts(texts, kept, partitions)

    monkeypatch.setattr(clusters, "place_texts", spy_place_texts)
    mined_df = run_mining(spark, rows, templates, slice_rows=100)
    assert max(task_sizes) <= 200
    assert_same_rows(mined_df, drain.Drain(templates).run(rows, "raw"))


def test_incremental_mining_matches_full_run(spark):
    rows = make_rows([" ", *random_texts(600, seed=3), ""])
    empty_df = make_df(spark, [], SAVED_CLUSTERS.schema)
    catalog_df = catalog.compute_catalog_changes(
        run_mining(spark, rows[:250], max_children=3), ["file", "n"], empty_df
    )
    next_batch_df = make_shuffled_df(spark, rows[250:])
    config = MiningSettings(max_children=3)
    resumed_df = mine_clusters(
        next_batch_df, "raw", ["file", "n"], catalog_df, settings=config
    )
    assert_same_rows(resumed_df, drain.Drain(max_children=3).run(rows, "raw")[250:])


def test_per_file_runs_assign_cluster_ids_independently(spark):
    rows = make_rows(random_texts(290, seed=4))
    config = MiningSettings(slice_rows=20)
    mined_df = mine_clusters(
        make_shuffled_df(spark, rows), "raw", ["n"], per="file", settings=config
    )
    runs = (
        drain.Drain().run(rows[start : start + 97], "raw")
        for start in range(0, 290, 97)
    )
    assert_same_rows(mined_df, [row for run in runs for row in run])


@pytest.mark.parametrize("characters", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_matching_finds_best_cluster(spark, characters):
    templates = [
        *SAVED_TEMPLATES,
        *enumerate(random_texts(30, seed=6, lengths=(3, 5)), 10),
    ]
    rows = make_rows([*random_texts(500, seed=7), "v w x y z"])
    catalog_df = make_df(spark, templates, SAVED_CLUSTERS.schema)
    config = MiningSettings(slice_rows=40)
    matched_df = match_clusters(
        make_shuffled_df(spark, rows), "raw", catalog_df, config, characters
    )
    assert_same_rows(
        matched_df, [row | drain.match(row["raw"], templates) for row in rows]
    )


def test_template_lookup_handles_long_ids_and_missing_clusters(spark):
    ids_df = make_df(spark, [(42,), (1234567890,), (7,)], "id long")
    template_ids_df = ids_df.select(catalog.template_id("id").alias("template_id"))
    catalog_df = make_df(
        spark, [(42, "a <*>"), (1234567890, "b")], SAVED_CLUSTERS.schema
    )
    joined_df = catalog.attach_cluster_templates(template_ids_df, catalog_df)
    assert values(joined_df, "template_id", "cluster_id", "cluster_template") == [
        ("T00000007", 7, ""),
        ("T00000042", 42, "a <*>"),
        ("T1234567890", 1234567890, "b"),
    ]


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        MiningSettings(threshold)
