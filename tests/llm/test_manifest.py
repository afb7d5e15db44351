"""Test Merkle manifests against a pure-Python reference tree built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from logmill.llm import ranks
from logmill.llm.manifest import (
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    verify_documents,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc):
    return sha256_hex(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc)
    )


def root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256_hex(left_siblings + node + right_siblings)
    return node


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each node's inclusion proof (left and right siblings per level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            group, child_index = groups[position // fan_out], position % fan_out
            proof.append(
                ("".join(group[:child_index]), "".join(group[child_index + 1 :]))
            )
        nodes, positions = [sha256_hex("".join(group)) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(docs, fan_out):
    """Return a (document, leaf, subroot, root, proof) tuple for each document."""
    sources = sorted(
        {doc[1] for doc in docs}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_docs = sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0] or 0, leaf_of(doc))
    )
    docs_by_source = [
        [doc for doc in sorted_docs if doc[1] == source] for source in sources
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, source_docs)), fan_out)
        for source_docs in docs_by_source
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (doc, leaf_of(doc), subroot, root, proof + subroot_proof)
        for source_docs, (subroot, proofs), subroot_proof in zip(
            docs_by_source, subtrees, subroot_proofs, strict=True
        )
        for doc, proof in zip(source_docs, proofs, strict=True)
    ]


def make_corpus(source_sizes):
    """Generate the given number of documents for each source, with unique random IDs."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    doc_ids = random.Random(0).sample(range(-(10**6), 10**6), len(sources))
    return [
        (n, source, "en", 4, f"t {n}")
        for n, source in zip(doc_ids, sources, strict=True)
    ]


def assert_manifest_matches_reference(spark, docs, shape):
    rows = build_manifest(make_documents_df(spark, docs, SCHEMA), shape=shape).collect()
    actual = [(*row[:5], list(map(tuple, row.proof))) for row in rows]
    expected = [
        (*doc[:2], *rest) for doc, *rest in reference_manifest(docs, shape.fan_out)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_source_sizes_around_fan_out_and_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_RANGE", 50)
    source_sizes = {
        None: 17,
        "": 1,
        "Z": 2,
        "a": 16,
        "é": 256,
        "Ａ": 257,
        "\U0001f600": 273,
    }
    assert_manifest_matches_reference(spark, make_corpus(source_sizes), TreeShape())


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 3)], ids=str)
def test_multiple_tiers_below_and_above_subroots(spark, shape):
    assert_manifest_matches_reference(
        spark, make_corpus({f"s{size}": size for size in (*range(1, 11), 28)}), shape
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    docs = [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    docs += [(None,) * 5] * 40 + [
        (9, "-", "", 0, random_prose(random.Random(0), 300_000))
    ]
    assert_manifest_matches_reference(spark, docs, TreeShape())


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (row,) = build_manifest(
        make_documents_df(spark, make_corpus({"a": 1}), SCHEMA)
    ).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert build_manifest(make_documents_df(spark, [], SCHEMA)).collect() == []


def test_verification_rejects_modified_or_added_documents_and_forged_entries(spark):
    docs_df = make_documents_df(
        spark, [(n, f"s{n % 2}", "en", 1, "A") for n in range(40)], SCHEMA
    )
    manifest_df = build_manifest(docs_df)
    root = manifest_df.first().root
    assert to_sorted_tuples(
        manifest_df.select(compute_root_from_proof("leaf")).distinct()
    ) == [(root,)]
    updated_rows = [
        (0, "s0", "en", 1, "A"),
        (1, "s1", "en", 1, "a"),
        (40, "s0", "en", 1, "A"),
    ]
    forged_df = manifest_df.union(
        manifest_df.withColumn("leaf", lit(leaf_of(updated_rows[1])))
    )
    result_df = verify_documents(
        make_documents_df(spark, updated_rows, SCHEMA), forged_df, root
    )
    assert to_sorted_tuples(result_df) == [(0, True), (1, False), (40, False)]


def test_block_is_aggregated_and_exploded_natively_after_one_shuffle(spark, capsys):
    build_manifest(make_documents_df(spark, make_corpus({"a": 20}), SCHEMA)).explain()
    plan = capsys.readouterr().out
    last_stage = plan.partition("Exchange")[0]
    assert (
        last_stage.count("Generate") == 2
        and last_stage.count("partial_collect_list") == 2
    )
    assert "Join" not in last_stage and "Python" not in plan and "Arrow" not in plan


def test_skewed_group_of_identical_rows_is_ranked_across_partitions(spark):
    df = spark.range(40_000).selectExpr("if(id < 100, id, NULL) AS source", "0 AS turn")
    ranked_df, sizes_df = ranks.compute_ranks_and_sizes(df, "source", ["turn"])
    skewed_df = ranked_df.filter("source IS NULL")
    assert sorted(skewed_df.toArrow()["rank"].to_pylist()) == list(range(39_900))
    assert (
        skewed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 15_000
    )
    assert to_sorted_tuples(sizes_df.filter("size > 1")) == [(None, 39_900)]
