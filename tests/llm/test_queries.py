"""Test the corpus queries on sample tables and empty tables."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from logmill.llm import queries, queries_sql, tables
from logmill.llm.vocabulary import BPE_FILE, resolve_tokenizer_path
from tests.llm.test_manifest import root_from_proof, leaf_of, reference_manifest
from tests.llm.test_packing import (
    assert_valid_packing,
    reference_bin_sizes,
    reference_pieces,
)
from tests.llm.test_repeats import (
    reference_repeated_byte_spans,
    reference_shared_word_spans,
)
from tests.llm.texts import to_sorted_tuples
from tests.odd_tables import write_tables

TABLES = (
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.EMBEDDINGS,
    tables.PAGES,
)
EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint n_shingles:bigint component_id:bigint",
    queries.quality_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    queries.benchmark_leaks: "doc_id:bigint item_id:bigint",
    queries.nearest_vectors: "query_id:bigint rank:int vec_id:bigint score:bigint",
    queries.repeats_removed: "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint "
    "kept_sha256:string",
    queries.secrets_found: "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint "
    "base_sha256:string spans:string",
    queries.languages: "doc_id:bigint held_out:boolean lang_pred:string score:double",
    queries.text_probabilities: "doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint "
    "train_tokens:bigint base_score:double score:double",
    queries.token_round_trip: "doc_id:bigint n_tokens:bigint ids_sha256:string "
    "decoded_sha256:string",
    queries.page_texts: "page_id:bigint url:string text:string n_chars:bigint",
    queries.whitened_embeddings: "vec_id:bigint component:int n:bigint deviation:bigint "
    "whitened:double explained:double identity_error:double",
    queries.manifest_audit: "doc_id:bigint leaf:string subroot:string root:string "
    "proof_sha256:string folded_root:string verified:boolean",
    queries.packed_sequences: "doc_id:bigint piece:int start:bigint length:bigint "
    "ids_crc32:bigint sequence_id:bigint offset:bigint",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read(table, folder):
    return {
        row[table.key[0]]: row for row in pq.read_table(table.path(folder)).to_pylist()
    }


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc_id: row["text"] for doc_id, row in read(tables.DOCUMENTS, folder).items()
    }


def digest(content):
    return hashlib.sha256(content).hexdigest()


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_tables_return_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path, dict.fromkeys(TABLES, ())))
    assert " ".join(map(":".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["near duplicates", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(folder)}'")
    assert to_sorted_tuples(query(spark, folder)) == to_sorted_tuples(
        connection.sql(statement).fetchall()
    )


def test_quality_accuracy_on_held_out_documents(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    labels = read(tables.LABELS, folder)
    assert all(row.held_out == in_fold(row.doc_id, 4, 2) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id]["quality"] for row in eval_rows])
        > 0.95
    )


def test_language_accuracy_on_held_out_documents(spark, folder):
    rows = queries.languages(spark, folder).collect()
    docs = read(tables.DOCUMENTS, folder)
    assert all(row.held_out == in_fold(row.doc_id, 3, 1) for row in rows)
    assert (
        np.mean([r.lang_pred == docs[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.98
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "fold", "wrong"),
    [
        (queries.quality_scores, tables.LABELS, "quality", (4, 2), 0),
        (queries.languages, tables.DOCUMENTS, "lang", (3, 1), "xx"),
    ],
    ids=["quality", "language"],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_dir, tmp_path, query, table, column, fold, wrong
):
    folder = str(data_dir / "sf0.001")
    rows_by_table = {
        t: read(t, folder).values() for t in (tables.DOCUMENTS, tables.LABELS)
    }
    for row in rows_by_table[table]:
        row[column] = wrong if in_fold(row["doc_id"], *fold) else row[column]
    relabelled = {
        t: [tuple(row.values()) for row in rows] for t, rows in rows_by_table.items()
    }
    before, after = (
        to_sorted_tuples(query(spark, f))
        for f in (folder, write_tables(tmp_path, relabelled))
    )
    assert after == [pytest.approx(row) for row in before]


def test_benchmark_leaks_finds_documents_containing_benchmark_items(
    spark, folder, texts
):
    def normalize(text):
        return re.sub(r"\W", "", text.upper())

    items = {
        item_id: normalize(row["text"])
        for item_id, row in read(tables.BENCHMARK, folder).items()
    }
    docs = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks_df = queries.benchmark_leaks(spark, folder).select("doc_id", "item_id")
    assert expected and to_sorted_tuples(leaks_df) == to_sorted_tuples(expected)


def test_repeat_removal_matches_reference(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = {
        doc_id: row["text"].encode()
        for doc_id, row in read(tables.DOCUMENTS, folder).items()
    }
    expected = [
        (
            doc_id,
            len(docs[doc_id]),
            len(docs[doc_id]) - len(deduped),
            len(spans),
            digest(deduped),
        )
        for doc_id, (spans, deduped) in zip(
            docs, reference_repeated_byte_spans(list(docs.values()), 400), strict=True
        )
    ]
    passages = reference_shared_word_spans(
        [(doc_id, text.decode()) for doc_id, text in docs.items()], 51
    )
    passage_stats = [
        (len(spans), sum(end - start for start, end in spans))
        for spans in passages.values()
    ]
    expected = list(map(tuple.__add__, expected, passage_stats))
    assert to_sorted_tuples(queries.repeats_removed(spark, folder)) == to_sorted_tuples(
        expected
    )


def reference_secret_spans(text):
    """Return (kind, start, end) for each match whose value meets the minimum length."""
    keyword_pattern = r"(?ai:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_digests(spark, folder, texts):
    rows = queries.secrets_found(spark, folder).collect()
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            *map(kind_counts.__getitem__, ("assign", "access", "hex")),
            row.base_sha256,
        )
        assert row.base_sha256 == digest(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum("tagged" in row.spans for row in rows) < 0.01 * len(rows)


def test_base_scores_match_add_one_unigrams_and_suffix_tree_scores_higher(
    spark, folder, texts
):
    tokens = {
        doc_id: [*text.encode().lower().split(), b""] for doc_id, text in texts.items()
    }
    counts = Counter(
        t for doc_id in tokens if not in_fold(doc_id, 7, 2) for t in tokens[doc_id]
    )
    rows = queries.text_probabilities(spark, folder).collect()
    denominator = counts.total() + len(counts) + 1
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:4] == (
            in_fold(row.doc_id, 7, 2),
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_digests(spark, folder, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(BPE_FILE))
    )
    encodings = reference_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding.ids),
            digest(np.array(encoding.ids, "<u4")),
            digest(text.encode()),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings, strict=True)
    ]
    assert to_sorted_tuples(
        queries.token_round_trip(spark, folder)
    ) == to_sorted_tuples(expected)


def test_page_texts_extracts_article_content(spark, folder):
    expected = []
    for page in read(tables.PAGES, folder).values():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_whitened_embeddings_match_floating_point_solver(spark, folder):
    rows = read(tables.EMBEDDINGS, folder)
    x = (
        np.floor(64 * np.array([rows[n]["embedding"] for n in sorted(rows)])).astype(
            int
        )
        + 10**6
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    top_indices = eigenvalues.argsort()[::-1][:32]
    expected = (
        (x - x.mean(axis=0))
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )

    result_pdf = (
        queries.whitened_embeddings(spark, folder)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    actual = {
        name: column.to_numpy().reshape(len(x), 32)
        for name, column in result_pdf.items()
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert np.allclose(actual["whitened"], signs * expected, rtol=0, atol=1e-8)
    assert np.allclose(
        actual["explained"], eigenvalues[top_indices] / eigenvalues.sum(), rtol=1e-10
    )
    assert (
        result_pdf["identity_error"].nunique() == 1
        and result_pdf["identity_error"][0] < 1e-12
    )


def test_manifest_audit_fails_only_for_modified_documents(spark, folder):
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = [
        tuple(map(row.get, columns)) for row in read(tables.DOCUMENTS, folder).values()
    ]
    expected = []
    for doc, leaf, subroot, root, proof in reference_manifest(docs, 16):
        text = doc[-1].encode().lower().decode() if in_fold(doc[0], 5, 0) else doc[-1]
        computed_root = root_from_proof(leaf_of((*doc[:-1], text)), proof)
        proof_digest = digest("".join(map("".join, proof)).encode())
        expected.append(
            (doc[0], leaf, subroot, root, proof_digest, computed_root, text == doc[-1])
        )
    assert to_sorted_tuples(queries.manifest_audit(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_packing_preserves_tokens_and_matches_sequential_bin_sizes(
    spark, folder, texts
):
    rows = queries.packed_sequences(spark, folder).collect()
    pieces = reference_pieces(texts.items(), 2048)
    assert to_sorted_tuples([row[:5] for row in rows]) == to_sorted_tuples(
        [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    lengths = [row.length for row in rows]
    assert assert_valid_packing(rows, 2048) == reference_bin_sizes(lengths, 2048)
    assert len({row.sequence_id for row in rows}) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
