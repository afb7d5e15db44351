"""Test the flat-array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from logmill.llm.batches import with_computed_columns
from logmill.llm.bloom import BloomFilter, apply_bloom_filter
from logmill.llm.hashing import hash_words
from logmill.llm.strings import ASCII_SPACE, Strings, chunk_by_size
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
)

TEXTS = st.lists(st.none() | st.text("aAbé \t\n\0", max_size=30))


@given(TEXTS)
def test_non_whitespace_runs_match_split_words(texts):
    strings = Strings.of(pa.array(["sliced off", *texts], pa.string())[1:])
    starts, ends = strings.runs(~ASCII_SPACE)
    expected = [(text or "").encode().split() for text in texts]
    assert list(strings.cut(starts, ends)) == [
        word for words in expected for word in words
    ]
    assert np.diff(strings.group(starts)).tolist() == list(map(len, expected))


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = [word for text in texts for word in (text or "").encode().lower().split()]
    hashes, _ = hash_words(Strings.of(pa.array(texts, pa.string())))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_and_split_at_target_size(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), 20)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk[:-1]) < 20 for chunk in chunks)


def test_computed_columns_overwrite_same_name_columns_and_preserve_others(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = with_computed_columns(
        docs_df, "text", "score long", lambda texts: [Strings.of(texts).lengths], 9
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *(n for n in CONFLICTING_COLUMNS if n != "Score"),
        "score",
    ]
    expected = [(doc_id, len((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(result_df.select("doc_id", "score")) == to_sorted_tuples(
        expected
    )


def test_bloom_filter_matches_all_keys_with_few_false_positives_in_spark_and_numpy(
    spark,
):
    probe_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    keys_df = probe_df.filter("id < 1000")
    matched_ids = sorted(
        row.id for row in apply_bloom_filter(probe_df, keys_df, "hash", 1000).collect()
    )
    assert matched_ids[:1000] == list(range(1000)) and len(matched_ids) < 1100
    hashes = probe_df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        np.flatnonzero(BloomFilter.of(keys_df, "hash", 1000).may_hold(hashes)).tolist()
        == matched_ids
    )
