"""Test the speculative BPE encoder against the ``tokenizers`` library."""

import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.bpe.codec import Tokenizer, decode_documents, encode_documents
from logmill.llm.bpe.merges import Merges
from logmill.llm.vocabulary import BPE_FILE, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

PIECES = [
    *" \n\t 　\x1c\x85'!=.0٣½aeéS語\U0001f600\0",
    *"'s 're 'll 'T the ing tion 000 <|endoftext|> <|".split(),
    "  ",
]


@pytest.fixture(scope="module")
def ours():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILE)))


def reference_token_ids(library, texts):
    return [
        encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text()))
def test_encode_matches_library(ours, library, texts):
    assert ours.encode(texts).to_pylist() == reference_token_ids(library, texts)


def test_encode_handles_boundary_cases_long_words_and_rare_characters(ours, library):
    rng = random.Random(0)
    code_points = [
        cp for cp in range(0, sys.maxunicode, 23) if not 0xD800 <= cp < 0xE000
    ]
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 8))) for _ in range(20_000)]
    texts += [f"a{chr(cp)}'s" for cp in code_points]
    texts += [
        unit * count
        for unit in ("a", "=", " ", "ab", "é")
        for count in (*range(70), 5000)
    ]
    texts += [
        random_prose(rng, 5000),
        random_prose(rng, 5000).replace(" ", "").replace(".", ""),
    ]
    assert ours.encode(texts).to_pylist() == reference_token_ids(library, texts)


def test_pair_is_compatible_iff_merging_its_bytes_reproduces_it(ours):
    left, right = np.random.default_rng(0).integers(0, 1500, (2, 30_000))
    right[:1500] = left[:1500] = np.arange(1500)
    pieces = ours.pieces.take(np.column_stack([left, right]).ravel())
    merged = ours.merges.merge_short(
        ours.of_byte[pieces.data], np.diff(pieces.offsets[::2])
    )
    unchanged = (merged[pieces.offsets[:-1:2]] == left) & (
        merged[pieces.offsets[1::2]] == right
    )
    assert (ours.merges.compatible(left, right) == unchanged).all()
    assert 0.5 < unchanged.mean() < 1


def test_merges_only_words_where_greedy_tokenization_fails(ours, library, monkeypatch):
    def tokenize_greedily(word):
        piece = next(
            (word[:n] for n in range(len(word), 0, -1) if word[:n] in vocabulary), ""
        )
        return [piece, *tokenize_greedily(word[len(piece) :])] if piece else []

    vocabulary, words = library.get_vocab(), set(
        random_prose(random.Random(2), 8).split()
    )
    words |= {"plain", "tokenizer", "unhappiness", "preprocessing", "bioluminescence"}
    mismatched = [
        word for word in words if library.encode(word).tokens != tokenize_greedily(word)
    ]
    merged_lengths = []
    original_merge = Merges.merge_short
    monkeypatch.setattr(
        Merges,
        "merge_short",
        lambda *args: merged_lengths.extend(args[2]) or original_merge(*args),
    )
    ours.encode(list(words))
    assert sorted(merged_lengths) == sorted(map(len, mismatched)) and 0 < len(
        mismatched
    ) < len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_library(ours, library, ids):
    decoded = ours.decode(pa.array([None, [None, -1, *ids]], pa.list_(pa.int32())))
    assert decoded == ["", library.decode(ids, skip_special_tokens=False)]


def test_documents_round_trip(spark, ours, library):
    rows = [*EDGE_CASE_ROWS, (1, random_prose(random.Random(1), 200_000))]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    result_df = decode_documents(encode_documents(docs_df, ours), ours)
    texts = [text or "" for _, text in rows]
    expected = list(
        zip(
            [row[0] for row in rows],
            reference_token_ids(library, texts),
            texts,
            strict=True,
        )
    )
    assert result_df.columns == docs_df.columns
    assert to_sorted_tuples(
        result_df.select("doc_id", "token_ids", "decoded")
    ) == to_sorted_tuples(expected)
    assert encode_documents(make_documents_df(spark, []), ours).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(resolve_tokenizer_path(BPE_FILE).read_bytes()) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        Tokenizer.from_file(tmp_path / "other.json")
