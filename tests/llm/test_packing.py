"""Test sequence packing against a reference bin packer that places one item at a time."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from logmill.llm.bpe.codec import Tokenizer
from logmill.llm.packing.layout import plan_best_fit_layout
from logmill.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from logmill.llm.vocabulary import BPE_FILE, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

PIECES_SCHEMA = "doc_id long, piece int, length long, offset string, rank string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


def reference_bin_sizes(lengths, capacity):
    """Return sorted bin loads after pairing large items and placing the rest by best fit."""
    descending = sorted(lengths, reverse=True)
    large = [length for length in descending if 3 * length > capacity]
    bins = []
    small = descending[len(large) :]
    while large:
        bins.append(large.pop(0))
        if paired_length := next(
            (length for length in large if bins[-1] + length <= capacity), 0
        ):
            large.remove(paired_length)
            bins[-1] += paired_length
    for length in small:
        if best_fit_load := max(
            (load for load in bins if load + length <= capacity), default=0
        ):
            bins.remove(best_fit_load)
        bins.append(best_fit_load + length)
    return sorted(bins)


def reference_pieces(rows, capacity):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(BPE_FILE))
    )
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def assert_valid_packing(packed_rows, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return their sorted lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    loads = []
    for sequence_rows in sequences.values():
        *offsets, load = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and load <= capacity
        loads.append(load)
    assert sorted(sequences) == list(range(len(sequences)))
    return sorted(loads)


@settings(max_examples=1000, deadline=None)
@given(st.integers(1, 40), st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_layout_matches_sequential_packing(capacity, counts):
    counts = Counter(
        {length: count for length, count in counts.items() if length <= capacity}
    )
    packed_rows = [
        Row(
            length=run.length,
            rank=run.first_rank + position,
            sequence_id=run.first_bin + position // run.per_bin,
            offset=run.first_offset + position % run.per_bin * run.length,
        )
        for run in plan_best_fit_layout(counts, capacity)
        for position in range(run.items)
    ]
    items = [
        (length, rank) for length, count in counts.items() for rank in range(count)
    ]
    assert sorted(row[:2] for row in packed_rows) == sorted(items)
    assert assert_valid_packing(packed_rows, capacity) == reference_bin_sizes(
        counts.elements(), capacity
    )


def test_layout_is_compact_and_near_optimal_for_trillions_of_items():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**13) // (length + 50) for length in range(1, 2049)
    }
    runs = plan_best_fit_layout(counts, 2048)
    assert len(runs) < 10 * 2048
    bin_count = max(run.first_bin + run.items // run.per_bin for run in runs)
    assert (
        bin_count
        < 1.001 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_edge_case_and_long_documents_round_trip_through_sequences(spark, tokenizer):
    boundary_rows = [
        (word_count, " a" * word_count) for word_count in (14, 15, 16, 31, 32)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (50, "a<|endoftext|>b"),
        (51, random_prose(random.Random(0), 20_000)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), tokenizer, 16), 16
    )
    packed_rows = packed_df.collect()
    assert to_sorted_tuples([row[:5] for row in packed_rows]) == to_sorted_tuples(
        reference_pieces(rows, 16)
    )
    assert assert_valid_packing(packed_rows, 16) == reference_bin_sizes(
        [row.length for row in packed_rows], 16
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        _, tokens, offsets = sequences[row.sequence_id]
        assert row.offset in offsets and tokens[4 * row.offset :].startswith(row.tokens)
    assert sum(len(row.tokens) for row in sequences.values()) == sum(
        4 * r.length for r in packed_rows
    )


def test_packing_is_independent_of_partitioning_and_preserves_columns(spark):
    rng = random.Random(1)
    rows = [
        (n, 0, rng.choice([7, rng.randint(1, 30)]), "old", "kept") for n in range(3000)
    ]
    pieces_df = make_documents_df(spark, rows, PIECES_SCHEMA)
    packed_df = pack_pieces(pieces_df, 30)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        pack_pieces(pieces_df.repartition(5, "length"), 30)
    )
    assert assert_valid_packing(packed_df.collect(), 30) == reference_bin_sizes(
        [row[2] for row in rows], 30
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), tokenizer)
        ).collect()
        == []
    )
    for length in (0, 31, None):
        with pytest.raises(ValueError, match="between 1 and the capacity"):
            plan_best_fit_layout({length: 1}, 30)
