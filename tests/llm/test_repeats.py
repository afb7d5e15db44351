"""Test repeat removal and detection against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.repeats import places as segment_places
from logmill.llm.repeats import search
from logmill.llm.repeats.groups import find_repeat_groups
from logmill.llm.repeats.intervals import (
    Segment,
    find_bucket_repeats,
    common_prefix,
    iter_maximal_intervals,
    scan_runs,
    scan_slice,
)
from logmill.llm.repeats.passages import find_shared_passages
from logmill.llm.repeats.removal import (
    covered_spans,
    decode_kept_bytes,
    merged,
    remove_repeats,
)
from logmill.llm.repeats.segments import split_into_segments
from logmill.llm.strings import Strings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    random_prose,
    to_sorted_tuples,
)


def reference_repeated_byte_spans(texts, length):
    """Yield each text's maximal byte spans covered by repeated windows, and its remaining bytes."""
    window_starts = [range(len(text) - length + 1) for text in texts]
    counts = Counter(
        text[pos : pos + length]
        for text, starts in zip(texts, window_starts)
        for pos in starts
    )
    for text, starts in zip(texts, window_starts, strict=True):
        mask = bytearray(len(text))
        for pos in starts:
            if counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"\1" * length
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), mask.__getitem__)
            if is_repeated
        ]
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def reference_shared_word_spans(rows, length):
    """Map each distinct row to its maximal word spans covered by n-grams shared with other rows."""
    words_by_row = {row: tuple((row[1] or "").encode().lower().split()) for row in rows}
    ngram_index = defaultdict(list)
    masks = {row: bytearray(len(words)) for row, words in words_by_row.items()}
    for row, words in words_by_row.items():
        for pos in range(len(words) - length + 1):
            ngram_index[words[pos : pos + length]].append((row, pos))
    for occurrences in (
        occurrences
        for occurrences in ngram_index.values()
        if occurrences[0][0] != occurrences[-1][0]
    ):
        for row, pos in occurrences:
            masks[row][pos : pos + length] = b"\1" * length
    return {
        row: [run.span() for run in re.finditer(b"\1+", masks[row])]
        for row in words_by_row
    }


def assert_repeats_removed(result, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    references = zip(
        rows, texts, reference_repeated_byte_spans(texts, length), strict=True
    )
    expected = [(row[0], len(text), *reference) for row, text, reference in references]
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def reference_maximal_repeats(rows, length):
    substring_index = defaultdict(list)
    for doc_id, text in ((doc_id, (text or "").encode()) for doc_id, text in rows):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                context = (
                    text[start - 1 : start] or object(),
                    text[end : end + 1] or object(),
                )
                substring_index[text[start:end]].append((doc_id, start, *context))
    return [
        (
            len(substring),
            to_sorted_tuples([occurrence[:2] for occurrence in occurrences]),
        )
        for substring, occurrences in substring_index.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    ]


def assert_repeat_groups(result, rows, length):
    groups = defaultdict(list)
    for row in result.collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    actual = [
        (size, to_sorted_tuples(occurrences))
        for (_, size), occurrences in groups.items()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_maximal_repeats(rows, length)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40), max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_segment_bucketing_finds_all_repeated_windows(texts, window, gram):
    texts, gram = [text.encode() for text in texts], min(gram, window)
    strings = Strings.of(texts)
    data = strings.data.tobytes()
    buckets = defaultdict(lambda: defaultdict(list))
    for text_index, start, anchor, end in zip(
        *split_into_segments(strings, window, gram), strict=True
    ):
        occurrences = buckets[data[anchor : anchor + gram]][
            data[start:end], anchor - start
        ]
        occurrences.append((text_index, start - strings.offsets[text_index]))
    spans = [[] for _ in texts]
    for bucket in buckets.values():
        segments = [
            Segment(*segment, len(occurrences))
            for segment, occurrences in bucket.items()
        ]
        for segment_index, span_start, span_end in covered_spans(
            segments, find_bucket_repeats(segments, window)
        ):
            for text_index, start in bucket[segments[segment_index][:2]]:
                spans[text_index].append((start + span_start, start + span_end))
    assert list(map(merged, spans)) == [
        runs for runs, _ in reference_repeated_byte_spans(texts, window)
    ]


def test_removes_repeats_at_default_length(spark):
    rng = random.Random(1)
    passage = random_prose(rng, 300, "etaoé")
    other = random_prose(rng, 200)
    texts = [replace_random_words(rng, passage, edits) for edits in (0, 1, 2, 5, 40)]
    texts += [
        f"<{other[:399]}>",
        f"[{other[:399]}]",
        f"<{other[-400:]}>",
        f"[{other[-400:]}]",
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "abc" * 3000,
        f"{random_prose(rng, 30_000)} {passage[100:900]}!",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *[(50, random_prose(rng, 100))] * 2]
    assert_repeats_removed(remove_repeats(make_documents_df(spark, rows)), rows, 400)


def test_skewed_bucket_is_split_to_fit_size_limit(spark, monkeypatch):
    rng = random.Random(2)
    bucket_sizes = []
    original_scan = search._scan

    def scan_spy(segments, *args):
        bucket_sizes.extend(
            row["count"] for row in segments.groupBy("bucket").count().collect()
        )
        return original_scan(segments, *args)

    monkeypatch.setattr(search, "_scan", scan_spy)
    rows = [
        (n, f"{random_prose(rng, 3)} all say this{random_prose(rng, 3)}")
        for n in range(150)
    ]
    assert_repeats_removed(
        remove_repeats(make_documents_df(spark, rows), 12, per_bucket=20), rows, 12
    )
    assert max(bucket_sizes) <= 20


def test_frequent_short_line_produces_no_candidate_segments(spark, monkeypatch):
    rng = random.Random(4)
    segment_counts = []
    original_scan = search._scan

    def scan_spy(segments, *args):
        segment_counts.append(segments.count())
        return original_scan(segments, *args)

    monkeypatch.setattr(search, "_scan", scan_spy)
    line = random_prose(rng, 100)[:250]
    rows = [
        (n, f"{random_prose(rng, 100)} {line} {random_prose(rng, 100)}")
        for n in range(200)
    ]
    assert_repeats_removed(
        remove_repeats(make_documents_df(spark, rows), per_bucket=20), rows, 400
    )
    assert segment_counts == [0]


def test_detects_repeats_across_batches_within_a_task(spark, monkeypatch):
    rng = random.Random(5)
    passage = random_prose(rng, 30, "abc")
    rows = [
        *((n, replace_random_words(rng, passage, n % 9)) for n in range(60)),
        (60, "z" * 300),
    ]
    monkeypatch.setattr(segment_places, "PLACES_PER_TASK", 5)
    monkeypatch.setattr(segment_places, "part_count", lambda *_: 2)
    assert_repeats_removed(
        remove_repeats(make_documents_df(spark, rows).repartition(7), 24), rows, 24
    )


@pytest.mark.parametrize("length", [5, 16])
def test_groups_are_the_maximal_repeats_with_all_occurrences(spark, length):
    rng = random.Random(length)
    passage = random_prose(rng, 16, "ab")
    texts = [
        *(replace_random_words(rng, passage, edits) for edits in (0, 0, 1, 1, 2, 3)),
        "xy" * 20,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    assert_repeat_groups(
        find_repeat_groups(make_documents_df(spark, rows), length), rows, length
    )


def test_shared_prefix_with_many_suffixes_is_scanned_in_slices(spark):
    rows = [(doc_id, f"a notice{doc_id % 45:06b}") for doc_id in range(50)]
    assert_repeat_groups(
        find_repeat_groups(make_documents_df(spark, rows), 6, per_bucket=16), rows, 6
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=6), st.tuples(st.integers(-1, 1), st.booleans())
    ),
    st.integers(1, 7),
    st.integers(0, 3),
)
def test_sliced_scan_matches_full_scan(suffix_metadata, per_slice, length):
    texts = sorted(text.encode() for text in suffix_metadata)
    lcp_array = [-1, *map(common_prefix, texts, texts[1:]), -1]
    suffixes = [
        (left_context, lcp_array[index + 1], len(text) if is_repeated else -1)
        for index, (text, (left_context, is_repeated)) in enumerate(
            sorted(suffix_metadata.items())
        )
    ]
    intervals, runs = [], []
    for offset in range(0, len(suffixes), per_slice):
        slice_result = scan_slice(
            suffixes[offset : offset + per_slice], offset, lcp_array[offset], length
        )
        intervals += slice_result[0]
        runs += slice_result[1]
    assert sorted([*intervals, *scan_runs(runs, length)]) == sorted(
        iter_maximal_intervals(suffixes, length)
    )


@pytest.mark.parametrize("per_bucket", [10, 1000])
def test_passages_are_shared_only_across_documents(spark, per_bucket):
    rng = random.Random(3)
    passage = random_prose(rng, 60)
    unshared_passage = random_prose(rng, 9)
    texts = [replace_random_words(rng, passage, edits) for edits in (0, 1, 3, 8, 30)]
    texts += [
        f"{unshared_passage} {unshared_passage} {unshared_passage}",
        "a b c d e f x",
        "y A\nb  c d e f",
        "b c d e f",
        "q " * 900,
    ]
    texts += [
        f"{random_prose(rng, 2)} we all say this thing {rng.choice('ab')}"
        for _ in range(30)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result = find_shared_passages(
        make_documents_df(spark, rows), 6, per_bucket=per_bucket
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.passages))) for row in result]
    expected = [
        (row[0], runs)
        for row, runs in reference_shared_word_spans(rows, 6).items()
        if runs
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_partial_utf8_sequence_decodes_to_replacement_character(spark):
    result = remove_repeats(make_documents_df(spark, [(1, "abcé"), (2, "abcè")]), 3)
    assert to_sorted_tuples(result.select(decode_kept_bytes("kept"))) == [("�",)] * 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    assert find_shared_passages(make_documents_df(spark, [])).collect() == []
    assert find_repeat_groups(make_documents_df(spark, [])).collect() == []
