"""Tagger training, and shuffle-free detection and redaction of secrets in documents."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from logmill.llm.batches import rename_columns_by_position, with_computed_columns
from logmill.llm.secrets.crf import BEGIN, INSIDE, OUTSIDE, Tagger, fit_tagger
from logmill.llm.secrets.examples import labelled_examples
from logmill.llm.secrets.features import tokenize
from logmill.llm.secrets.patterns import Span, find_pattern_spans
from logmill.llm.strings import Strings, lengths_to_offsets

TAGGED_KIND = "tagged"
# Bytes of text per chunk, sized so that a chunk's features fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def train_tagger(
    docs: DataFrame,
    text_col: str = "text",
    max_examples: int = 2_000,
    max_texts: int = 200,
    seed: int = 0,
) -> Tagger:
    """Fit the tagger on ``max_examples`` examples generated from up to ``max_texts`` full texts.

    Texts are sampled by hash and deduplicated, so the result does not depend on partitioning. If
    the sample is empty, the tagger is trained on synthetic lines only.
    """
    sample_hash = shiftrightunsigned(xxhash64(text_col, lit(seed)), 1)
    fraction = min(1.0, 2 * max_texts / max(docs.count(), 1))
    sampled_df = docs.filter(
        (col(text_col) != "") & (sample_hash <= fraction * 2.0**63)
    ).select(sample_hash.alias("lot"), make_valid_utf8(col(text_col)).alias("text"))
    texts = [row.text for row in sampled_df.distinct().orderBy("lot").take(max_texts)]
    return fit_on_examples(list(labelled_examples(texts, max_examples, seed)))


def fit_on_examples(
    examples: Sequence[tuple[str, Sequence[tuple[int, int]]]],
) -> Tagger:
    """Fit the tagger on texts labelled with ``(start, end)`` secret spans in code points."""
    texts = Strings.of([text.encode() for text, _ in examples])
    tokens = tokenize(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, (text, spans) in zip(texts.offsets[:-1], examples, strict=True):
        for span in spans:
            byte_span = [
                text_start + len(text[:char_offset].encode()) for char_offset in span
            ]
            start, stop = tokens.starts.searchsorted(byte_span)
            tags[start:stop] = INSIDE
            tags[start : min(start + 1, stop)] = BEGIN
    chain_starts = tokens.by_chain[:-1]
    tags[chain_starts[tags[chain_starts] == INSIDE]] = BEGIN
    return fit_tagger(tokens.features, tokens.by_chain, tags)


def find_secrets(
    docs: DataFrame, tagger: Tagger, text_col: str = "text", whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end``, in code points.

    The column holds every regex match (``assign``, ``access``, ``hex``), plus each tagger span
    (``tagged``) not contained in a match. Spans are sorted by start, then by kind in the order
    listed here. Ties between tag sequences go to the one that tags less. An ``assign`` span covers
    the assigned value, or runs from the keyword to the end of the value if ``whole_matches`` is set.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, including duplicates, and empty input gives empty output. An existing ``secrets``
    column is replaced.
    """

    def scan_batch(column: pa.Array) -> list[list[list[Span]]]:
        return [find_secret_spans(Strings.of(column).texts(), tagger, whole_matches)]

    output_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_computed_columns(
        docs, text_col, output_schema, scan_batch, _CHUNK_BYTES
    )


def redact_secrets(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text_col`` with ``placeholder``, merging overlapping spans.

    Texts without secrets, including null and empty ones, are unchanged, and long texts are not
    truncated. All rows (including duplicates) and all other columns are preserved. Empty input
    gives empty output.
    """

    def redact_batch(column: pa.Array) -> list[list[str | None]]:
        texts = Strings.of(column).texts()
        texts_with_spans = zip(texts, find_secret_spans(texts, tagger), strict=True)
        return [
            [
                _redact_spans(text, spans, placeholder) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    renamed_df, source_col = rename_columns_by_position(docs, text_col)
    redacted_df = with_computed_columns(
        renamed_df, source_col, "redacted string", redact_batch, _CHUNK_BYTES
    )
    cleaned_df = redacted_df.withColumn(source_col, coalesce("redacted", source_col))
    return cleaned_df.select(renamed_df.columns).toDF(*docs.columns)


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return placeholder.join([*segments, text[cursor:]])


def find_secret_spans(
    texts: Sequence[str], tagger: Tagger, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans of each text, as described in ``find_secrets``."""
    spans = [find_pattern_spans(text, whole_matches) for text in texts]
    for text_idx, tagged_spans in find_tagged_spans(texts, tagger).items():
        starts = [span.start for span in spans[text_idx]]
        max_ends = [0, *accumulate((span.end for span in spans[text_idx]), max)]
        spans[text_idx] += (
            span
            for span in tagged_spans
            if max_ends[bisect_right(starts, span.start)] < span.end
        )
        spans[text_idx].sort(key=lambda span: span.start)
    return spans


def find_tagged_spans(texts: Sequence[str], tagger: Tagger) -> dict[int, list[Span]]:
    """Return the tagger's spans keyed by text index, dropping spans that contain only symbols."""
    strings = Strings.of([text.encode() for text in texts])
    tokens = tokenize(strings)
    tags = tagger.tag(tokens.features, tokens.by_chain)
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
    )
    spans: dict[int, list[Span]] = defaultdict(list)
    if len(first_tokens):
        byte_to_char = lengths_to_offsets(strings.data & 0xC0 != 0x80)
        text_indices = np.searchsorted(tokens.by_text, first_tokens, "right") - 1
        text_starts = byte_to_char[strings.offsets[text_indices]]
        bounds = (
            byte_to_char[[tokens.starts[first_tokens], tokens.ends[last_tokens]]]
            - text_starts
        )
        for text_idx, start, end in zip(
            text_indices.tolist(), *bounds.tolist(), strict=True
        ):
            if any(map(str.isalnum, texts[text_idx][start:end])):
                spans[text_idx].append(Span(TAGGED_KIND, start, end))
    return spans
