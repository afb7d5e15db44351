"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

A word is a contraction suffix or a run of letters, numerals, whitespace or other characters. The
last whitespace character before a word is split off, and is prepended to the word if it is a space.
"""

import re
import sys
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Regex, normalizers

from logmill.llm.strings import Strings, concat_ranges

_OTHER, _LETTER, _NUMERAL, _WHITE = range(4)
# English contraction suffixes.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def build_character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library.

    Python's own Unicode tables differ for thousands of recently added characters.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMERAL, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[_code_points(matched_chars)] = char_class
    return char_classes


def split_words(
    texts: Sequence[str], class_lookup: np.ndarray, special_re: re.Pattern | None
) -> tuple[Strings, np.ndarray]:
    """Return all words as UTF-8, with per-text offsets. A special token counts as one word."""
    joined = "".join(texts)
    code_points = _code_points(joined)
    char_classes = class_lookup.take(code_points)
    text_starts = np.cumsum([0, *map(len, texts)])
    special_spans = _find_match_spans(special_re, joined, text_starts)
    # Splitting rules never cross a text or special token boundary.
    boundaries = np.zeros(len(code_points) + 1, bool)
    boundaries[text_starts] = boundaries[special_spans.ravel()] = True

    is_start = boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_ws = (
        (char_classes[:-1] == _WHITE) & (char_classes[1:] != _WHITE) & ~boundaries[1:-1]
    )
    is_start[1:-1] &= ~(is_last_ws & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_ws
    suffixes = _find_match_spans(
        _CONTRACTION if "'" in joined else None, joined, np.flatnonzero(boundaries)
    )
    for starts, ends in (suffixes[is_start[suffixes[:, 0]]].T, special_spans.T):
        is_start[concat_ranges(starts + 1, ends - starts - 1)] = False
        is_start[ends] = True

    data = np.frombuffer(joined.encode(), np.uint8)
    is_start_byte = np.append(data & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_start
    text_offsets = np.searchsorted(np.flatnonzero(is_start), text_starts)
    return Strings(data, np.flatnonzero(is_start_byte)), text_offsets


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_match_spans(
    pattern: re.Pattern | None, text: str, boundaries: np.ndarray
) -> np.ndarray:
    """Return the start and end of each match that lies between two consecutive boundaries."""
    segments = (
        zip(boundaries[:-1].tolist(), boundaries[1:].tolist(), strict=True)
        if pattern
        else ()
    )
    spans = [
        match.span()
        for segment in segments
        for match in pattern.finditer(text, *segment)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
