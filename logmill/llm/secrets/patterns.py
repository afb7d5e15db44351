"""Regex-based secret detection."""

import re
from typing import NamedTuple

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
PATTERN_KINDS = tuple(_PATTERNS)


class Span(NamedTuple):
    """Location of a secret in a text, as code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, sorted by start, then pattern order.

    An assignment's span covers only its value, or starts at the keyword if ``whole_matches`` is set.
    """
    spans = [
        Span(kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, (pattern, min_len) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_len
    ]
    return sorted(spans, key=lambda span: span.start)
