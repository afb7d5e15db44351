"""Unicode-aware whitespace handling, word matching and tokenization.

Spark's ``trim`` only removes spaces and Java's ``\\s`` only matches ASCII, but logs also contain
tabs, no-break spaces and ideographic spaces. These definitions match Python's ``str.strip`` and
``str.split``, so native expressions and Arrow tasks always produce the same tokens.

Patterns that run on every line are tuned for Java's regex engine. It uses a lookup table for listed
characters but tests ranges one by one, and it scans ``(?>x+)`` faster than the equivalent ``x++``.
"""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    trim,
    when,
)

# Unicode whitespace plus the ASCII separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java character classes: whitespace, non-whitespace, word characters and ASCII letters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
WORD = r"[\p{L}\p{N}_]"
LETTER = f"[{ascii_letters}]"

# Java measures lookbehind in UTF-16 code units, and a letter outside the BMP takes two.
AFTER_WORD = rf"(?<={WORD}{{1,2}})"
NOT_AFTER_WORD = rf"(?<!{WORD}{{1,2}})"
WORD_BOUNDARY = rf"(?:{AFTER_WORD}(?!{WORD})|{NOT_AFTER_WORD}(?={WORD}))"

# Placeholder token for a variable position in a cluster template.
WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ \p{Nd}]*+\p{Nd}[^ ]*+"


def whole_word_pattern(first: str, rest: str) -> str:
    """Build a whole-word regex for the single word character ``first`` followed by ``rest``.

    Lookarounds are slow, so the pattern rejects most positions on the first character alone and
    only evaluates the lookbehind once ``rest`` is known to match.
    """
    return rf"{first}(?={rest})(?<!{WORD}{{2,4}})(?:{rest})(?!{WORD})"


def extract_leading_match(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of a ``pattern`` anchored with ``^``, or null if it does not match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return true if ``text`` contains a non-whitespace character, or null for null input."""
    return rlike(text, lit(NON_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace in ``text`` with a single space."""
    is_normalized = ~text.contains("  ") & text.rlike(r"^(?>[ -~]*)\z")
    return when(is_normalized, text).otherwise(regexp_replace(text, SPACE + "+", " "))


def single_spaced(text: Column) -> Column:
    """Trim ``text`` and separate its tokens with single spaces."""
    return trim(collapse_spaces(text))


def signature(spaced: Column | str) -> Column:
    """Replace each token containing a digit with the wildcard. Expects ``single_spaced`` text."""
    return regexp_replace(spaced, TOKEN_WITH_DIGIT, WILDCARD)


def tokens(text: Column | str) -> Column:
    """Split ``text`` on whitespace. Return an empty array for blank text."""
    return regexp_extract_all(text, lit(NON_SPACE + "+"), 0)


def token_count(text: Column) -> Column:
    """Count tokens from their separators, without building the ``tokens`` array."""
    spaced = single_spaced(text)
    num_spaces = octet_length(spaced) - octet_length(replace(spaced, lit(" ")))
    return coalesce(num_spaces + (spaced != "").cast("int"), lit(0))


def first_token_without_digit(text: Column | str) -> Column:
    """Return the first token of ``text``, or null if it contains a Unicode decimal digit."""
    return extract_leading_match(
        text, rf"^{SPACE}*+([{NON_SPACE}&&\P{{Nd}}]++)(?!{NON_SPACE})"
    )


def wildcard_count(template: Column | str) -> Column:
    """Count the wildcard tokens in a cluster template."""
    return size(F.filter(tokens(template), lambda token: token == WILDCARD)).cast(
        "long"
    )
