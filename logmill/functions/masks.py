"""Build log templates by masking the variable parts of a message.

There are two types. The *baseline template* applies all six masks and serves as the reference in
reports. The *weak template* applies fewer masks and more normalization; it is the training target
for template models and the output of the default predictor.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import hexdigits

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from logmill.functions.text import (
    LETTER,
    SPACE,
    collapse_spaces,
    strip,
    whole_word_pattern,
)

# Java regular expressions for the variable parts of a message. Those used with
# ``whole_word_pattern`` are (first character, rest) pairs.
_X = f"[{hexdigits}]"
UUID = (_X, rf"{_X}{{7}}-{_X}{{4}}-[1-5]{_X}{{3}}-[89abAB]{_X}{{3}}-{_X}{{12}}")
IP = (r"\d", r"\d{0,2}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}")
PORT = ("[Pp]", rf"(?i:ort){SPACE}+\d+")
PATH = rf"/[^ \t\n\r\f\x0b:]+|{LETTER}:\\[^ \t\n\r\f\x0b]+"
HEX = (_X, rf"{_X}{{7,}}|x(?<=0x){_X}+")
# Allowing a second letter widens Java's lookbehind enough for a surrogate-pair digit.
NUM = rf"\d(?=\d\d)(?<!{LETTER}{{1,2}}\d)\d{{2,}}(?!{LETTER})"

# The tag pattern, plus the allowed tags and disallowed quotes for training targets.
TAG = r"<[^>]+>"
ALLOWED_TAGS = (
    "<IP>",
    "<NUM>",
    "<UUID>",
    "<PATH>",
    "<HEX>",
    "<DATE>",
    "<TIME>",
    "<MS>",
    "<HOST>",
)
QUOTES = "`\"'"


@dataclass(frozen=True)
class Mask:
    """A masking rule that replaces all matches of a pattern.

    ``possible`` is an optional substring prefilter that must be true for every matching text. It is
    much cheaper than the regex and rules out most lines.
    """

    pattern: str
    replacement: str
    possible: Callable[[Column], Column] | None = None

    def __call__(self, text: Column) -> Column:
        replaced = regexp_replace(text, "(?U)" + self.pattern, self.replacement)
        return (
            when(self.possible(text), replaced).otherwise(text)
            if self.possible
            else replaced
        )


def _contains_at_least(count: int, character: str) -> Callable[[Column], Column]:
    return lambda text: substring_index(text, character, count) != text


_UUID_ANYWHERE = Mask("".join(UUID), "<UUID>", _contains_at_least(4, "-"))
_UUID = Mask(whole_word_pattern(*UUID), "<UUID>", _contains_at_least(4, "-"))
_IP = Mask(whole_word_pattern(*IP), "<IP>", _contains_at_least(3, "."))
_PORT = Mask(
    whole_word_pattern(*PORT), "port <NUM>", lambda text: lower(text).contains("port")
)
_PATH = Mask(PATH, "<PATH>", lambda text: text.contains("/") | text.contains("\\"))
_HEX = Mask(whole_word_pattern(*HEX), "<HEX>")
_NUM = Mask(NUM, "<NUM>")


def tidy(template: Column) -> Column:
    """Collapse whitespace and remove quotes from ``template``.

    Reapplying ``LIGHT_MASKS`` is a no-op, so this is the only cleanup their output needs.
    """
    cleaned = collapse_spaces(template)
    for quote in QUOTES:
        cleaned = replace(cleaned, lit(quote))
    return cleaned


def tags(template: Column) -> Column:
    """Extract the tags in ``template`` from left to right, including their brackets."""
    return regexp_extract_all(template, lit(TAG), 0)


def is_valid_template(template: Column) -> Column:
    """Return true if ``template`` has only allowed tags or no tags at all."""
    allowed_pattern = "|".join(("[^<]+", "<>", *ALLOWED_TAGS))
    return ~template.rlike(f"^(?:{allowed_pattern})*+{TAG}")


def correct_tags(template: Column) -> Column:
    """Replace every tag in an invalid template with ``<NUM>``. Valid templates are unchanged."""
    return when(is_valid_template(template), template).otherwise(
        regexp_replace(template, TAG, "<NUM>")
    )


# Ordered steps that build each template type from a stripped message.
BASELINE_MASKS = (_UUID, _IP, _PORT, _PATH, _HEX, _NUM)
LIGHT_MASKS = (_UUID_ANYWHERE, _IP, _NUM)
WEAK_MASKS = (*LIGHT_MASKS, tidy, correct_tags)

# Steps that normalize a template from any source to the weak template format.
CORRECTION_MASKS = (strip, _IP, _UUID_ANYWHERE, _NUM, tidy, correct_tags)
