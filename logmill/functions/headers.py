"""Log header parsing: timestamp, severity level and source component."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    day,
    find_in_set,
    hour,
    left,
    length,
    lit,
    lower,
    make_timestamp_ntz,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

from logmill.functions.text import (
    NOT_AFTER_WORD,
    SPACE,
    WORD_BOUNDARY,
    extract_leading_match,
    strip,
    whole_word_pattern,
)

# Severity levels in match priority order, and the canonical names of the two aliases.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "WARNING", "ERROR", "FATAL", "CRITICAL")
LEVEL_SYNONYMS = {"WARNING": "WARN", "CRITICAL": "FATAL"}

# Separators that can end a timestamp, by precedence, and how many leading characters to search.
HEADER_SEPARATORS = ("] ", " - ", ": ", "  ")
HEADER_WIDTH = 40

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Timestamp formats: "240102 030405", "2024-1-2 3:04:05,120", "Jan 2 03:04:05" and, in
# brackets, "2024-01-02T03:04:05.120".
_TIME_OF_DAY = r"\d\d?:\d\d?:\d\d?"
_COMPACT_TIME = r"(?s)^(\d\d)(\d\d)(\d\d) (\d\d)(\d\d)(\d\d).*"
_DATED_TIME = rf"^(?!0000)\d{{4}}-\d\d?-\d\d? {_TIME_OF_DAY}(?:,\d{{1,6}})?\z"
_YEARLESS_TIME = rf"^(?i:{'|'.join(MONTHS)}) \d\d? {_TIME_OF_DAY}\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

_BRACKETED_TIMESTAMP = r"\[([^\]\n]*)\]"

# A component name has at least three characters. The first pattern skips whole runs of name
# characters instead of retrying at every letter, which keeps matching linear on very long words.
_NAME_CHAR = r"[\p{L}\p{N}_.-]"
_NAME_START_CHARS = f"{ascii_letters}_"
_NAME = rf"[{_NAME_START_CHARS}]{_NAME_CHAR}{{2,}}"
_COLON = r"(?:\[\p{Nd}++\])?:"
_NAME_BEFORE_COLON = (
    rf"^(?:[^{_NAME_START_CHARS}]+|(?>{_NAME_CHAR}+)(?!{_COLON})|{_NAME_CHAR}{{1,2}}+(?={_COLON}))*+"
    rf"({_NAME})"
)
_ANY_NAME = (
    rf"(?s)^.*?(?=[{_NAME_START_CHARS}]){NOT_AFTER_WORD}({_NAME}){WORD_BOUNDARY}"
)


def extract_bracketed_timestamp(raw: Column | str) -> Column:
    """Extract the text inside a leading ``[...]`` without validating it, or "" if there is none."""
    return regexp_extract(raw, "^" + _BRACKETED_TIMESTAMP, 1)


def strip_bracketed_timestamp(raw: Column | str) -> Column:
    """Remove a leading ``[...]``, if present, and strip surrounding whitespace."""
    return strip(regexp_replace(raw, f"^{SPACE}*+{_BRACKETED_TIMESTAMP}", ""))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a zero-padded ISO timestamp as ``timestamp_ntz``. Return null for any other text."""
    return when(text.rlike(_ISO_TIME), text).try_cast("timestamp_ntz")


def extract_header_prefix(line: Column) -> Column:
    """Extract the whitespace-normalized timestamp candidate, or null if there is no separator."""
    header = substring(line, 1, HEADER_WIDTH)
    prefixes = (
        when(header.contains(separator), substring_index(header, separator, 1))
        for separator in HEADER_SEPARATORS
    )
    return trim(regexp_replace(coalesce(*prefixes), SPACE + "+", " "))


def parse_prefix_timestamp(prefix: Column, year: int) -> Column:
    """Parse the output of ``extract_header_prefix`` as a timestamp, or return null if invalid.

    Timestamps without a year default to ``year``. Two-digit years 69-99 map to 1969-1999.
    """
    century = when(prefix >= "69", "19").otherwise("20")
    compact = concat(
        century, regexp_replace(prefix, _COMPACT_TIME, "$1-$2-$3 $4:$5:$6")
    )
    month = find_in_set(lower(substring(prefix, 1, 3)), lit(",".join(MONTHS)))
    yearless = concat_ws(
        "-", lit(f"{year:04d}"), month, substring(prefix, 5, HEADER_WIDTH)
    )
    return (
        when(prefix.rlike(_COMPACT_TIME), compact)
        .when(prefix.rlike(_DATED_TIME), replace(prefix, lit(","), lit(".")))
        .when(prefix.rlike(_YEARLESS_TIME), yearless)
        .try_cast("timestamp_ntz")
    )


def extract_level(line: Column, normalize: bool = False) -> Column:
    """Return the first entry of ``LEVELS`` that appears as a whole word anywhere in the line."""
    synonyms = LEVEL_SYNONYMS if normalize else {}

    def has_level(name: str) -> Column:
        return line.contains(name) & line.rlike(whole_word_pattern(name[0], name[1:]))

    return coalesce(
        *(when(has_level(name), synonyms.get(name, name)) for name in LEVELS)
    )


def extract_component(line: Column) -> Column:
    """Extract the name in the first ``name:`` or ``name[pid]:``, else the first name, else null."""
    to_last_colon = left(line, length(line) - length(substring_index(line, ":", -1)))
    name_before_colon = extract_leading_match(to_last_colon, _NAME_BEFORE_COLON)
    return coalesce(name_before_colon, extract_leading_match(line, _ANY_NAME))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    parts = (extract(timestamp) for extract in (F.year, F.month, day, hour))
    return make_timestamp_ntz(*parts, lit(0), lit(0))
