"""Native Spark expressions for parsing uploaded CSV files.

Each uploaded file has its own header and is accepted or rejected as a whole. Spark's CSV source
supports neither. The format is a regular language, so it is parsed with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

BYTE_ORDER_MARK = r"^\x{feff}"

# A cell is an optional quoted part followed by anything up to a comma, LF or CRLF.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_ALL_QUOTES_CLOSED = rf"^(?:{_CELL}(?:,|\r?\n))*+{_CELL}\z"
_QUOTED_CELL = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'


def has_unclosed_quote(text: Column) -> Column:
    """Return true if ``text`` contains an unterminated quoted cell."""
    return ~text.rlike(_ALL_QUOTES_CLOSED)


def split_records(text: Column | str) -> Column:
    """Split ``text`` into CSV records, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def unquote(cell: Column) -> Column:
    """Return a cell's value with CSV quoting and escaping removed."""
    quoted, suffix = (regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2))
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def get_field_value(name: Column, header: str, cells_col: str) -> Column:
    """Return the value of the first column called ``name``, or "" if the record is too short."""
    position = array_position(header, name).cast("int")
    return coalesce(unquote(get(cells_col, position - 1)), lit(""))


def build_field_map(header: str, cells_col: str) -> Column:
    """Build a map from column name to value using ``get_field_value``."""
    names = array_distinct(header)
    return map_from_arrays(
        names, transform(names, lambda n: get_field_value(n, header, cells_col))
    )


def get_rejection_reason(
    bad_bytes: Column, unclosed: Column, header: str, most_cells: Column
) -> Column:
    """Return the reason a file fails validation, or null if it is valid."""
    return (
        when(bad_bytes, "the file is not valid UTF-8")
        .when(unclosed, "a quoted cell is never closed")
        .when(
            ~array_contains(header, "raw").eqNullSafe(True), "there is no column 'raw'"
        )
        .when(most_cells > size(header), "a record has more cells than the header")
    )
