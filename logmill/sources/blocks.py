"""Parse lines and CSV records from file blocks, so that one file can be read in parallel.

Each block contains complete lines and is a row of ``file_path, start, file_bytes``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from logmill.functions import csv_text
from logmill.runtime.ordering import with_running_totals
from logmill.runtime.scratch import materialize, materialize_with_count
from logmill.runtime.sizes import join_lookup_table

_ORDER = ["file_path", "line_no"]


def csv_records(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an ``unclosed`` quote flag per file, and the CSV records of the unflagged files.

    Each record has its raw ``cells`` and an increasing ``record`` number. Quoted cells may
    contain line breaks. Invalid UTF-8 is replaced.
    """
    text = make_valid_utf8(col("file_bytes").cast("string"))
    physical_lines, line_count = numbered_lines(blocks, _physical_lines(text))
    lines = _with_quote_state(physical_lines, line_count)
    end_states = lines.groupBy("file_path").agg(
        max_by("in_quotes", "line_no").alias("unclosed")
    )
    end_states = materialize(end_states)
    # An unclosed quote would turn the rest of the file into a single record.
    valid_lines = lines.join(end_states.filter("NOT unclosed"), "file_path", "semi")
    return end_states, _assemble_records(valid_lines, line_count)


def _physical_lines(text: Column) -> Column:
    """Split a CSV block on line feeds.

    EOF is treated as CRLF, so that a trailing CR remains part of the last cell.
    """
    without_bom = regexp_replace(text, csv_text.BYTE_ORDER_MARK, "")
    text = when(col("start") == 0, without_bom).otherwise(text)
    terminated = regexp_replace(text, r"\z(?<=[^\n])", "\r\n")
    return regexp_extract_all(terminated, lit(r"([^\n]*+)\n"), 1)


def numbered_lines(blocks: DataFrame, lines: Column) -> tuple[DataFrame, int]:
    """Explode ``lines`` into ``file_path, line_no, line`` rows and return them with their count."""
    block_key = ["file_path", "start"]
    exploded, line_count = materialize_with_count(
        blocks.select(*block_key, posexplode(lines).alias("place", "line"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    offsets = (
        exploded.groupBy(*block_key)
        .count()
        .withColumn("first", running_count - col("count") + 1)
    )
    numbered = join_lookup_table(exploded, offsets, block_key)
    return (
        numbered.selectExpr("file_path", "first + place AS line_no", "line"),
        line_count,
    )


def _with_quote_state(lines: DataFrame, line_count: int) -> DataFrame:
    """Add an ``in_quotes`` column indicating whether each line ends inside a quoted cell.

    The state depends on all preceding lines, so each line is evaluated from both initial states.
    If the results agree, the line starts a segment that is independent of earlier lines. Every
    other line preserves or toggles the state, so within a segment the state is the parity of a
    running count.
    """
    line = col("line")
    from_outside = csv_text.has_unclosed_quote(line)
    from_inside = csv_text.has_unclosed_quote(concat(lit('"'), line))
    flagged = lines.withColumns(
        {
            "opens": from_outside,
            "starts": (col("line_no") == 1) | (from_outside == from_inside),
        }
    )
    increments = {
        "opened": col("opens").cast("int"),
        "stretch": col("starts").cast("int"),
    }
    with_totals = materialize(
        with_running_totals(flagged, _ORDER, increments, line_count)
    )
    offsets = with_totals.filter("starts").selectExpr(
        "stretch", "opened - int(opens) AS earlier"
    )
    return join_lookup_table(with_totals, offsets, "stretch").selectExpr(
        *lines.columns, "(opened - earlier) % 2 = 1 AS in_quotes"
    )


def _assemble_records(lines: DataFrame, line_count: int) -> DataFrame:
    """Group lines into records of ``cells``, with a ``record`` number that is global across files."""
    ends_record = (~col("in_quotes")).cast("int")
    record_lines = lines.filter(col("in_quotes") | ~col("line").isin("", "\r"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    text = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "")
    return materialize(
        with_running_totals(record_lines, _ORDER, {"ended": ends_record}, line_count)
        .groupBy("file_path", (col("ended") - ends_record).alias("record"))
        .agg(csv_text.cells(text).alias("cells"))
    )
