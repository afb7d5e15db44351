"""Block-wise decoding of uploads too large for one task, with the same results as ``inbox``.

Each reader takes blocks of complete lines as ``file_path, start, file_bytes``. It returns the
outcome for each file with at least one line, and the rows of the valid files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    is_valid_utf8,
    isnull,
    lit,
    min_by,
    size,
    transform,
)

from logmill.functions import csv_text
from logmill.runtime.scratch import materialize
from logmill.sources.blocks import csv_records, numbered_lines
from logmill.sources.inbox import EXTRA_FIELDS, split_text_lines

OutcomesAndRows = tuple[DataFrame, DataFrame]


def read_large_text(blocks: DataFrame) -> OutcomesAndRows:
    """Read text files from blocks."""
    lines, _ = numbered_lines(
        blocks, split_text_lines(col("file_bytes").cast("string"))
    )
    rows = lines.toDF("file_path", "row_no", "raw")
    return rows.groupBy("file_path").agg(count("*").alias("total_rows")), rows


def read_large_csv(blocks: DataFrame) -> OutcomesAndRows:
    """Read and validate CSV files from blocks. Quoted cells may contain line breaks."""
    text = col("file_bytes").cast("string")
    utf8_checks = blocks.groupBy("file_path").agg(
        F.max(~is_valid_utf8(text)).alias("bad_bytes")
    )
    quote_checks, records = csv_records(blocks)
    checks = utf8_checks.join(quote_checks, "file_path")

    file_stats = records.groupBy("file_path").agg(
        F.min("record").alias("first"),
        transform(min_by("cells", "record"), csv_text.unquote).alias("header"),
        F.max(size("cells")).alias("most_cells"),
        (count("*") - 1).alias("total_rows"),
    )
    error = csv_text.get_rejection_reason(
        col("bad_bytes"), col("unclosed"), "header", col("most_cells")
    )
    outcomes = materialize(
        checks.join(file_stats, "file_path", "left").withColumn("error", error)
    )
    rows = records.join(outcomes.filter(isnull("error")), "file_path").select(
        "file_path",
        (col("record") - col("first")).alias("row_no"),
        csv_text.get_field_value(lit("raw"), "header", "cells").alias("raw"),
        csv_text.build_field_map("header", "cells").alias(EXTRA_FIELDS),
    )
    return outcomes.select("file_path", "error", "total_rows"), rows.filter(
        "row_no > 0"
    )
