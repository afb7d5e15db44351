"""Decode uploaded text and CSV files from binary content, with one input row per file."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from logmill.functions import csv_text
from logmill.functions.paths import has_suffix
from logmill.functions.text import strip
from logmill.runtime.scratch import materialize_with_count
from logmill.sources.stage_files import write_csv

logger = logging.getLogger(__name__)

# Optional map column with a record's additional fields, such as the other columns of its CSV file.
EXTRA_FIELDS = "extra_fields"

FILE_MISSING_ERROR = "the file has vanished"

# Line terminators for text files. CRLF produces an empty line, which is dropped.
LINE_BREAKS = r"[\n\r\x0b\f\x1c-\x1e\x85\x{2028}\x{2029}]"


def is_csv(path: Column | str = "file_path") -> Column:
    """Return whether a file is read as CSV. All other files are read as text."""
    return has_suffix(path, ".csv", ignore_case=True)


def split_text_lines(text: Column) -> Column:
    """Split ``text`` into stripped, non-blank lines, replacing invalid UTF-8."""
    lines = split(make_valid_utf8(text), LINE_BREAKS)
    return array_remove(transform(lines, strip), "")


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded content and ``total_rows``, or with an ``error``.

    Text files are decoded as UTF-8 with invalid bytes replaced, and their rows are the stripped,
    non-blank lines. CSV files must be valid UTF-8 and have a ``raw`` column, and their rows are the
    unmodified records. Use ``explode_file_rows`` to expand the content into rows.
    """
    text = col("file_bytes").cast("string")
    content_columns = {
        "_csv": when(
            is_csv() & is_valid_utf8(text),
            regexp_replace(text, csv_text.BYTE_ORDER_MARK, ""),
        ),
        "_lines": when(~is_csv(), split_text_lines(text)),
    }
    csv_error = csv_text.get_rejection_reason(
        bad_bytes=isnull("_csv"),
        unclosed=csv_text.has_unclosed_quote(col("_csv")),
        header="_header",
        most_cells=array_max(transform("_records", size)),
    )
    row_count = when(is_csv(), size("_records") - 1).otherwise(size("_lines"))
    return (
        files.withColumns(content_columns)
        .withColumn(
            "_records", transform(csv_text.split_records("_csv"), csv_text.cells)
        )
        .withColumn("_header", transform(get("_records", 0), csv_text.unquote))
        .withColumn(
            "error", when(text.isNull(), FILE_MISSING_ERROR).when(is_csv(), csv_error)
        )
        .withColumn("total_rows", when(isnull("error"), row_count).cast("long"))
        .drop("file_bytes", "_csv")
    )


def explode_file_rows(
    decoded: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Explode valid files into rows of the file's ``key``, a 1-based ``row_no`` and ``raw``.

    CSV rows also get ``extra_fields``, a map of all cells by column name. Each file is exploded by
    a single task; pass ``num_partitions`` to repartition the rows before further processing.
    """
    text_rows = transform("_lines", lambda line: array(line))
    csv_rows = F.slice("_records", 2, col("total_rows").cast("int"))
    content = when(isnull("error"), coalesce(text_rows, csv_rows))
    rows = decoded.select(key, "_header", posexplode(content).alias("_index", "_cells"))
    if num_partitions:
        rows = rows.repartition(num_partitions, key, "_index")
    raw_cell = csv_text.get_field_value(lit("raw"), "_header", "_cells")
    return rows.select(
        key,
        (col("_index").cast("long") + 1).alias("row_no"),
        when(isnull("_header"), get("_cells", 0)).otherwise(raw_cell).alias("raw"),
        csv_text.build_field_map("_header", "_cells").alias(EXTRA_FIELDS),
    )


def explode_file_rows_balanced(decoded: DataFrame, key: str) -> DataFrame:
    """Explode materialized decoded files, repartitioning the rows to avoid skew from large files."""
    parallelism = decoded.sparkSession.sparkContext.defaultParallelism
    return explode_file_rows(
        decoded, key, max(parallelism, decoded.rdd.getNumPartitions())
    )


def extract_valid_rows(files: DataFrame, key: str, report_dir: str) -> DataFrame:
    """Decode files into rows, listing any rejected files and their errors in ``report_dir``."""
    is_rejected = isnotnull("error")
    decoded, rejected_count = materialize_with_count(
        decode_files(files), weight=is_rejected
    )
    if rejected_count:
        metadata_columns = (name for name in files.columns if name != "file_bytes")
        write_csv(
            decoded.filter(is_rejected).select(*metadata_columns, "error"), report_dir
        )
        logger.warning("%d files were rejected; see %s", rejected_count, report_dir)
    return explode_file_rows_balanced(decoded, key)
