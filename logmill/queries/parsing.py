"""Queries that decode files and parse log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logmill.functions.headers import LEVEL_SYNONYMS
from logmill.operators.parsing import parse_logs, with_bracket_time
from logmill.queries.inputs import (
    CORPUS_KEY,
    corpus_lines,
    load_parsed_corpus,
    upload_lines,
)
from logmill.runtime.scratch import scratch_path
from logmill.sources.inbox import (
    extract_valid_rows,
    decode_files,
    explode_file_rows,
    is_csv,
)
from logmill.sources.tables import INBOX_FILES, read_spread


def read_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trimmed, non-blank lines of each non-CSV inbox file, numbered from 1."""
    text_files_df = _read_inbox_files(spark, tables_dir).filter(~is_csv())
    return explode_file_rows(decode_files(text_files_df), "file_id").select(
        "file_id", "row_no", "raw"
    )


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the records of each valid inbox CSV file, including all fields."""
    csv_files_df = _read_inbox_files(spark, tables_dir).filter(is_csv())
    return extract_valid_rows(csv_files_df, "file_id", scratch_path(spark, "rejected"))


def read_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``raw`` field of each inbox CSV record. Rejected files are reported."""
    return csv_records(spark, tables_dir).select("file_id", "row_no", "raw")


def extract_bracket_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each upload line's leading bracketed timestamp as a string and a parsed value."""
    return with_bracket_time(upload_lines(spark, tables_dir))


def extract_header_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the timestamp from each corpus line's header."""
    return load_parsed_corpus(spark, tables_dir).select(*CORPUS_KEY, "timestamp")


def extract_level_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the original log level, normalised level and component of each corpus line."""
    parsed_df = parse_logs(corpus_lines(spark, tables_dir))
    levels_df = parsed_df.select(
        *CORPUS_KEY, "level", col("level").alias("normal_level"), "component"
    )
    return levels_df.replace(LEVEL_SYNONYMS, subset="normal_level")


def mask_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the message and baseline template of each corpus line."""
    return load_parsed_corpus(spark, tables_dir).select(
        *CORPUS_KEY, "message", "template"
    )


def _read_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, INBOX_FILES).dropDuplicates(
        list(INBOX_FILES.key)
    )
