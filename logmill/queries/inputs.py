"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from logmill.functions.paths import has_suffix
from logmill.operators.parsing import clean_lines, parse_logs
from logmill.operators.rules import RuleSet
from logmill.plans.preprocess import parse_training_logs
from logmill.runtime.scratch import scratch_path
from logmill.sources.log_tree import PLAIN_AND_GZIP_LOGS
from logmill.sources.store import Store
from logmill.sources.tables import (
    CORPUS_LINES,
    LABEL_RULES,
    UPLOAD_LINES,
    read_spread,
    read_table,
)

CORPUS_KEY = CORPUS_LINES.key
UPLOAD_KEY = UPLOAD_LINES.key

# Default year for header timestamps without one. Fixed so results do not depend on the current date.
LOG_YEAR = 2024


def corpus_lines(spark: SparkSession, tables_dir: str, *suffixes: str) -> DataFrame:
    """Load the corpus lines, optionally filtered to files ending in one of ``suffixes``."""
    lines = read_spread(spark, tables_dir, CORPUS_LINES)
    return lines.filter(has_suffix("source_file", *suffixes)) if suffixes else lines


def load_parsed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all corpus files, normalising log levels and using each file's folder as its dataset."""
    return parse_logs(
        corpus_lines(spark, tables_dir), normalize_levels=True, year=LOG_YEAR
    )


def training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the corpus's plain and gzipped log files for training."""
    return parse_training_logs(
        corpus_lines(spark, tables_dir, *PLAIN_AND_GZIP_LOGS), LOG_YEAR
    )


def load_corpus_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the non-blank corpus lines as ``message``, with surrounding whitespace stripped."""
    return clean_lines(corpus_lines(spark, tables_dir), "line").withColumnRenamed(
        "line", "message"
    )


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the non-blank upload lines, with surrounding whitespace stripped."""
    return clean_lines(read_spread(spark, tables_dir, UPLOAD_LINES))


def load_active_rules(spark: SparkSession, tables_dir: str) -> RuleSet:
    """Load the rule table as a ``RuleSet``."""
    return RuleSet(read_table(spark, tables_dir, LABEL_RULES))


def create_scratch_store(spark: SparkSession, tables_dir: str | None = None) -> Store:
    """Create a store in scratch space, optionally seeded from the tables in ``tables_dir``."""
    return Store(spark, scratch_path(spark, "store"), base=tables_dir)
