"""Parse raw log lines into structured rows."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from logmill.functions import headers, masks
from logmill.functions.paths import parent_folder
from logmill.functions.text import has_text, strip

PARSED_SCHEMA = (
    "source_file string, line_no long, dataset string, timestamp timestamp_ntz, level string, "
    "component string, message string, template string"
)


def parse_logs(
    lines: DataFrame,
    dataset: Column | None = None,
    normalize_levels: bool = False,
    year: int | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse non-empty ``source_file, line_no, line`` rows into ``PARSED_SCHEMA``.

    Whitespace-only lines are kept with an empty message. ``dataset`` defaults to the file's parent
    folder. ``year`` applies to timestamps without one and defaults to the current year. The
    ``carried`` columns of ``lines`` are passed through. Parsing is a projection, so it also works
    on streams, and columns unused downstream are pruned.
    """
    line = col("line")
    prefixed = lines.filter(line != "").withColumn(
        "prefix", headers.extract_header_prefix(line)
    )
    parsed = prefixed.select(
        "source_file",
        "line_no",
        (parent_folder("source_file") if dataset is None else dataset).alias("dataset"),
        headers.parse_prefix_timestamp(col("prefix"), year or date.today().year).alias(
            "timestamp"
        ),
        headers.extract_level(line, normalize_levels).alias("level"),
        headers.extract_component(line).alias("component"),
        strip(line).alias("message"),
        *carried,
    )
    return with_template(parsed, "template", "message", masks.BASELINE_MASKS)


def with_template(
    df: DataFrame,
    output_col: str,
    input_col: str,
    transforms: Sequence[Callable[[Column], Column]],
) -> DataFrame:
    """Set ``output_col`` to ``input_col`` after ``transforms``, such as ``masks.BASELINE_MASKS``.

    Each transform references its input several times. Nesting them would double the generated code
    at every step and soon exceed the JIT compiler's size limit, so each gets its own projection.
    """
    for transform in transforms:
        df = df.withColumn(output_col, transform(col(input_col)))
        input_col = output_col
    return df


def clean_lines(lines: DataFrame, column: str = "raw") -> DataFrame:
    """Strip surrounding whitespace from ``column`` and drop rows where it is blank."""
    return lines.filter(has_text(column)).withColumn(column, strip(column))


def with_bracket_time(lines: DataFrame) -> DataFrame:
    """Extract the leading ``[...]`` of ``raw`` as ``timestamp`` and parse it as ``event_time``."""
    timestamped = lines.withColumn(
        "timestamp", headers.extract_bracketed_timestamp("raw")
    )
    return timestamped.withColumn(
        "event_time", headers.parse_iso_timestamp(col("timestamp"))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark would push an ordinary filter below their projection and evaluate every regex twice.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def drop_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null or an empty string."""
    return filter_without_pushdown(
        df, reduce(and_, (col(name) != "" for name in columns))
    )


def combine_datasets(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union parsed DataFrames by column name, keeping duplicates."""
    for other_df in other_dfs:
        df = df.unionByName(other_df)
    return df
