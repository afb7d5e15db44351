"""Readers and writers for CSV and JSON Lines files used between stages and for exports.

Text round-trips unchanged, including whitespace, quotes, line breaks, literals such as ``NULL``,
and the distinction between null and the empty string. With ``compress``, files are written with
gzip; the readers accept both compressed and uncompressed files.
"""

import csv
import io
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    floor,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    raise_error,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from logmill.functions import csv_text
from logmill.functions.paths import safe_folder_name
from logmill.runtime import files
from logmill.runtime.scratch import materialize_with_count
from logmill.runtime.session import unless_set
from logmill.sources.csv_ranges import record_blocks
from logmill.sources.folders import RANGE_BYTES, list_data_files
from logmill.sources.grouped_files import write_groups
from logmill.sources.tables import empty_dataframe

# Spark cannot split gzip or multiline CSV files, so output files are capped. An uncompressed file
# larger than both SPLIT_BYTES and one core's share of the total input is read in blocks.
MAX_ROWS_PER_CSV = 1_000_000
SPLIT_BYTES = 128 << 20
ROWS_PER_CHUNK = 50_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty cell and the empty string as "". The reader distinguishes them only
# if nullValue is set to something else, so two Unicode noncharacters serve as a sentinel.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufdd0\ufdd1"}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_GZIP_SUFFIX = ".gz"
# By default Spark starts a task for every subfolder that it lists, up to 10,000.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingColumnsError(ValueError):
    """Raised when a CSV file is missing required columns."""


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Write a new folder of CSV files with headers."""
    _csv_writer(rows, compress).csv(path)


def write_partitioned_csv(
    rows: DataFrame, path: str, column: str, position: str
) -> None:
    """Write CSV files to a new folder, partitioned into one subfolder per value of ``column``.

    Rows in each group are ordered by the numeric ``position`` column. A small group produces one
    file. A large group is split into chunks that are written by separate tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    chunk_id = floor(F.col(position) / ROWS_PER_CHUNK)
    write_pregrouped_csv(
        rows.repartition(num_partitions, column, chunk_id), path, column, position
    )


def write_pregrouped_csv(
    rows: DataFrame,
    path: str,
    column: str,
    position: str,
    compress: bool = False,
    ascending: bool = False,
) -> None:
    """Write partitioned CSV without a shuffle, for rows already in long runs of one group value.

    On a local or mounted disk, the sort is also skipped if runs are ``ascending`` by ``position``.
    Each run is streamed to its own files, so tasks neither buffer nor spill rows.
    """
    local_dir = files.on_disk(rows.sparkSession, path)
    group_key = F.col(column).cast("string")
    # Fall back to Spark's writer, which supports other file systems and rejects an existing folder.
    if local_dir is None or local_dir.exists():
        named_df = rows.withColumn("name", safe_folder_name(group_key))
        sorted_df = named_df.sortWithinPartitions("name", position)
        _csv_writer(sorted_df, compress).partitionBy("name").csv(path)
        return
    options = {**_DIALECT, "header": False, "timestampNTZFormat": _TIME_FORMAT}
    runs_df = rows if ascending else rows.sortWithinPartitions(column, position)
    records_df = runs_df.select(
        group_key.cast("binary").alias("group"),
        F.col(position).cast("double").alias("position"),
        concat(to_csv(struct("*"), options), lit("\n")).alias("record"),
    )
    csv.writer(header := io.StringIO(), lineterminator="\n").writerow(rows.columns)
    rows_per_file = _GZIP["maxRecordsPerFile"] if compress else MAX_ROWS_PER_CSV
    write_groups(
        records_df, local_dir, header.getvalue().encode(), rows_per_file, compress
    )


def partition_path(path: str, column: str) -> Column:
    """Return the subfolder of ``path`` that ``write_partitioned_csv`` writes each row to."""
    return concat(lit(files.join(path, "name=")), safe_folder_name(F.col(column)))


def _csv_writer(rows: DataFrame, compress: bool) -> DataFrameWriter:
    return _writer(rows, compress, **_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_CSV)


def _writer(rows: DataFrame, compress: bool, **options) -> DataFrameWriter:
    writer = rows.write.options(**options, timestampNTZFormat=_TIME_FORMAT)
    return writer.options(**_GZIP) if compress else writer


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Iterable[str] | None = None,
    synonyms: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, or all CSV files under a folder, and conform the result to ``schema``.

    Columns are matched by header name, falling back to their alias in ``synonyms``. The
    ``required`` columns (all by default) must be present; other missing columns are null. Values
    that cannot be cast are null. If ``position`` is given, a column with that name is added as a
    sort key by file and record. Very large files are parsed in parallel.
    """
    files.require_exists(spark, path)
    sample_file = files.find_data_file(spark, path)
    if sample_file is None:
        return empty_dataframe(
            spark, f"{schema}, {position} long" if position else schema
        )
    target_schema = StructType.fromDDL(schema)
    header = (
        spark.read.options(**_READ_OPTIONS).csv(files.escape_glob(sample_file)).columns
    )
    col_map = {
        name: alias for name, alias in (synonyms or {}).items() if alias in header
    }
    col_map |= dict(zip(header, header, strict=True))
    missing = [name for name in required or target_schema.names if name not in col_map]
    if missing:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")
    raw_df = _cells(spark, path, header)
    raw_cols = (
        F.col(col_map[name]) if name in col_map else lit(None)
        for name in target_schema.names
    )
    col_fields = zip(raw_cols, target_schema, strict=True)
    typed_cols = [
        col.try_cast(field.dataType).alias(field.name) for col, field in col_fields
    ]
    return raw_df.select(
        *typed_cols, *([F.col("_position").alias(position)] if position else [])
    )


def read_in_file_order(
    spark: SparkSession, path: str, schema: str, position: str, **options
) -> tuple[DataFrame, int]:
    """Read CSV with a ``position`` column and return the DataFrame and its row count.

    The result is materialized in small files so that downstream work is spread across tasks.
    """
    records_df = read_csv(spark, path, schema, position=position, **options)
    return materialize_with_count(records_df, rows_per_file=ROWS_PER_CHUNK)


def _cells(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read files that share ``header`` as string columns, adding a ``_position`` column."""
    with unless_set(
        spark, _LISTING_PARALLELISM_CONF, 2 * spark.sparkContext.defaultParallelism
    ):
        unsplit_df = (
            spark.read.schema(
                StructType([StructField(name, StringType()) for name in header])
            )
            .options(**_READ_OPTIONS, recursiveFileLookup=True, enforceSchema=False)
            .csv(files.escape_glob(path))
        )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    position = _position(file_path, monotonically_increasing_id())
    total_bytes = files.total_size_bytes(spark, path)
    split_threshold = max(
        SPLIT_BYTES, total_bytes // max(spark.sparkContext.defaultParallelism, 2)
    )

    def needs_splitting(name_col: str, size_col: str) -> Column:
        return (F.col(size_col) > split_threshold) & ~F.col(name_col).endswith(
            _GZIP_SUFFIX
        )

    is_large = needs_splitting("_metadata.file_name", "_metadata.file_size")
    if total_bytes <= split_threshold or unsplit_df.filter(is_large).isEmpty():
        return unsplit_df.select("*", position)
    files_df, root = list_data_files(spark, path)
    large_files_df = files_df.filter(needs_splitting("file_path", "length"))
    split_df = _read_cells_in_blocks(large_files_df, root, header)
    return unsplit_df.filter(~is_large).select("*", position).union(split_df)


def _read_cells_in_blocks(
    files_df: DataFrame, root: str, header: list[str]
) -> DataFrame:
    blocks_df = record_blocks(files_df, root, min(RANGE_BYTES, SPLIT_BYTES))
    exploded = posexplode(csv_text.split_records("text")).alias("place", "record")
    records_df = blocks_df.select("file_path", "start", exploded).withColumn(
        "at", expr("start + place")
    )
    schema = ", ".join(f"cell{i} string" for i in range(len(header)))
    cells = from_csv("record", schema, {**_READ_OPTIONS, "header": False})
    # Spark's reader generates names for unnamed columns, so a null header cell counts as a match.
    header_matches = (
        nvl(cells[f"cell{i}"] == name, lit(True)) for i, name in enumerate(header)
    )
    header_error = raise_error(concat("file_path", lit(" has another header")))
    is_data_row = (
        when(F.col("at") > 0, True)
        .when(reduce(and_, header_matches), False)
        .otherwise(header_error)
    )
    file_path = concat(
        lit(files.join(files.qualify_path(files_df.sparkSession, root), "")),
        "file_path",
    )
    return records_df.filter(is_data_row).select(
        inline(array(cells)), _position(file_path, F.col("at"))
    )


def _position(file: Column, record_order: Column) -> Column:
    return struct(file.alias("file"), record_order.alias("record")).alias("_position")


def write_jsonl(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Write a new folder of UTF-8 JSON Lines files, including null fields in every record."""
    _writer(rows, compress, ignoreNullFields=False).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    files.require_exists(spark, path)
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(files.escape_glob(path))
    )
