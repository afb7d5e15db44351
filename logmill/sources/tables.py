"""Input table definitions and helpers for reading them from a folder of Parquet tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logmill.runtime import files
from logmill.runtime.session import enable_skew_join_optimization


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key columns.

    If ``partition_width`` is set, a store range-partitions the table by its first key column,
    which must be an integer.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partition_width: int | None = None

    def path(self, folder: str) -> str:
        """Return the table's Parquet path under ``folder``."""
        return files.join(folder, f"{self.name}.parquet")

    def extended(self, extra_columns: str) -> "Table":
        """Return a copy with extra columns, which readers using the original schema ignore."""
        return replace(self, schema=f"{self.schema}, {extra_columns}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_cols else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
                for field in StructType.fromDDL(self.schema)
            )
        )


CORPUS_LINES = Table(
    "corpus_lines",
    "source_file string, line_no long, line string",
    ("source_file", "line_no"),
)
UPLOADS = Table(
    "uploads",
    "upload_id long, job_id string, filename string, job_mode string, created_at timestamp_ntz",
    ("upload_id",),
)
UPLOAD_LINES = Table(
    "upload_lines", "upload_id long, line_no long, raw string", ("upload_id", "line_no")
)
INBOX_FILES = Table(
    "inbox_files",
    "file_id long, file_path string, arrived_at timestamp_ntz, file_bytes binary",
    ("file_id",),
)
LABELLED_EXAMPLES = Table(
    "labelled_examples",
    "example_id long, raw string, final_label string",
    ("example_id",),
)
LABEL_RULES = Table(
    "label_rules",
    "priority long, rule_id string, description string, "
    "match_any array<struct<field_name: string, needle: string>>, "
    "outcome struct<final_label: string, severity: string, owner_team: string, tags: string>",
    ("priority",),
)
# In the three memory tables, ``origin`` is optional and records where an entry came from.
TEMPLATE_MEMORY = Table(
    "template_memory",
    "model_template string, label string, origin string",
    ("model_template",),
)
CLUSTER_MEMORY = Table(
    "cluster_memory", "cluster_id long, label string, origin string", ("cluster_id",)
)
LABEL_METADATA = Table(
    "label_metadata",
    "label string, severity string, owner_team string, tags string, origin string",
    ("label",),
)
# ``takes_blank`` is optional. It flags the single cluster mined from blank text; any other
# cluster with a blank template matches no lines.
SAVED_CLUSTERS = Table(
    "saved_clusters",
    "cluster_id long, cluster_template string, cluster_size long, takes_blank boolean",
    ("cluster_id",),
)
CONFIG_FILES = Table(
    "config_files", "file_name string, kind string, json_text string", ("file_name",)
)
SUBWORD_VOCAB = Table("subword_vocab", "token_id long, piece string", ("token_id",))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` from ``folder`` with its declared schema."""
    enable_skew_join_optimization(spark)
    return spark.read.schema(table.schema).parquet(table.path(folder))


def ensure_min_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores; otherwise return it unchanged.

    Log text compresses so well that a file too small to be split can still require minutes of
    pattern matching.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_spread(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` with at least one partition per core, for expensive per-row processing."""
    return ensure_min_parallelism(read_table(spark, folder, table), *table.key)
