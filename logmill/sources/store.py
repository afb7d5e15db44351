"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes its changes to a unique folder and then publishes a small manifest that references
them. Readers resolve files through the manifests, so they see all of a version or none of it, and
never read an interrupted job's uncommitted files. Nothing is overwritten or deleted, so every
earlier version stays readable. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from logmill.runtime import files
from logmill.runtime.scratch import run_concurrently
from logmill.sources.tables import Table, empty_dataframe

APPEND = "append"
UPSERT = "upsert"
SNAPSHOT = "snapshot"

MAX_LAYERS = 32
# Below this many new manifests, they are read one by one; otherwise a Spark job reads them.
_FEW_MANIFESTS = 64
_PARTITION = "key_range"


@dataclass(frozen=True)
class Version:
    """A manifest recording a version's data folder and the write mode of each of its tables.

    ``notes`` holds store-level metadata. Each entry applies until a later version overrides it.
    """

    number: int
    folder: str
    tables: dict[str, str]
    tag: str | None = None
    notes: dict[str, str] = field(default_factory=dict)


class Store:
    """The versioned tables stored under ``root``.

    ``base`` is a read-only folder of plain Parquet tables holding the state before the first
    version. A table that exists in neither location is read as empty.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = str(root)
        self.base = base
        self._versions: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        if files.exists(
            self.spark, self._manifest(len(self._versions) + _FEW_MANIFESTS)
        ):
            manifests_df = self.spark.read.text(
                files.escape_glob(files.join(self.root, "versions"))
            )
            published = (
                Version(**json.loads(row.value)) for row in manifests_df.collect()
            )
            self._versions = sorted(published, key=lambda version: version.number)
        while files.exists(self.spark, path := self._manifest(len(self._versions) + 1)):
            self._versions.append(
                Version(**json.loads(files.read_text(self.spark, path)))
            )
        return list(self._versions)

    def tagged(self, tag: str) -> Version | None:
        """Return the version published with ``tag``, if any. Jobs use tags to detect replays."""
        return next(
            (version for version in self.versions() if version.tag == tag), None
        )

    def note(self, name: str) -> str | None:
        """Return the latest value of the metadata entry ``name``, if any."""
        values = (
            version.notes[name]
            for version in self.versions()[::-1]
            if name in version.notes
        )
        return next(values, None)

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written, even if it is empty."""
        return bool(self._layers(table))

    def read(self, table: Table, as_of: int | None = None) -> DataFrame:
        """Read ``table`` at the latest version, or at version ``as_of``."""
        return self._merged(table, self._layers(table, as_of))

    def read_range(self, table: Table, lowest: int, highest: int) -> DataFrame:
        """Read rows of a partitioned table whose first key column is in the inclusive range."""
        width = table.partition_width
        partition_filter = col(_PARTITION).between(lowest // width, highest // width)
        predicate = partition_filter & col(table.key[0]).between(lowest, highest)
        return self._merged(table, self._layers(table), predicate)

    def read_changes(self, table: Table, version: Version) -> DataFrame:
        """Read the rows that ``version`` wrote to ``table``."""
        has_changes = table.name in version.tables
        return self._merged(
            table, {self.path(version, table.name): APPEND} if has_changes else {}
        )

    def path(self, version: Version, name: str) -> str:
        """Return the data path that ``version`` uses for the table or export ``name``."""
        return files.join(self.root, "data", name, f"written_by={version.folder}")

    def begin(self, tag: str | None = None) -> Version:
        """Start the next version. Its writes are not visible until ``publish`` is called."""
        number = len(self.versions()) + 1
        return Version(number, f"{number:08d}-{uuid.uuid4().hex}", {}, tag)

    def write(
        self,
        version: Version,
        append: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
        snapshot: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Append rows, upsert rows by key, or replace whole tables in an unpublished version."""
        writes = []
        for mode, changes in ((APPEND, append), (UPSERT, upsert), (SNAPSHOT, snapshot)):
            for table, df in (changes or {}).items():
                versioned_df = table.conform(df).withColumn(
                    "_version", lit(version.number)
                )
                writes.append(
                    partial(_save, versioned_df, table, self.path(version, table.name))
                )
                version.tables[table.name] = mode
        run_concurrently(self.spark, *writes)

    def publish(self, version: Version) -> None:
        """Make a version visible. Fails if another writer has published since ``begin``."""
        staging_path = self.path(version, "manifests")
        files.create_text(self.spark, staging_path, json.dumps(asdict(version)))
        files.rename_to_new(self.spark, staging_path, self._manifest(version.number))

    def commit(
        self,
        tag: str | None = None,
        notes: Mapping[str, str] | None = None,
        **changes: Mapping[Table, DataFrame],
    ) -> Version:
        """Run ``begin``, ``write`` and ``publish``, and return the new version."""
        version = self.begin(tag)
        version.notes.update(notes or {})
        self.write(version, **changes)
        self.publish(version)
        return version

    def compact(self, *tables: Table, max_layers: int = MAX_LAYERS) -> None:
        """Write a new snapshot of each table that has more than ``max_layers`` layers."""
        fragmented_tables = [
            table for table in tables if len(self._layers(table)) > max_layers
        ]
        if fragmented_tables:
            self.commit(
                snapshot={table: self.read(table) for table in fragmented_tables}
            )

    def _merged(
        self, table: Table, layers: Mapping[str, str], predicate: Column | str = "true"
    ) -> DataFrame:
        def read_layers(paths: list[str], schema: str) -> DataFrame:
            if not table.partition_width:
                return self.spark.read.schema(schema).parquet(*paths)
            reader = self.spark.read.schema(
                f"{schema}, written_by string, {_PARTITION} long"
            )
            reader = reader.option(
                "basePath", files.join(self.root, "data", table.name)
            )
            return (
                reader.parquet(*paths).filter(predicate).drop("written_by", _PARTITION)
            )

        if not (paths := list(layers)):
            return empty_dataframe(self.spark, table.schema)
        upsert_indices = [
            i for i, path in enumerate(paths) if i and layers[path] == UPSERT
        ]
        base_df = read_layers(
            paths[: min(upsert_indices, default=len(paths))], table.schema
        )
        if not upsert_indices:
            return base_df
        # Only layers from the first upsert onward are shuffled; they are usually the smaller part.
        latest_first = Window.partitionBy(*table.key).orderBy(desc("_version"))
        versioned_table = (
            table if "_version" in base_df.columns else table.extended("_version int")
        )
        updates_df = read_layers(paths[upsert_indices[0] :], versioned_table.schema)
        latest_df = updates_df.withColumn(
            "_age", row_number().over(latest_first)
        ).filter("_age = 1")
        unchanged_df = base_df.join(updates_df, list(table.key), "left_anti")
        return latest_df.select(base_df.columns).unionByName(unchanged_df)

    def _manifest(self, number: int) -> str:
        return files.join(self.root, "versions", f"{number:08d}.json")

    def _layers(self, table: Table, as_of: int | None = None) -> dict[str, str]:
        """Map each folder that makes up ``table`` to its write mode, oldest first."""
        layers = {}
        if self.base and files.exists(self.spark, table.path(self.base)):
            layers[table.path(self.base)] = SNAPSHOT
        for version in self.versions()[:as_of]:
            if mode := version.tables.get(table.name):
                if mode == SNAPSHOT:
                    layers.clear()
                layers[self.path(version, table.name)] = mode
        return layers


def _save(rows: DataFrame, table: Table, path: str) -> None:
    if not (width := table.partition_width):
        rows.write.parquet(path)
        return
    key = table.key[0]
    partitioned_df = rows.withColumn(
        _PARTITION, expr(f"{key} div {width} - int({key} % {width} < 0)")
    )
    # Without rebalancing, every task would write a separate file to every partition.
    partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
    partitioned_df.sortWithinPartitions(_PARTITION, *table.key).write.partitionBy(
        _PARTITION
    ).parquet(path)
