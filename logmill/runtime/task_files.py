"""File access from Spark tasks using Arrow file systems.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and fail on names
containing a colon. Arrow supports local and mounted folders, HDFS, S3, GCS and Azure.
"""

import errno
import os
import posixpath
import re
import stat
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from logmill.runtime import files
from logmill.runtime.scratch import table_path

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Escape sequence for a non-UTF-8 byte, or for a backslash that could be mistaken for an escape.
_ESCAPE = re.compile(rb"\\x([89a-f][0-9a-f]|5c)")


def decode_file_name(name: bytes) -> str:
    """Decode a file name, escaping non-UTF-8 bytes so ``encode_file_name`` can restore them."""
    return _ESCAPE.sub(rb"\\x5cx\1", name).decode(errors="backslashreplace")


def encode_file_name(name: str) -> bytes:
    """Restore the original bytes of a name returned by ``decode_file_name``."""
    return _ESCAPE.sub(lambda match: bytes([int(match[1], 16)]), name.encode())


class FileEntry(NamedTuple):
    """A path with its modification time in microseconds and size. Both are None if unvisited."""

    path: str
    changed: int | None = None
    length: int | None = None


class _RawPath(bytes):
    """A bytes path that Arrow passes through without decoding."""

    def __fspath__(self) -> bytes:
        return bytes(self)


class Folder:
    """A picklable folder reference for tasks. Paths are escaped as in ``decode_file_name``."""

    def __init__(self, uri: str):
        self.uri = uri
        self._opened: tuple[FileSystem, str] | None = None

    def __reduce__(self) -> tuple:
        return Folder, (self.uri,)

    def open(self) -> tuple[FileSystem, str]:
        """Return the file system and the folder's path within it."""
        fs, root = self._opened = self._opened or FileSystem.from_uri(self.uri)
        return fs, root.rstrip("/")

    def read(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.open()[0].open_input_file(self._full(path))

    def holds(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        return (
            self.open()[0].get_file_info([self._full(path)])[0].type
            != FileType.NotFound
        )

    def move(self, path: str, target: "Folder") -> None:
        """Move a file to the same relative path under ``target``, on the same file system."""
        self.open()[0].move(self._full(path), target._full(path))

    def look_at(self, path: str, into_folders: bool) -> Iterator[FileEntry]:
        """Yield the file at ``path``, or the folder's entries if ``into_folders`` is set.

        Symlinks to folders are not followed. Listings of local or mounted folders are streamed,
        and their file names may contain arbitrary bytes.
        """
        (fs, root), full_path = self.open(), bytes(self._full(path))
        if not isinstance(fs, LocalFileSystem):
            selector = FileSelector(full_path.decode(), allow_not_found=True)
            for info in fs.get_file_info(selector) if into_folders else ():
                metadata = (
                    ((info.mtime_ns or 0) // 1000, info.size) if info.is_file else ()
                )
                yield FileEntry(
                    decode_file_name(info.path[len(root) :].lstrip("/").encode()),
                    *metadata,
                )
            return
        try:
            status = os.stat(full_path)
        except OSError as error:
            if error.errno in (errno.ENOENT, errno.ELOOP):
                return
            raise
        if stat.S_ISREG(status.st_mode):
            yield FileEntry(path, status.st_mtime_ns // 1000, status.st_size)
        elif (
            into_folders
            and stat.S_ISDIR(status.st_mode)
            and not os.path.islink(full_path)
        ):
            with suppress(FileNotFoundError), os.scandir(full_path) as entries:
                yield from (
                    FileEntry(posixpath.join(path, decode_file_name(entry.name)))
                    for entry in entries
                )

    def _full(self, path: str) -> _RawPath:
        return _RawPath(f"{self.open()[1]}/".encode() + encode_file_name(path))


@dataclass(frozen=True)
class SideTable:
    """A side input for every task: serialized with the task if small, else read from storage."""

    content: pa.Table | Folder
    part_rows: int

    @property
    def is_one_part(self) -> bool:
        """Whether the entire table is held in memory."""
        return isinstance(self.content, pa.Table)

    def parts(self) -> Iterator[pa.Table | pa.RecordBatch]:
        """Yield the table in batches of at most ``part_rows`` rows."""
        if self.is_one_part:
            yield self.content
        else:
            fs, root = self.content.open()
            yield from ds.dataset(root, filesystem=fs).to_batches(
                batch_size=self.part_rows
            )


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a ``Folder`` using the session's file system configuration."""
    scheme, _, rest = files.uri(spark, path).partition(":")
    return Folder(f"{_SCHEMES.get(scheme, scheme)}:{rest}")


def build_side_table(df: DataFrame, part_rows: int) -> SideTable:
    """Collect ``df`` as a side table, or write it to Parquet if it exceeds ``part_rows`` rows."""
    head = df.limit(part_rows + 1).toArrow()
    if len(head) <= part_rows:
        return SideTable(head, part_rows)
    df.write.parquet(path := table_path(df.sparkSession))
    return SideTable(resolve_folder(df.sparkSession, path), part_rows)
