"""File operations that DataFrame readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage the Spark session can access.
"""

import re
from contextlib import closing
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join((str(folder).rstrip("/"), *names))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(path))


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input is missing: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def on_disk(spark: SparkSession, path: str) -> Path | None:
    """Return a local ``Path`` if ``path`` is on a local or mounted disk, otherwise None."""
    fs, hadoop_path = resolve(spark, path)
    path_uri = fs.makeQualified(hadoop_path).toUri()
    return Path(path_uri.getPath()) if path_uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return a non-empty file at or under ``path`` that is visible to Spark readers, or None."""
    fs, hadoop_path = resolve(spark, path)
    iterator_stack = [fs.listStatusIterator(hadoop_path)]
    while iterator_stack:
        if not iterator_stack[-1].hasNext():
            iterator_stack.pop()
            continue
        status = iterator_stack[-1].next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            iterator_stack.append(fs.listStatusIterator(status.getPath()))
        elif status.getLen():
            return status.getPath().toString()
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def concatenate(
    spark: SparkSession, folder: str, path: str, head: str, tail: str, skip: int = 0
) -> None:
    """Stream the part files in ``folder`` into a new file, between ``head`` and ``tail``.

    The first ``skip`` bytes of the first non-empty part file are omitted.
    """
    (source_fs, source_dir), (target_fs, target_path) = resolve(spark, folder), resolve(
        spark, path
    )
    non_empty_files = (
        status for status in source_fs.listStatus(source_dir) if status.getLen()
    )
    with closing(target_fs.create(target_path, False)) as out_stream:
        out_stream.write(head.encode())
        for name in sorted(status.getPath().getName() for status in non_empty_files):
            if name.startswith("part-"):
                with closing(
                    source_fs.open(resolve(spark, join(folder, name))[1])
                ) as in_stream:
                    in_stream.seek(skip)
                    in_stream.transferTo(out_stream)
                skip = 0
        out_stream.write(tail.encode())


def rename_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if ``target`` exists or the rename fails."""
    fs, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(resolve(spark, source)[1], target_path):
        raise FileExistsError(target)
