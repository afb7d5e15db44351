"""Helpers for parsing file paths and building safe folder names."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    lit,
    md5,
    regexp_replace,
    right,
    substring_index,
    when,
)

_MAX_FOLDER_NAME_LENGTH = 120
_UNSAFE_CHAR = r"[^\w.-]"


def parent_folder(path: Column | str) -> Column:
    """Return the name of a file's parent folder, or an empty string for a top-level file."""
    return substring_index(substring_index(concat(lit("/"), path), "/", -2), "/", 1)


def log_stem(path: Column | str) -> Column:
    """Return a log file's base name without the ``.log`` or ``.log.gz`` extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.log(\.gz)?\z", "")


def has_suffix(path: Column | str, *suffixes: str, ignore_case: bool = False) -> Column:
    """Return true if ``path`` ends with one of ``suffixes``."""
    suffix_pattern = "|".join(rf"\Q{suffix}\E" for suffix in suffixes)
    tail = right(path, lit(max(map(len, suffixes))))
    return tail.rlike(rf"(?{'i' if ignore_case else ''}:{suffix_pattern})\z")


def safe_folder_name(value: Column) -> Column:
    """Return a partition folder name for ``value`` that is safe on any file system.

    Safe names are unchanged. Others are sanitized, truncated and suffixed with a hash to prevent
    collisions between different values.
    """
    sanitized = left(
        regexp_replace(value, _UNSAFE_CHAR, "_"), lit(_MAX_FOLDER_NAME_LENGTH)
    )
    with_digest = concat_ws("~", sanitized, md5(value))
    return when((sanitized == value) & (value != ""), value).otherwise(with_digest)


def safe_folder_name_py(value: bytes | None) -> str:
    """Compute ``safe_folder_name`` for one UTF-8 value, for tasks that need it once per group."""
    if value is None:
        return ""
    text = value.decode(errors="replace")
    sanitized = re.sub(_UNSAFE_CHAR, "_", text, flags=re.ASCII)[
        :_MAX_FOLDER_NAME_LENGTH
    ]
    digest = hashlib.md5(value, usedforsecurity=False).hexdigest()
    return text if text and sanitized == text else f"{sanitized}~{digest}"
