"""Label values and the placeholders used for unresolved labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    isnotnull,
    split,
    transform,
)

from logmill.functions.text import WHITESPACE, strip

UNKNOWN = "unknown"
UNLABELED = "unlabeled"
NO_CLUSTER = -1

# Label metadata fields and their defaults for lines without metadata.
METADATA_DEFAULTS = {"severity": "info", "owner_team": UNKNOWN, "tags": ""}

HIGH_SEVERITY = "high"

# Label memory types.
TEMPLATE = "template"
CLUSTER = "cluster"
METADATA = "metadata"
KINDS = (TEMPLATE, CLUSTER, METADATA)


def resolved(label: str) -> Column:
    """Return the stripped ``label`` column, or null if it is blank or a placeholder."""
    stripped = f"btrim({label}, '{WHITESPACE}')"
    return expr(f"if({stripped} IN ('', '{UNKNOWN}', '{UNLABELED}'), NULL, {stripped})")


def is_resolved(label: str) -> Column:
    """Return true if the ``label`` column is not null, blank or a placeholder."""
    return isnotnull(resolved(label))


def parse_tags(tags: Column | str) -> Column:
    """Parse a comma-separated list into distinct, stripped, non-empty tags."""
    stripped_tags = transform(split(tags, ","), lambda tag: strip(tag))
    return array_distinct(array_remove(stripped_tags, ""))
