"""Quantize embeddings to integers so that sums and products are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

_LONG_LIMIT = 2.0**63


def quantize_vector(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Return ``floor(scale * x) + offset`` per component, or null if any is null or non-finite.

    Raises an error if a scaled component of a finite vector overflows a long, so that no vector is
    dropped silently.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        error = raise_error(
            format_string("the entry %s is too large to scale", component)
        )
        in_range = (-_LONG_LIMIT <= scaled) & (scaled < _LONG_LIMIT)
        return when(in_range, floor(scaled) + offset).otherwise(error)

    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return when(all_finite, transform(vector, quantize_component))
