"""Finding very many substrings at once, by a native join on q-grams.

Each needle is indexed under one of its grams, the one that fewest other needles have. A text joins
each of its own grams to the index, and the rare hits are checked in place. So the work per text
grows with its length, and not with the number of needles. Grams are bytes of UTF-8, in which one
text contains another exactly if it does so in characters.
"""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from logmill.runtime.scratch import materialize, materialize_with_metrics
from logmill.runtime.sizes import join_lookup_table

# A needle is indexed by the longest of these grams that it has.
_GRAM_SIZES = (8, 3, 1)
BYTES_PER_PART = 32 << 20
_BYTES_PER_ENTRY = 96


class NGramIndex:
    """The index of a table of ``field``, non-empty ``needle`` and ``priority``.

    It is broadcast in parts of about ``bytes_per_part``, one after the other, so no gram is ever
    shuffled. ``fields`` are those of the ``known_fields`` that it tests, and None for any other.
    """

    def __init__(
        self,
        conditions: DataFrame,
        known_fields: Collection[str],
        bytes_per_part: int = BYTES_PER_PART,
    ):
        needles = conditions.groupBy(
            "field", col("needle").cast("binary").alias("needle")
        )
        size = coalesce(*(when(length("needle") >= size, size) for size in _GRAM_SIZES))
        listed = needles.agg(collect_set("priority").alias("priorities"))
        grams = _explode_ngrams(listed.withColumn("size", size), "needle", "offset")
        weight = length("needle") + 8 * F.size("priorities") + _BYTES_PER_ENTRY
        field = when(col("field").isin(*known_fields), col("field"))
        self._entries, measured = materialize_with_metrics(
            join_lookup_table(grams, grams.groupBy("gram").count(), "gram")
            .groupBy("field", "needle")
            .agg(
                F.min(struct("count", "offset", "gram", "size", "priorities")).alias(
                    "rarest"
                )
            )
            .select("field", "needle", "rarest.*"),
            {"bytes": F.sum(weight), "probes": collect_set(struct(field, "size"))},
        )
        self._parts = max(math.ceil((measured["bytes"] or 0) / bytes_per_part), 1)
        self._sizes = sorted({size for _, size in measured["probes"]})
        self.fields: set[str | None] = {field for field, _ in measured["probes"]}

    def with_matches(self, rows: DataFrame, texts: Column, name: str) -> DataFrame:
        """Add as ``name``, in rising order, each priority whose needle occurs in its field.

        ``texts`` maps the names of a row's fields to their texts. The rows are stored first.
        """
        numbered = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        fields = numbered.select("_row", explode(texts).alias("field", "text"))
        sized = fields.withColumn("text", col("text").cast("binary"))
        sized = sized.withColumn("size", explode(lit(self._sizes).cast("array<int>")))
        grams = _explode_ngrams(sized, "text", "place").drop("field", "size")

        start = col("place") - col("offset") + 1
        occurs = (start > 0) & (
            substring("text", start, length("needle")) == col("needle")
        )
        hits = []
        for number in range(self._parts):
            part = self._entries.filter(
                pmod(F.hash("needle"), lit(self._parts)) == number
            )
            found = grams.join(broadcast(part), "gram").filter(occurs)
            found = found.select("_row", explode("priorities").alias("priority"))
            hits.append(materialize(found) if self._parts > 1 else found)
        in_order = sort_array(collect_set("priority")).alias(name)
        matches = reduce(DataFrame.union, hits).groupBy("_row").agg(in_order)
        matched = join_lookup_table(numbered, matches, "_row")
        return matched.select(*rows.columns, coalesce(name, array()).alias(name))


def _explode_ngrams(rows: DataFrame, text: str, place: str) -> DataFrame:
    """A row for each ``place`` of ``text``, from 1, with the hash of its field and ``gram``."""
    last = length(text) - col("size") + 1
    placed = rows.withColumn(place, explode(when(last > 0, sequence(lit(1), last))))
    gram = substring(text, col(place), col("size"))
    return placed.withColumn("gram", xxhash64("field", gram))
