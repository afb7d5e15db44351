"""Match large sets of substring conditions on streams, where matching must be done row by row."""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logmill.runtime.task_files import SideTable


def matching_priorities(conditions: SideTable, field_map: Column) -> Column:
    """Return each ``priority`` whose ``needle`` occurs in its ``field``, in ascending order.

    ``field_map`` maps field names to lowercased text. Each task holds the Aho-Corasick automata for
    only one part of the conditions table at a time.
    """

    @arrow_udf("array<long>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_automata = (
            list(map(_build_automata, conditions.parts()))
            if conditions.is_one_part
            else None
        )
        for batch in batches:
            rows = batch.to_pylist()
            matches: list[set[int]] = [set() for _ in rows]
            for automata in cached_automata or map(_build_automata, conditions.parts()):
                for row_matches, fields in zip(matches, rows, strict=True):
                    for field, text in fields:
                        if text and field in automata:
                            row_matches.update(
                                *(
                                    priorities
                                    for _, priorities in automata[field].iter(text)
                                )
                            )
            yield pa.array(map(sorted, matches), pa.list_(pa.int64()))

    return match(field_map)


def _build_automata(
    conditions: pa.Table | pa.RecordBatch,
) -> dict[str, ahocorasick.Automaton]:
    automata: dict[str, ahocorasick.Automaton] = defaultdict(ahocorasick.Automaton)
    columns = conditions.select(["field", "needle", "priority"]).to_pydict()
    for field, needle, priority in zip(*columns.values(), strict=True):
        if needle not in automata[field]:
            automata[field].add_word(needle, [])
        automata[field].get(needle).append(priority)
    for automaton in automata.values():
        automaton.make_automaton()
    return automata
