"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Each text is tokenized twice, ignoring punctuation and case: verbatim, and as a template in which
numbers, names and units are typed placeholders. Document windows are joined to item windows by
hash, and an alignment counts if its placeholders are substituted consistently.

Each distinct window is indexed once, under the shortest item containing it, so a phrase shared by
many items costs no more than any other. It is also weaker evidence for any one of them: a token in
a window shared by n items has weight 1 / n. Only native Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_and,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    forall,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from logmill.llm.batches import document_key
from logmill.llm.bloom import apply_bloom_filter
from logmill.runtime.scratch import materialize, materialize_with_metrics
from logmill.runtime.sizes import join_lookup_table

NUMBER = "<NUMBER>"
NAME = "<NAME>"
UNIT = "<UNIT>"
# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".upper().split()
# Units of length, mass, volume, time, money and others: those that take a plural s, then the rest.
_COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre gallon pint
    second minute hour day week month year cent dollar euro degree volt watt joule byte
""".upper().split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l ms sec min h hr mph kph yen usd eur
    percent kb mb gb % ° $ € £ ¥
""".upper().split()
UNITS = [*_COUNTABLE_UNITS, *(f"{unit}S" for unit in _COUNTABLE_UNITS), *_OTHER_UNITS]

_LETTER = r"[\p{L}\p{M}]"
_NUMERAL = r"\p{N}++(?:[.,]\p{N}++)*+"
_UNIT_SYMBOL = r"[%°\p{Sc}]"
_TOKEN = rf"{_LETTER}++|{_NUMERAL}|{_UNIT_SYMBOL}"
# A lookahead on the first letters lets most words skip the long alternation.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({*letters}))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER_WORD = (
    rf"(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
_UNIT = rf"(?:(?i:{'|'.join(filter(str.isalpha, UNITS))})(?!{_LETTER})|{_UNIT_SYMBOL}(?!\p{{N}}))"
# One placeholder covers a multi-word number with its unit, or a multi-word name. A capitalised
# word is treated as a name in any position, since many questions start with a name.
_QUANTITY = rf"(?:\p{{Sc}} ?)?(?:{_NUMERAL}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD})*+(?: ?{_UNIT})?"
_CAPITALISED = rf"(?=\p{{Lu}}\p{{M}}*+\p{{Ll}})(?!{_NUMBER_WORD}){_LETTER}++"
_PLAIN_WORD = rf"(?=[a-z])(?!{_NUMBER_WORD}){_LETTER}++"
_PIECE = rf"{_PLAIN_WORD}|{_QUANTITY}|{_CAPITALISED}(?:[ -]{_CAPITALISED})*+|{_TOKEN}"

# Tokenization variants. Documents with no capitalised word are matched on the caseless template.
_WORDS, _TEMPLATE, _CASELESS_TEMPLATE = range(3)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    A document leaks an item if consistent matches of ``window`` tokens cover item tokens with a
    total weight of at least ``min_tokens``, or ``min_coverage`` of the item's indexed weight. A
    full copy is therefore always detected, while a question stem shared by many items flags none.
    The result has the document id, ``item_id``, ``matched_tokens``, the weighted ``coverage``, and
    ``reparameterised``: whether the item matched better with substituted values than verbatim.

    Substitutions are consistent if, within one alignment, equal item values map to equal document
    values and distinct names map to distinct names. Template windows with fewer than ``window / 2``
    literal words are ignored. An item shorter than the window, however short, must match in full.
    Items with identical words are deduplicated, keeping the smallest id.

    Null and empty texts match nothing, long texts are not truncated, and the result is empty if
    either input is. Documents with the same id and text are reported once. Other columns are
    not read.
    """
    leaks = _find_best_matches(
        docs, benchmark, id_col, text_col, window, min_tokens, min_coverage
    )
    return leaks.select(
        col("doc.id").alias(id_col),
        col("item.id").alias("item_id"),
        "best.matched_tokens",
        "best.coverage",
        (~col("best.unchanged")).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags, preserving all columns.

    Rows with null or empty text are kept, as are duplicates of uncontaminated rows.
    """
    leaks = _find_best_matches(
        docs, benchmark, id_col, text_col, window, min_tokens, min_coverage
    )
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    return keyed.join(materialize(leaks.select("doc")), "doc", "left_anti").select(
        "row.*"
    )


def _find_best_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window: int,
    min_tokens: int,
    min_coverage: float,
) -> DataFrame:
    """Return each matching ``doc`` and ``item`` with their ``best`` match across variants."""
    index, metrics = materialize_with_metrics(
        _index(benchmark, window), {"size": count("*"), "widths": collect_set("width")}
    )
    texts = docs.select(document_key(id_col, text_col), text_col).toDF("doc", "text")
    is_caseless = (col("reading") == _TEMPLATE) & ~array_contains("tokens", NAME)
    variant = when(is_caseless, _CASELESS_TEMPLATE).otherwise(col("reading"))
    tokenized = _tokenize_variants(texts, _WORDS, _TEMPLATE).withColumn(
        "reading", variant
    )
    candidates = _get_candidate_windows(tokenized, window, index, **metrics)
    unchanged = bool_and("unchanged").alias("unchanged")
    matches = _find_alignments(candidates.join(index, ["hash", "pattern"])).groupBy(
        "doc", "item", "reading", "item_weight"
    )
    return (
        _with_weighted_coverage(matches.agg(_collect_sorted_union("marks"), unchanged))
        .withColumn("coverage", col("weight") / col("item_weight"))
        .filter((col("weight") >= min_tokens) | (col("coverage") >= min_coverage))
        .groupBy("doc", "item")
        .agg(F.max(struct("coverage", "unchanged", "matched_tokens")).alias("best"))
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(upper(text), lit(_TOKEN), 0)


def _tokenize_variants(texts: DataFrame, *variants: int) -> DataFrame:
    """Expand ``text`` into one row per variant (``reading``), with ``tokens`` and ``values``."""

    def build_struct(variant: int) -> Column:
        raw = col(f"pieces{variant}")
        tokens, values = (
            (raw, array()) if variant == _WORDS else (_to_template_tokens(raw), raw)
        )
        fields = {"reading": lit(variant), "tokens": tokens, "values": values}
        return struct(*(field.alias(name) for name, field in fields.items()))

    pieces = {
        _WORDS: _words("text"),
        _TEMPLATE: regexp_extract_all("text", lit(_PIECE), 0),
        _CASELESS_TEMPLATE: regexp_extract_all(upper("text"), lit(_PIECE), 0),
    }
    df = texts.withColumns(
        {f"pieces{variant}": pieces[variant] for variant in variants}
    )
    return df.select(
        *texts.drop("text").columns, inline(array(*map(build_struct, variants)))
    )


def _to_template_tokens(pieces: Column) -> Column:
    """Map each piece to a placeholder or uppercase it. Most are plain words and skip the regexes."""

    def classify_by_pattern(piece: Column) -> Column:
        is_plain = (
            (piece >= "a") & (piece < "{") & ~piece.contains(" ") & ~piece.contains("-")
        )
        return (
            when(is_plain, upper(piece))
            .when(piece.rlike(f"^{_CAPITALISED}"), NAME)
            .when(piece.rlike(r"[ \p{N}-]"), NUMBER)
            .otherwise(upper(piece))
        )

    def classify_by_lookup(word: Column) -> Column:
        placeholder = when(word.isin(UNITS), UNIT).otherwise(NUMBER)
        return when(word.isin(*NUMBER_WORDS, *UNITS), placeholder).otherwise(word)

    return transform(transform(pieces, classify_by_pattern), classify_by_lookup)


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _explode_window_positions(tokenized: DataFrame) -> DataFrame:
    """Emit one row per window of ``width`` tokens, with its 1-based start in ``place``."""
    last_start = F.size("tokens") - col("width") + 1
    positions = explode(when(last_start >= 1, sequence(lit(1), last_start)))
    return tokenized.withColumn("place", positions).withColumn("hash", _window_hash())


def _window_hash() -> Column:
    return xxhash64("reading", F.slice("tokens", "place", "width"))


def _slice_to_window(df: DataFrame) -> DataFrame:
    slices = {name: F.slice(name, "place", "width") for name in ("tokens", "values")}
    return df.withColumns(slices).withColumnRenamed("tokens", "pattern")


def _index(benchmark: DataFrame, window: int) -> DataFrame:
    """Index the windows assigned to each item. An item assigned none is indexed in full."""
    first = F.min(struct("item_id", "text")).alias("first")
    deduplicated = benchmark.groupBy(_words("text")).agg(first).select("first.*")
    texts = deduplicated.select(document_key("item_id", "text").alias("item"), "text")
    items = materialize(
        _tokenize_variants(texts, _WORDS, _TEMPLATE, _CASELESS_TEMPLATE)
    )
    items = items.withColumn("width", F.size("tokens")).filter("width > 0")
    # Among items sharing a template, the one with the most distinct values rejects fewest copies.
    priority = struct("width", -F.size(array_distinct("values")), "item")
    capped = items.withColumns(
        {"claim": priority, "width": least("width", lit(window))}
    )
    windows = _slice_to_window(_explode_window_positions(capped))
    owners = windows.groupBy("hash", "pattern").agg(
        F.min("claim")["item"].alias("item"), F.count_distinct("item").alias("holders")
    )
    assigned = materialize(
        join_lookup_table(windows, owners, ["hash", "pattern", "item"], "inner")
    )
    unindexed = items.filter(col("reading") == _WORDS).join(
        assigned, ["item", "reading"], "anti"
    )
    full_items = _slice_to_window(_explode_window_positions(unindexed)).withColumn(
        "holders", lit(1)
    )

    positions = sequence("place", col("place") + col("width") - 1)
    covered_tokens = transform(
        positions, lambda pos: struct(pos.alias("place"), "holders")
    )
    entries = (
        assigned.drop("claim")
        .unionByName(full_items)
        .withColumn("marks", covered_tokens)
    )
    totals = _with_weighted_coverage(
        entries.groupBy("item", "reading").agg(_collect_sorted_union("marks"))
    )
    num_literals = F.size(F.filter("pattern", lambda token: ~_is_placeholder(token)))
    return (
        entries.filter((col("reading") == _WORDS) | (2 * num_literals >= window))
        .join(totals.select("item", "reading", "weight"), ["item", "reading"])
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("place", "values", "weight")}
        )
    )


def _get_candidate_windows(
    tokenized: DataFrame, window: int, index: DataFrame, size: int, widths: list[int]
) -> DataFrame:
    """Prefilter document windows with a Bloom filter of the index to reduce shuffle size.

    Adjacent windows share most of their tokens, so one probe of the shared tokens can prune them
    all. An item indexed in full starts with a regular window and needs no extra probe.
    """
    stride = expr("int(width div 3) + 1")

    def build_probes(df: DataFrame, start: Column, step: Column) -> DataFrame:
        length = col("width") - stride + 1
        last_start = F.size("tokens") - length + 1
        positions = when(last_start >= start, sequence(start, last_start, step))
        probes = df.withColumn("probe", explode(positions))
        return probes.withColumn(
            "hash", xxhash64("reading", F.slice("tokens", "probe", length))
        )

    regular_widths = lit([width for width in widths if width <= window] or [window])
    full_widths = lit([window, *(width for width in widths if width > window)])
    regular_index = index.filter(col("width") <= window).withColumnRenamed(
        "pattern", "tokens"
    )
    doc_probes = build_probes(
        tokenized.withColumn("width", explode(regular_widths)), stride, stride
    )
    may_start_item = (col("reading") == _WORDS) & (col("width") == window)
    windows = (
        apply_bloom_filter(
            doc_probes, build_probes(regular_index, lit(1), lit(1)), "hash", size
        )
        .withColumn("place", explode(sequence(col("probe") - stride + 1, "probe")))
        .withColumn(
            "width",
            explode(when(may_start_item, full_widths).otherwise(array("width"))),
        )
        .filter(col("place") + col("width") - 1 <= F.size("tokens"))
        .withColumn("hash", _window_hash())
    )
    candidates = apply_bloom_filter(windows, index, "hash", size)
    return _slice_to_window(candidates).select(
        "doc", "place", "hash", "pattern", "values"
    )


def _find_alignments(hits: DataFrame) -> DataFrame:
    """Return the covered tokens (``marks``) of each consistent document-to-item alignment.

    An alignment is at most as large as its item.
    """
    zipped = arrays_zip("pattern", "item_values", "values")
    with_slots = hits.withColumn(
        "slots", F.filter(zipped, lambda slot: _is_placeholder(slot["pattern"]))
    )
    offset = col("place") - col("item_place")
    alignments = with_slots.groupBy(
        "doc", "item", "reading", "item_weight", offset
    ).agg(_collect_sorted_union("marks"), _collect_sorted_union("slots"))

    def is_consistent(name_part: int | None) -> Column:
        """Check substitutions, comparing names in full (None) or by first (1) or last (-1) word."""

        def count_distinct(slots: Column, *fields: str) -> Column:
            return F.size(
                array_distinct(transform(slots, lambda slot: to_key(slot, fields)))
            )

        def to_key(slot: Column, fields: tuple[str, ...]) -> Column:
            return array(
                slot.pattern, *(normalize(slot.pattern, slot[f]) for f in fields)
            )

        def normalize(placeholder: Column, value: Column) -> Column:
            name = substring_index(value, " ", name_part) if name_part else value
            return upper(when(placeholder == NAME, name).otherwise(value))

        slots = col("slots")
        names = F.filter("slots", lambda slot: slot["pattern"] == NAME)
        pair = ("item_values", "values")
        single_valued = count_distinct(slots, *pair) == count_distinct(
            slots, "item_values"
        )
        return single_valued & (
            count_distinct(names, *pair) == count_distinct(names, "values")
        )

    unchanged = forall(
        "slots", lambda slot: upper(slot.item_values) == upper(slot.values)
    )
    valid_alignments = alignments.filter(
        is_consistent(None) | is_consistent(1) | is_consistent(-1)
    )
    return valid_alignments.withColumn("unchanged", unchanged)


def _collect_sorted_union(array_col: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col)))).alias(array_col)


def _with_weighted_coverage(df: DataFrame) -> DataFrame:
    """Add the token count and ``weight`` of sorted ``marks``, using each token's rarest window."""
    rarest = expr(
        "filter(marks, (mark, at) -> at = 0 OR mark.place != marks[at - 1].place)"
    )
    weight = aggregate(rarest, lit(0.0), lambda acc, mark: acc + 1 / mark.holders)
    return df.withColumns({"matched_tokens": F.size(rarest), "weight": weight})
