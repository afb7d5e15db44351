"""Test benchmark leak detection, including changed values and casing. All items are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from logmill.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market every morning and carries {y} baskets back to {b} "
    "before the rain, so how far does {a} walk if the market is {x} {unit} away from home?"
)
ORIGINAL_VALUES = {"a": "Nadia", "b": "Omar", "x": "3.5", "y": "4", "unit": "km"}
QUESTION = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
ALTERNATE_VALUES = {"a": "Li", "b": "Émile", "x": "ten", "y": "1,000", "unit": "miles"}
MULTIWORD_VALUES = {
    "a": "Mary Ann",
    "b": "Jean-Luc",
    "x": "twenty-one",
    "y": "two hundred",
    "unit": "m",
}
SHOP_TEMPLATE = (
    "{} buys a pen for {} and gives it to {}. How much money was spent on that pen?"
)
SHORT_QUESTION = "why is the straße wet at dawn?"
NUMBERS = "1 2 3 4 5 6 7"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "yes"),
    (6, NUMBERS),
]
BENCHMARK_ITEMS += [
    (7, SHOP_TEMPLATE.format("Tom", "$3", "Sara")),
    (8, SHORT_QUESTION.upper()),
]
CASES = {
    "verbatim": (QUESTION, (1, False)),
    "upper case": (QUESTION.upper(), (1, False)),
    "lower case": (QUESTION.lower(), (1, False)),
    "title case": (QUESTION.title(), (1, False)),
    "other punctuation": (QUESTION.replace(" ", " |\n"), (1, False)),
    "half of it": (QUESTION[:100], (1, False)),
    "one word changed": (QUESTION.replace("rain", "snow"), (1, False)),
    "other values": (QUESTION_TEMPLATE.format(**ALTERNATE_VALUES), (1, True)),
    "short item": (SHORT_QUESTION.upper(), (2, False)),
    "all slots, word for word": (NUMBERS, (6, False)),
    "all slots, other values": ("7 6 5 4 3 2 1", None),
    "one name becomes two": (
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES).replace("Li", "Ana", 1),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES | {"b": "Li"}),
        None,
    ),
    "one number becomes two": (
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES).replace("ten", "9", 1),
        None,
    ),
    "inconsistent, but mostly word for word": (
        QUESTION.replace("Nadia", "Li", 1),
        (1, False),
    ),
    "a common phrase": ("before the rain, so how far does Ana walk", None),
    "an item of one word": ("Yes!", (5, False)),
    "clean": ("yesterday", None),
    "values of several words": (
        QUESTION_TEMPLATE.format(**MULTIWORD_VALUES),
        (1, True),
    ),
    "a surname only at first": (
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES).replace("Li", "Li Wei", 1),
        (1, True),
    ),
    "a sign becomes a word": (
        SHOP_TEMPLATE.format("Mary Ann", "9 dollars", "John Smith"),
        (7, True),
    ),
}


@pytest.fixture
def benchmark(spark):
    return make_documents_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_classifies_each_copy_variant(spark, benchmark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"{random_prose(rng, 40_000 if doc_id == 0 else 30)} {text} {random_prose(rng, 5)}",
        )
        for doc_id, (text, _) in enumerate(CASES.values())
    ]
    leaks = find_leaks(
        make_documents_df(spark, [*rows, rows[1], *EDGE_CASE_ROWS]), benchmark
    ).collect()
    actual = [
        (list(CASES)[row.doc_id], (row.item_id, row.reparameterised)) for row in leaks
    ]
    assert sorted(actual) == sorted(
        (name, leak) for name, (_, leak) in CASES.items() if leak
    )
    assert {row.coverage for row in leaks if row.doc_id < 5} == {1.0}


def test_prefix_shared_by_many_items_is_not_a_leak(spark):
    rng = random.Random(0)
    prefix = (
        "which of the following statements is the best account of the passage above"
    )
    items = [(item_id, f"{prefix} {random_prose(rng, 4)}") for item_id in range(300)]
    docs = [
        (doc_id, f"{prefix} {random_prose(rng, 9, 'xyz')}") for doc_id in range(300)
    ]
    docs += [(300 + item_id, text) for item_id, text in items]
    leaks_df = find_leaks(
        make_documents_df(spark, docs),
        make_documents_df(spark, items, "item_id long, text string"),
    )
    assert to_sorted_tuples(leaks_df.select("doc_id", "item_id")) == to_sorted_tuples(
        [(300 + n, n) for n in range(300)]
    )


PLACEHOLDER_VALUES = {
    "<NAME>": ["Ana", "Bo", "Mary Jo"],
    "<NUMBER>": ["3", "$4", "forty-two", "7.5 km"],
    "<UNIT>": ["miles", "kg"],
}
PLACEHOLDER_BY_VALUE = {
    value: kind for kind, values in PLACEHOLDER_VALUES.items() for value in values
}


def reference_tokenizations(pieces):
    """Return three lists of (token, value) pairs: verbatim, masked, and masked except for names."""

    def split_words(piece):
        return [
            (word, None)
            for word in piece.upper().replace("$", "$-").replace("-", " ").split()
        ]

    def tokenize(*placeholders):
        piece_tokens = (
            (
                [(PLACEHOLDER_BY_VALUE[p], p)]
                if PLACEHOLDER_BY_VALUE.get(p) in placeholders
                else split_words(p)
            )
            for p in pieces
        )
        return [token for tokens in piece_tokens for token in tokens]

    return [tokenize(), tokenize(*PLACEHOLDER_VALUES), tokenize("<NUMBER>", "<UNIT>")]


def reference_index(items, window):
    """Map each item and tokenization variant to the n-grams assigned to it.

    Each entry holds the n-gram's position, its tokens and the number of items containing it.
    """
    postings = defaultdict(list)
    index = defaultdict(list)
    for item_id, pieces in enumerate(items):
        for variant, tokens in enumerate(reference_tokenizations(pieces)):
            distinct_count = (
                len({value or token for token, value in tokens}) if variant else 0
            )
            for position in range(max(len(tokens) - window, 0) + 1):
                ngram = tokens[position : position + window]
                posting = (
                    (len(tokens), -distinct_count, item_id),
                    variant,
                    position,
                    ngram,
                )
                postings[variant, *(token for token, _ in ngram)].append(posting)
    for candidates in postings.values():
        item_count = len({priority[-1] for priority, *_ in candidates})
        for priority, variant, position, ngram in candidates:
            if priority[-1] == min(candidates)[0][-1]:
                index[priority[-1], variant].append((position, ngram, item_count))
    for item_id, pieces in enumerate(items):
        index.setdefault((item_id, 0), [(0, reference_tokenizations(pieces)[0], 1)])
    return index


def reference_leaks(docs, items, window, min_tokens, min_coverage):
    def sum_token_weights(entries):
        covered = sorted(
            (-n, position + i)
            for position, ngram, n in entries
            for i in range(len(ngram))
        )
        return sum(
            -1 / negated_count
            for _, negated_count in sorted({i: n for n, i in covered}.items())
        )

    def is_consistent(pairs):
        names = {pair for pair in pairs if PLACEHOLDER_BY_VALUE[pair[0]] == "<NAME>"}
        return len(pairs) == len(dict(pairs)) and len(names) == len(
            {new for _, new in names}
        )

    for (item_id, variant), entries in reference_index(items, window).items():
        for doc_id, tokens in enumerate(
            reference_tokenizations(pieces)[variant > 0] for pieces in docs
        ):
            hits, substitutions = defaultdict(list), defaultdict(set)
            is_comparable = variant in (0, 1 if "<NAME>" in dict(tokens) else 2)
            for position, ngram, item_count in entries * is_comparable:
                is_informative = (
                    not variant
                    or 2 * sum(value is None for _, value in ngram) >= window
                )
                for doc_position in range(
                    len(tokens) - len(ngram) + 1 if is_informative else 0
                ):
                    pairs = list(zip(ngram, tokens[doc_position:], strict=False))
                    if all(old[0] == new[0] for old, new in pairs):
                        hits[doc_position - position].append(
                            (position, ngram, item_count)
                        )
                        substitutions[doc_position - position] |= {
                            (old[1], new[1]) for old, new in pairs if old[1]
                        }
            matched_weight = sum_token_weights(
                hit
                for offset in hits
                if is_consistent(substitutions[offset])
                for hit in hits[offset]
            )
            if (
                matched_weight >= min_tokens
                or matched_weight / sum_token_weights(entries) >= min_coverage
            ):
                yield doc_id, item_id


def test_leaks_match_reference_on_random_templates(spark):
    rng = random.Random(4)

    def sample_pieces(count):
        return rng.choices(
            [*PLACEHOLDER_BY_VALUE, *"of to in by at on up as if so".split() * 2],
            k=count,
        )

    def substitute_values(item):
        replacements = {
            value: rng.choice(PLACEHOLDER_VALUES[kind])
            for value, kind in PLACEHOLDER_BY_VALUE.items()
        }
        return [
            replacements.get(piece, piece) if rng.random() < 0.9 else piece
            for piece in item
        ]

    middle = sample_pieces(5)
    prefixes = [sample_pieces(3), sample_pieces(3)]
    suffixes = [sample_pieces(3), sample_pieces(3)]
    items = [sample_pieces(rng.randint(2, 14)) for _ in range(25)]
    items += [prefix + middle + suffix for prefix in prefixes for suffix in suffixes]
    items += [["x", *substitute_values(item)] for item in items[:5]]
    copies = (
        rng.choice([list, substitute_values])(rng.choice(items)) for _ in range(300)
    )
    docs = [
        sample_pieces(3) + copy[rng.choice([0, 0, 3]) :] + sample_pieces(3)
        for copy in copies
    ]
    input_dfs = (
        make_documents_df(
            spark, enumerate(map(", ".join, rows)), f"{id_col} long, text string"
        )
        for id_col, rows in (("doc_id", docs), ("item_id", items))
    )
    leaks = find_leaks(*input_dfs, window=4, min_tokens=9).collect()
    assert sorted(row[:2] for row in leaks) == sorted(
        set(reference_leaks(docs, items, 4, 9, 0.7))
    )
    assert 20 < sum(row.reparameterised for row in leaks) < len(leaks) - 20


def test_drops_only_contaminated_rows_and_preserves_columns(spark, benchmark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, QUESTION), (-5, QUESTION), (-5, QUESTION)]
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark, benchmark):
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_leaks(
            make_documents_df(spark, [(1, QUESTION)]), benchmark.limit(0)
        ).collect()
        == []
    )


def test_plans_have_no_python_udfs_or_cross_joins(
    spark, benchmark, monkeypatch, capsys
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    monkeypatch.setattr(type(benchmark), "write", property(explain_and_get_writer))
    drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS).repartition(2), benchmark
    ).explain()
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans
    assert not any(
        name in plans for name in "Python Pandas Arrow Cartesian NestedLoop".split()
    )
