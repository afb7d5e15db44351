"""Small test corpora and helpers. All texts are synthetic."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Null and blank texts, a null id, duplicate rows, one id with two texts, and unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, "a text without an id"),
    (-4, "the very same row twice over"),
    (-4, "the very same row twice over"),
    (-5, "one id"),
    (-5, "with two texts"),
    (-6, "\0 İ ß \U0001f600    "),
]
# Names that collide with columns created by operators, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "key",
    "size",
    "hash",
    "group",
    "Score",
    "_0",
    "a.b",
]


def random_prose(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    """Generate sentences of random words."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_prose(rng, 1)
    return " ".join(words)


def make_documents_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from ``rows``, adding columns that collide with operator column names."""
    df = make_df(spark, rows, schema)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=repr
    )
