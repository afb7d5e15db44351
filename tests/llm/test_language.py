"""Test the lattice against brute-force segmentation, and the identifier on held-out texts."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.language.identifier import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from logmill.llm.language.lattice import Lattice, split_long_words
from logmill.llm.strings import Strings, sums
from logmill.llm.vocabulary import (
    PIECES_FILE,
    Trie,
    read_ranked_pieces,
    resolve_tokenizer_path,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
PROBABILITIES = np.arange(1, 8) / 28
TRIE = Trie.of({piece: piece_id for piece_id, piece in enumerate(PIECES)})
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for each synthetic language. The first two languages use the same letters.
SYLLABLES = {
    "aa": ["th", "er", "in"],
    "bb": ["ht", "re", "ni"],
    "cc": ["é", "ou", "ç", "in"],
}


def segmentations(word, pieces=PIECES):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9).map(str.encode), max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(TRIE, Strings.of(words))
    totals, counts = [], np.zeros(len(PIECES))
    for weight, word in enumerate(words, 1):
        paths = [(path, PROBABILITIES[path].prod()) for path in segmentations(word)]
        totals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, weight * probability / totals[-1])
    assert lattice.log_probabilities(PROBABILITIES) == pytest.approx(
        list(map(math.log, totals))
    )
    weights = np.arange(1, len(words) + 1)
    assert lattice.expected_counts(PROBABILITIES, weights) == pytest.approx(counts)


def exact_sums(word):
    """Return a word's log probability and expected piece counts.

    Uses exact fractions to avoid underflow.
    """
    totals = [Fraction(1)]
    counts = [np.zeros(len(PIECES), object)]
    for end in range(1, len(word) + 1):
        totals.append(0)
        counts.append(np.zeros(len(PIECES), object))
        for piece_id, piece in enumerate(PIECES):
            if word.endswith(piece, 0, end):
                probability = Fraction(piece_id + 1, 28)
                start = end - len(piece)
                totals[end] += probability * totals[start]
                counts[end] += counts[start] * probability
                counts[end][piece_id] += probability * totals[start]
    total = totals[-1]
    return math.log(total.numerator) - math.log(total.denominator), (
        counts[-1] / total
    ).astype(float)


@pytest.mark.parametrize("in_parts", [False, True], ids=["whole", "in parts"])
def test_lattice_preserves_all_segmentations_of_long_words(in_parts):
    rng = random.Random(0)
    words = [
        b"ab" * 1200,
        *(bytes(rng.choices(b"ab", k=size)) for size in (33, 5, 32, 99, 1200)),
    ]
    parts = Strings.of(words)
    word_offsets = np.arange(len(words) + 1)
    if in_parts:
        parts, word_offsets = split_long_words(TRIE, parts)
        assert len(parts) > len(words)
    lattice = Lattice(TRIE, parts)
    weights = np.arange(1, len(words) + 1)
    exact_log_probs, exact_counts = zip(*map(exact_sums, words), strict=True)
    assert math.exp(min(exact_log_probs)) == 0
    assert sums(
        lattice.log_probabilities(PROBABILITIES), word_offsets
    ) == pytest.approx(exact_log_probs)
    counts = lattice.expected_counts(
        PROBABILITIES, np.repeat(weights, np.diff(word_offsets))
    )
    assert counts == pytest.approx(weights @ exact_counts)


def generate_samples(seed, count):
    rng = random.Random(seed)
    return [
        (n, random_prose(rng, 8, SYLLABLES[lang]), lang)
        for n in range(count)
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "text", None),
        (4, "text", "und"),
    ]
    docs_df = make_documents_df(
        spark, [*generate_samples(0, 40), *invalid_rows], LABELLED_SCHEMA
    )
    return train_language_model(
        docs_df, read_ranked_pieces(resolve_tokenizer_path(PIECES_FILE))
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        *generate_samples(1, 50),
        (1, "THER!! INTH!!", "aa"),
        (2, "ouçé" * 300_000, "cc"),
    ]
    result = identify_languages(
        make_documents_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    totals = {
        language: probabilities.sum()
        for language, probabilities in model.probabilities()
    }
    assert totals == pytest.approx(dict.fromkeys(SYLLABLES, 1))
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result)


def reference_identification(training_rows, texts, pieces):
    """Yield the expected language and score for each text by enumerating all segmentations.

    Trains with two expectation-maximisation iterations, then scores with Bayes' rule.
    """
    pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))

    def segment_words(text):
        words = re.findall(r"[^\W\d]+", text.lower())
        return [list(segmentations(f" {word}".encode(), pieces)) for word in words]

    uniform = np.full(len(pieces), 1 / len(pieces))
    models = dict.fromkeys(sorted({lang for _, _, lang in training_rows}), uniform)
    for language in [*models] * 2:
        counts = np.zeros(len(pieces))
        for paths in segment_words(
            " ".join(text for _, text, lang in training_rows if lang == language)
        ):
            weights = [models[language][path].prod() for path in paths]
            for path, weight in zip(paths, weights, strict=True):
                np.add.at(counts, path, weight / sum(weights))
        models[language] = 0.999 * counts / counts.sum() + 0.001 * uniform
    for word_paths in map(segment_words, texts):
        *likelihoods, unknown_likelihood = (
            math.prod(
                sum(probabilities[path].prod() for path in paths)
                for paths in word_paths
            )
            for probabilities in (*models.values(), uniform)
        )
        yield [*models][np.argmax(likelihoods)], pytest.approx(
            max(likelihoods) / (sum(likelihoods) + unknown_likelihood)
        )


def test_training_and_scoring_match_reference(spark):
    rng = random.Random(3)
    alphabets = {"x": "aab", "y": "abb", "z": ["ab", "a", "B"]}
    rows = [
        (n, random_prose(rng, 2, alphabets[lang]), lang)
        for n, lang in enumerate("xyz" * 20)
    ]
    trained_model = train_language_model(
        make_documents_df(spark, rows[:30], LABELLED_SCHEMA), PIECES
    )
    result_df = identify_languages(
        make_documents_df(spark, rows, LABELLED_SCHEMA), trained_model
    ).orderBy("doc_id")
    expected = reference_identification(
        rows[:30], [text for _, text, _ in rows], PIECES
    )
    assert [(row.lang_pred, row.score) for row in result_df.collect()] == list(expected)


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 – ½ €")]), model
    )
    assert result_df.count() == len(EDGE_CASE_ROWS) + 1
    undetermined_df = result_df.filter("lang_pred = 'und'").select("doc_id", "score")
    assert to_sorted_tuples(undetermined_df) == [(-1, 0), (-2, 0), (-3, 0), (1, 0)]


def test_drops_unknown_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, "therin inth"),
        (1, "therin inth"),
        (2, "совсем другой язык"),
        (3, "42"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert (
        to_sorted_tuples(identified_df.select("doc_id", "Score")) == [(1, "Score")] * 2
    )


def test_empty_model_neither_predicts_nor_rejects_languages(spark):
    empty_model = train_language_model(
        make_documents_df(spark, [], LABELLED_SCHEMA), PIECES
    )
    docs_df = make_documents_df(spark, [(1, "words"), (2, "")])
    assert (
        to_sorted_tuples(
            identify_languages(docs_df, empty_model).select("lang_pred", "score")
        )
        == [("und", 0)] * 2
    )
    assert to_sorted_tuples(
        drop_unidentified(docs_df, empty_model).select("doc_id")
    ) == [(1,)]
    assert identify_languages(docs_df.limit(0), empty_model).collect() == []


@pytest.mark.parametrize("at_once", [1, 3])
def test_breaks_ties_by_language_name(spark, at_once):
    docs_df = make_documents_df(
        spark, [(1, "abab", lang) for lang in "zxy"], LABELLED_SCHEMA
    )
    tied_model = train_language_model(
        docs_df, PIECES, iterations=1, languages_at_once=at_once
    )
    assert to_sorted_tuples(
        identify_languages(docs_df, tied_model).select("lang_pred").distinct()
    ) == [("x",)]


def test_learns_all_languages_regardless_of_language_batch_size(spark):
    letters = [chr(0x4E00 + i) for i in range(300)]
    rows = [(i, letter * 20, f"l{i}") for i, letter in enumerate(letters)]
    docs_df = make_documents_df(spark, rows, LABELLED_SCHEMA)
    pieces = [*map(str.encode, letters)]
    scores = []
    for batch_size in (70, 300):
        trained_model = train_language_model(
            docs_df, pieces, languages_at_once=batch_size
        )
        result = identify_languages(docs_df, trained_model).collect()
        assert trained_model.table.is_one_part == (batch_size == 300)
        assert all(row.lang_pred == row.lang for row in result)
        scores.append({row.doc_id: row.score for row in result})
    assert scores[0] == pytest.approx(scores[1])
