"""Test secret scanning. All credentials in this module are fake."""

import json
import random
import time
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.secrets import crf
from logmill.llm.secrets.examples import labelled_examples
from logmill.llm.secrets.features import tokenize
from logmill.llm.secrets.patterns import find_pattern_spans
from logmill.llm.secrets.scan import (
    find_secrets,
    redact_secrets,
    find_secret_spans,
    find_tagged_spans,
    train_tagger,
)
from logmill.llm.strings import Strings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
PROSE = [random_prose(random.Random(seed), 40).capitalize() for seed in range(50)]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(make_documents_df(spark, [*enumerate(PROSE), *EDGE_CASE_ROWS]))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (
            f"\U0001f600 \"API_Key\" : '{HEX_SECRET}'",
            [("assign", 15, 47), ("hex", 15, 47)],
        ),
        (
            f"x{AWS_ACCESS_KEY}y {AWS_ACCESS_KEY[:15]} {HEX_SECRET[:31]} {HEX_SECRET.upper()}",
            [("access", 1, 21)],
        ),
        ("token=1234567 secret\t=12345678 paſſword=12345678", []),
        ("token=token: 12345678", []),
        ("mypasswd=a.b/c+d_e", [("assign", 9, 18)]),
    ],
)
def test_finds_pattern_spans(text, spans):
    assert find_pattern_spans(text) == spans


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 1, 6, 8, 12])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(chain_offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        prev_tags = np.insert(paths[:, :-1], 0, crf.OUTSIDE, axis=1)
        scores = (
            emissions[range(start, end), paths] + transitions[prev_tags, paths]
        ).sum(axis=1)
        best_tags += list(paths[scores.argmax()])
        for path, prob in zip(
            paths, np.exp(scores) / np.exp(scores).sum(), strict=True
        ):
            marginals[range(start, end), path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    assert list(crf.viterbi(emissions, transitions, chain_offsets)) == best_tags
    actual = crf.compute_marginals(emissions, transitions, chain_offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_viterbi_matches_sequential_decoding_on_long_chain_and_prefers_outside_tag_on_ties():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(5001, 3))
    transitions = rng.normal(size=(3, 3))
    scores = emissions[0] + transitions[crf.OUTSIDE]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append((scores[:, None] + transitions).argmax(axis=0))
        scores = (scores[:, None] + transitions).max(axis=0) + emission
    reversed_path = list(
        accumulate(
            backpointers[::-1],
            lambda tag, prev_tags: prev_tags[tag],
            initial=scores.argmax(),
        )
    )
    assert (
        list(crf.viterbi(emissions, transitions, np.array([0, 5001])))
        == reversed_path[::-1]
    )
    assert not crf.viterbi(0 * emissions, 0 * transitions, np.array([0, 5001])).any()


def test_examples_contain_every_word_of_sampled_texts():
    words = [f"w{i}" for i in range(5000)]
    examples = labelled_examples(
        [" ".join(words[:10]), " ".join(words[10:])], 43, seed=0
    )
    assert set(words) <= {word for text, _ in examples for word in text.split()}


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    texts, labelled_spans = zip(
        *labelled_examples(PROSE[::-1], 1500, seed=99), strict=True
    )
    expected = {(i, *span) for i, spans in enumerate(labelled_spans) for span in spans}
    predicted = {
        (i, *span[1:])
        for i, spans in find_tagged_spans(texts, tagger).items()
        for span in spans
    }
    assert len(predicted & expected) > 0.85 * max(len(predicted), len(expected))

    tokens = tokenize(Strings.of([text.encode() for text in texts]))
    viterbi_tags = crf.viterbi(
        tagger.emissions(tokens.features), tagger.transitions, tokens.by_chain
    )
    assert (tagger.tag(tokens.features, tokens.by_chain) == viterbi_tags).all()


@pytest.mark.parametrize(
    ("frame", "secret"),
    [
        ("é pushed with {} yesterday", "ghp_x7Kq2LmP9zRt4VbN1cYw8HdJ5sFg3AeU6oTi"),
        ("Authorization: Bearer {}", "q8Zr3Lk0Pw7Xn2Vb5Mc9Ty4Hs6Jd1"),
        ('pwd = "{}"', "t9Kx2mQ7vLp4"),
        (
            "Call +1 (555) 010-0199 or mail a.b1@example.com about order 4000123412341234.{}",
            "",
        ),
        (
            "#" * 90 + "\nsock = self.context.wrap_socket(_get_main_module_details){}",
            "",
        ),
        (
            "The password is required, see https://example.com/help/login and version 2.10.3{}",
            "",
        ),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, frame, secret):
    start = frame.index("{}")
    expected = [("tagged", start, start + len(secret))] if secret else []
    assert find_secret_spans([frame.format(secret)], tagger) == [expected]


@settings(deadline=None)
@given(st.lists(st.text("aB7 =_é\n", max_size=12).map(str.encode), min_size=1))
def test_features_do_not_depend_on_neighbouring_texts(texts):
    unbatched = np.hstack([tokenize(Strings.of([text])).features for text in texts])
    assert (tokenize(Strings.of(texts)).features == unbatched).all()


def test_documents_are_fully_scanned_and_redacted(spark, tagger):
    long_text = " ".join(PROSE * 100)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f'{long_text} token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}'),
        ],
    )
    secrets_df = find_secrets(docs_df.selectExpr("*", "0 AS secrets"), tagger).filter(
        "size(secrets) > 0"
    )
    assert to_sorted_tuples(secrets_df.select("doc_id", "secrets.kind")) == [
        (1, ["assign", "hex", "access"])
    ]

    redacted_df = redact_secrets(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_ROWS, (1, f'{long_text} token = "[SECRET]" and [SECRET]')]
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_whole_match_includes_keyword_and_applies_min_length_to_value(spark, tagger):
    docs_df = make_documents_df(
        spark, [(1, f'é Token = "{HEX_SECRET}" password=1234567')]
    )
    (row,) = find_secrets(docs_df, tagger, whole_matches=True).collect()
    matches = [tuple(span) for span in row.secrets if span.kind != "tagged"]
    assert matches == [("assign", 2, 43), ("hex", 11, 43)]


def test_long_text_scan_time_is_comparable_with_and_without_whitespace(tagger):
    records = [{"id": i, "name": f"item{i}"} for i in range(20_000)]
    records.insert(9999, {"pwd": "t9Kx2mQ7vLp4Zr3Lk0Pw7Xn2"})
    cpu_seconds = []
    for separators in ((", ", ": "), (",", ":")):
        text, start_time = (
            json.dumps(records, separators=separators),
            time.process_time(),
        )
        (spans,) = find_secret_spans([text], tagger)
        cpu_seconds.append(time.process_time() - start_time)
        assert [text[start:end] for _, start, end in spans] == [records[9999]["pwd"]]
    assert cpu_seconds[1] < 4 * cpu_seconds[0] + 1


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert find_secrets(docs_df, train_tagger(docs_df, max_examples=50)).collect() == []
