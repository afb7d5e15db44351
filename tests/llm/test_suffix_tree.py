"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from logmill.llm.suffix_tree.fitting import fit_suffix_tree
from logmill.llm.suffix_tree.scoring import score_texts
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples

END_TOKEN = b""
DEPTH, MIN_COUNT, DISCOUNT = 3, 3, 0.75


def get_context_token_pairs(text):
    """Return (context, token) pairs, where the context is up to ``DEPTH`` preceding tokens."""
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return [
        (tuple(tokens[max(i - DEPTH, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for history, token in (
            pair for text in texts for pair in get_context_token_pairs(text)
        ):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        self.words = self.counts.pop((), Counter())
        self.states = {}
        for context in sorted(self.counts, key=len):
            self.consider(context, self.counts[context])

    def consider(self, context, next_token_counts):
        total = next_token_counts.total()
        frequent = {
            token: count
            for token, count in next_token_counts.items()
            if count >= MIN_COUNT
        }
        parent_probs = [self.probability(context[1:], token) for token in frequent]
        tail_bin = total - sum(frequent.values()), 1 - sum(parent_probs)
        bins = [*zip(frequent.values(), parent_probs, strict=True), tail_bin]
        divergence = sum(
            count * math.log(count / total / prob) for count, prob in bins if count
        )
        if frequent and divergence > len(frequent) * math.log(self.words.total()) / 2:
            probs = {
                token: (count - DISCOUNT) / total for token, count in frequent.items()
            }
            self.states[context] = probs, (1 - sum(probs.values())) / (
                1 - sum(parent_probs)
            )

    def probability(self, history, token):
        while history and history not in self.states:
            history = history[1:]
        if not history:
            return (self.words[token] + 1) / (self.words.total() + len(self.words) + 1)
        probs, backoff_weight = self.states[history]
        return probs.get(token) or backoff_weight * self.probability(history[1:], token)

    def row(self, doc_id, text):
        pairs = get_context_token_pairs(text)
        base_score = sum(math.log10(self.probability((), token)) for _, token in pairs)
        score = sum(math.log10(self.probability(*pair)) for pair in pairs)
        return (
            doc_id,
            len(pairs),
            sum(token in self.words for _, token in pairs),
            base_score,
            score,
        )


def make_phrase_rows(seed, count):
    """Generate rows of random words and phrases with dependencies two or three tokens apart."""
    rng = random.Random(seed)
    phrases = [
        "a of the x",
        "b of the y",
        "A in z",
        "b in w",
        *(f"w{n}" for n in range(6)),
    ]
    texts = (rng.choices(phrases, k=rng.randint(0, 12)) for _ in range(count))
    return [
        (n, " ".join([*text, f"rare{rng.randrange(900)}"]))
        for n, text in enumerate(texts)
    ]


TRAINING_ROWS = [*make_phrase_rows(0, 400), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(
        make_documents_df(spark, TRAINING_ROWS).repartition(3), min_count=MIN_COUNT
    )


@pytest.mark.parametrize("most_sent", [0, 25, 10**6])
def test_scores_use_longest_matching_suffix_state(spark, tree, most_sent):
    reference = ReferenceSuffixTree([text for _, text in TRAINING_ROWS])
    rows = [
        *make_phrase_rows(1, 60),
        *EDGE_CASE_ROWS,
        (99, "a of the x unseen " * 10_000),
    ]
    actual = to_sorted_tuples(
        score_texts(make_documents_df(spark, rows), tree, most_sent=most_sent)
    )
    assert actual == [
        pytest.approx(row)
        for row in to_sorted_tuples([reference.row(*row) for row in rows])
    ]
    assert (tree.tokens, tree.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )


def test_states_vary_in_length_and_probabilities_sum_to_one():
    reference = ReferenceSuffixTree([text for _, text in TRAINING_ROWS])
    assert (b"a", b"of", b"the") in reference.states and (
        b"of",
        b"the",
    ) not in reference.states
    assert len(reference.states) < len(reference.counts) / 10
    for state in reference.states:
        total = sum(
            reference.probability(state, token)
            for token in [*reference.words, b"unseen"]
        )
        assert total == pytest.approx(1)


def test_contexts_improve_held_out_log_likelihood(spark, tree):
    scored_df = score_texts(make_documents_df(spark, make_phrase_rows(2, 100)), tree)
    base_score, score = scored_df.selectExpr("sum(base_score)", "sum(score)").first()
    assert 0.8 * base_score < score < 0


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    empty_tree = fit_suffix_tree(make_documents_df(spark, []))
    assert to_sorted_tuples(
        score_texts(make_documents_df(spark, [(1, "a b")]), empty_tree)
    ) == [(1, 3, 0, 0, 0)]
    assert score_texts(make_documents_df(spark, []), empty_tree).collect() == []
