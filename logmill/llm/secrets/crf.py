"""Linear-chain conditional random field (CRF) for BIO sequence tagging.

Whitespace is always tagged OUTSIDE, so it splits a text into independent chains that are processed
as one batch (Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001).
"""

from dataclasses import dataclass

import numpy as np

from logmill.llm.secrets.features import TABLE_BITS
from logmill.llm.strings import lengths_to_offsets, concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)
_IMPOSSIBLE_SCORE = -1e4
# Fixed-point scale for path scores. Integer sums do not depend on the order of addition.
_SCORE_SCALE = 1 << 24


@dataclass(frozen=True)
class Tagger:
    """CRF model: BEGIN and INSIDE weights per feature type and hash bucket, plus transition scores.

    Only score differences between tags matter, so OUTSIDE emissions and transitions to OUTSIDE are
    fixed at 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        scores = np.zeros((features.shape[1], 2), np.float32)
        for table, buckets in zip(self.weights, features, strict=True):
            scores += table.take(buckets, axis=0)
        return np.column_stack([np.zeros(len(scores), np.float32), scores])

    def tag(self, features: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
        """Predict the most likely tags, skipping chains in which no tag can outscore OUTSIDE."""
        emissions = self.emissions(features)
        upper_bounds = emissions + self.transitions.max(axis=0)
        candidates = np.flatnonzero(
            np.maximum(upper_bounds[:, BEGIN], upper_bounds[:, INSIDE]) > 0
        )
        chains = np.unique(np.searchsorted(chain_offsets, candidates, "right") - 1)
        lengths = chain_offsets[chains + 1] - chain_offsets[chains]
        indices = concat_ranges(chain_offsets[chains], lengths)
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[indices] = viterbi(
            emissions[indices], self.transitions, lengths_to_offsets(lengths)
        )
        return tags


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, chain_offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tag sequence for each chain, breaking ties toward lower tags.

    The recurrence is a max-plus matrix product, which is associative. Adjacent segments are merged
    pairwise, with a backpointer to the best tag between them, and the tags are then recovered by
    backtracking from the top. The number of steps is logarithmic in the number of tokens.
    """
    quantized = np.rint(
        (transitions[:, :, None] + emissions.T.astype(float)) * _SCORE_SCALE
    )
    scores = quantized.astype(np.int64) - np.arange(3)[:, None]
    scores[:, :, chain_offsets[:-1]] = scores[OUTSIDE][:, chain_offsets[:-1]]
    backpointers = []
    while pairs := scores.shape[2] // 2:
        path_scores = scores[:, :, None, : 2 * pairs : 2] + scores[:, :, 1::2]
        best = path_scores.max(axis=1)
        backpointers.append(
            (path_scores[:, OUTSIDE] < best)
            * (np.int8(1) + (path_scores[:, BEGIN] < best))
        )
        scores = np.concatenate([best, scores[:, :, 2 * pairs :]], axis=2)
    tags = scores[OUTSIDE].argmax(axis=0)
    for mid_tags in reversed(backpointers):
        pairs = np.arange(mid_tags.shape[2])
        tags = np.insert(
            tags, pairs, mid_tags[np.append(OUTSIDE, tags)[pairs], tags[pairs], pairs]
        )
    return tags


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, chain_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with forward-backward."""
    steps = _token_indices_by_step(chain_offsets)
    transition_potentials = np.exp(transitions.astype(float))
    emission_probs = _normalize_rows(np.exp(emissions.astype(float)))
    forward = emission_probs * transition_potentials[OUTSIDE]
    backward = np.ones_like(emission_probs)
    for tokens in steps:
        forward[tokens] = _normalize_rows(
            forward[tokens - 1] @ transition_potentials * emission_probs[tokens]
        )
    expected = np.zeros_like(transition_potentials)
    for tokens in reversed(steps):
        messages = _normalize_rows(backward[tokens] * emission_probs[tokens])
        backward[tokens - 1] = messages @ transition_potentials.T
        totals = (forward[tokens - 1] * backward[tokens - 1]).sum(axis=1, keepdims=True)
        expected += (forward[tokens - 1] / totals).T @ messages * transition_potentials
    return _normalize_rows(forward * backward), expected


def fit_tagger(
    features: np.ndarray,
    chain_offsets: np.ndarray,
    tags: np.ndarray,
    iterations: int = 60,
    l2_penalty: float = 0.3,
) -> Tagger:
    """Fit the CRF by maximising the L2-regularised log-likelihood of ``tags``.

    The regularisation term is ``l2_penalty`` times half the sum of the squared weights.
    """
    # Train only on the hash buckets that occur, remapped to contiguous IDs.
    buckets, dense_ids = zip(
        *(np.unique(row, return_inverse=True) for row in features), strict=True
    )
    dense_ids, table_size = np.array(dense_ids), max(map(len, buckets))
    tagger = Tagger(
        np.zeros((len(features), table_size, 2), np.float32),
        np.zeros((3, 3), np.float32),
    )
    tagger.transitions[OUTSIDE, INSIDE] = _IMPOSSIBLE_SCORE
    successors = np.setdiff1d(np.arange(len(tags)), chain_offsets)
    observed = np.bincount(
        3 * tags[successors - 1] + tags[successors], minlength=9
    ).reshape(3, 3)
    targets = np.eye(3)[tags]
    optimizers = _Adam(tagger.weights), _Adam(tagger.transitions[1:, 1:])
    for _ in range(iterations):
        marginals, expected = compute_marginals(
            tagger.emissions(dense_ids), tagger.transitions, chain_offsets
        )
        errors = np.ascontiguousarray((marginals - targets).T[1:])
        bucket_grads = np.array(
            [
                [np.bincount(row, error, table_size) for error in errors]
                for row in dense_ids
            ]
        )
        gradients = bucket_grads.transpose(0, 2, 1), (expected - observed)[1:, 1:]
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient + l2_penalty * optimizer.values)
    weights = np.zeros((len(features), 1 << TABLE_BITS, 2), np.float32)
    for table, used_buckets, learned_weights in zip(
        weights, buckets, tagger.weights, strict=True
    ):
        table[used_buckets] = learned_weights[: len(used_buckets)]
    return Tagger(weights, tagger.transitions)


class _Adam:
    """Gradient descent with momentum and per-parameter step sizes. Updates ``values`` in place."""

    def __init__(self, values: np.ndarray, learning_rate: float = 0.3):
        self.values, self.rate = values, learning_rate
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.mean += 0.3 * (gradient - self.mean)
        self.square += 0.2 * (gradient**2 - self.square)
        self.values -= self.rate * self.mean / (np.sqrt(self.square) + 0.1)
        self.rate *= 0.98


def _token_indices_by_step(chain_offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by position within their chain, starting at the second position."""
    steps = []
    tokens = chain_offsets[:-1] + 1
    ends = chain_offsets[1:]
    while (active := tokens < ends).any():
        steps.append(tokens[active])
        tokens, ends = steps[-1] + 1, ends[active]
    return steps


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[1]))[:, None]
