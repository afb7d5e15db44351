"""Apply BPE merge rules, and check whether a candidate tokenization makes merging unnecessary.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class Merges:
    """BPE rules, lowest rank first. Rule ``r`` merges ``left[r]``, ``right[r]`` into ``made[r]``.

    ``origin`` maps each token to the rule that produces it, or -1 for a single-byte token.
    """

    left: np.ndarray
    right: np.ndarray
    made: np.ndarray
    origin: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, rules: Sequence[tuple[int, int, int]], vocab_size: int) -> "Merges":
        """Build the merge table from ``(left, right, merged)`` token ids in rank order."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        origin = np.full(vocab_size, -1)
        origin[merged] = ranks
        max_input_ranks = np.maximum(origin[left], origin[right])
        if (origin[merged] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, after the merges of its parts"
            )
        return cls(left, right, merged, origin, pd.Index(left << 32 | right))

    @property
    def never(self) -> int:
        """Sentinel rank for a pair with no merge rule."""
        return len(self.made)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair."""
        indices = self.pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, self.never, indices)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges that built the tokens, in reverse order. A pair fails if two subtokens
        adjacent across the boundary have a rule that would apply before either was consumed.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), self.never)
        while len(pairs):
            crosses_boundary = self.ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            rule = np.maximum(self.origin[left], self.origin[right])
            active = np.flatnonzero(~crosses_boundary & (rule >= 0))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            rule = rule[active]
            # Ties resolve left to right, so a boundary merge precedes the right token's own merge.
            split_right = self.origin[right] == rule
            rank_limit = rule + split_right
            left = np.where(split_right, left, self.right[rule])
            right = np.where(split_right, self.left[rule], right)
        return is_compatible

    def merge_short(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merge rules to a batch of words, one merge per word per iteration.

        ``tokens`` holds the words' single-byte tokens. The result has each final token at the
        position of its first byte, and -1 elsewhere.
        """
        result = np.full(len(tokens), -1)
        positions = np.arange(len(tokens))
        tokens = tokens.copy()
        while len(lengths):
            ends = np.cumsum(lengths)
            ranks = self.ranks(tokens, np.roll(tokens, -1))
            ranks[ends - 1] = self.never
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best >> 32 < self.never
            merge_indices = best[can_merge] & 0xFFFFFFFF
            tokens[merge_indices] = self.made[ranks[merge_indices]]
            active = np.repeat(can_merge, lengths)
            result[positions[~active]] = tokens[~active]
            active[merge_indices + 1] = False
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return result

    def merge_long(self, word: np.ndarray) -> list[int]:
        """Merge one word like ``merge_short``, in near-linear time with a heap and linked list."""
        tokens = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap: list[tuple[int, int]] = []

        def get_rule(pos: int) -> tuple[int, int] | None:
            return self._rules.get((tokens[pos], tokens[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rule := get_rule(pos)):
                heapq.heappush(heap, (rule[0], pos))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if (rule := get_rule(pos)) and rule[0] == rank:
                tokens[pos], tokens[next_pos[pos]] = rule[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self.left.tolist(), self.right.tolist(), strict=True)
        return dict(zip(pairs, enumerate(self.made.tolist()), strict=True))
