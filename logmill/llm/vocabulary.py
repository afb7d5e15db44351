"""Public subword vocabularies, and a trie for vectorized matching of their pieces."""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd

from logmill.llm.strings import Strings

# Default files: a byte-level BPE tokenizer and a multilingual BPE vocabulary.
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

# Appended to every word. No piece contains it, so matches cannot cross word boundaries.
_STOP_SYMBOL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranked_pieces(path: str | Path) -> list[bytes]:
    """Read the pieces from a rank file with one base64-encoded piece and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return [
        piece for line in lines if line and (piece := base64.b64decode(line.split()[0]))
    ]


def concat_with_stop_symbols(words: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' bytes with a stop symbol after each word, and each word's start offset."""
    symbols = np.insert(words.data.astype(np.int16), words.offsets[1:], _STOP_SYMBOL)
    return symbols, words.offsets[:-1] + np.arange(len(words))


@dataclass(frozen=True)
class Trie:
    """A byte trie where edge ``i`` leads to node ``i``, which may end a piece. The root is -1."""

    edges: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, piece_to_id: Mapping[bytes, int]) -> "Trie":
        """Build a trie from a mapping of pieces to ids."""
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in piece_to_id:
            node = -1
            for byte in piece:
                node = nodes.setdefault(node * (_STOP_SYMBOL + 1) + byte, len(nodes))
            terminal_nodes.append(node)
        piece_ids = np.full(len(nodes), -1)
        piece_ids[terminal_nodes] = list(piece_to_id.values())
        return cls(pd.Index(list(nodes), dtype=np.int64), piece_ids)

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the matching ``starts``, the match length and the piece ids, shortest first."""
        nodes = np.full(len(starts), -1)
        for length in count(1):
            nodes = self.edges.get_indexer(
                nodes * (_STOP_SYMBOL + 1) + symbols[starts + (length - 1)]
            )
            active = np.flatnonzero(nodes >= 0)
            if not len(active):
                return
            starts, nodes = starts[active], nodes[active]
            piece_ids = self.pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts[matched], length, piece_ids[matched]
