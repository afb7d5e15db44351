"""Shuffle-free BPE encoding and decoding of documents."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logmill.llm.batches import with_computed_columns
from logmill.llm.bpe.merges import Merges
from logmill.llm.bpe.words import build_character_classes, split_words
from logmill.llm.strings import (
    Strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from logmill.llm.vocabulary import Trie, concat_with_stop_symbols

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Longer words skip speculative encoding, since at least one token pair almost always fails.
_MAX_SPECULATIVE_LENGTH = 64
# Bytes of text per chunk. Each distinct word is encoded once per chunk.
ENCODING_CHUNK_BYTES = 3 << 19
_CACHE_BYTES = 24 << 20


class WordEncodingCache:
    """Caches encodings of the first words a task sees, which include the frequent ones."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def recall(
        self, encode: Callable[[Strings], pa.ListArray], words: Strings
    ) -> pa.ListArray:
        """Return token ids for distinct ``words``, passing only cache misses to ``encode``."""
        word_indices = pc.index_in(self._words, words.arrow()).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, encode(new_words)])
        if self._words.nbytes + ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.arrow()]),
                ids,
            )
        return ids.take(cache_indices)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Serialized with every task, and as large as its source file."""

    pieces: Strings
    of_byte: np.ndarray
    merges: Merges
    trie: Trie
    special: dict[str, int]
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        settings = json.loads(Path(path).read_bytes())
        _require_plain_byte_bpe(settings)
        vocab = settings["model"]["vocab"]
        special = {added["content"]: added["id"] for added in settings["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        id_to_piece = {token_id: text.encode() for text, token_id in special.items()}
        for token, token_id in vocab.items():
            if token not in special:
                id_to_piece[token_id] = token.translate(byte_decoder).encode("latin-1")
        # The last piece is an empty placeholder for out-of-vocabulary ids.
        pieces = Strings.of(
            [id_to_piece.get(i, b"") for i in range(max(id_to_piece) + 2)]
        )
        piece_to_id = {piece: token_id for token_id, piece in id_to_piece.items()}
        byte_to_id = np.array([piece_to_id[bytes([byte])] for byte in range(256)])
        rules = (
            r.split(" ") if isinstance(r, str) else r
            for r in settings["model"]["merges"]
        )
        merges = Merges.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], len(pieces)
        )

        # Speculative encoding may only use tokens whose bytes merge back into the same token.
        raw = Strings.of(list(piece_to_id))
        merged_ids = merges.merge_short(byte_to_id[raw.data], raw.lengths)[
            raw.offsets[:-1]
        ]
        results = zip(piece_to_id.items(), merged_ids.tolist(), strict=True)
        trie = Trie.of(
            {piece: id_ for (piece, id_), merged_id in results if merged_id == id_}
        )
        return cls(pieces, byte_to_id, merges, trie, special, build_character_classes())

    def encode(
        self, texts: Sequence[str], cache: WordEncodingCache | None = None
    ) -> pa.ListArray:
        """Encode each text as token ids. Share a ``cache`` across calls to reuse word encodings."""
        longest_first = sorted(self.special, key=len, reverse=True)
        special_re = (
            re.compile("|".join(map(re.escape, longest_first)))
            if self.special
            else None
        )
        words, text_offsets = split_words(texts, self.classes, special_re)
        distinct_words, inverse_indices = words.distinct()
        encode_words = (
            partial(cache.recall, self._encode_words) if cache else self._encode_words
        )
        encoded = encode_words(distinct_words).take(inverse_indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        unk_id = len(self.pieces) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        pieces = self.pieces.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        text_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return Strings(pieces.data, pieces.offsets[text_offsets]).texts()

    def _encode_words(self, words: Strings) -> pa.ListArray:
        symbols, starts = concat_with_stop_symbols(words)
        lengths = words.lengths
        word_indices = offsets_to_parent_indices(np.append(starts, len(symbols)))
        is_short = lengths <= _MAX_SPECULATIVE_LENGTH
        tokens = self._propose(symbols, starts[is_short])

        positions = np.flatnonzero(tokens >= 0)
        pairs = np.flatnonzero(
            word_indices[positions[1:]] == word_indices[positions[:-1]]
        )
        is_valid = self.merges.compatible(
            tokens[positions[pairs]], tokens[positions[pairs + 1]]
        )
        failed = np.zeros(len(words), bool)
        failed[word_indices[positions[pairs[~is_valid]]]] = True

        fallback = concat_ranges(starts[failed], lengths[failed])
        tokens[fallback] = self.merges.merge_short(
            self.of_byte[symbols[fallback]], lengths[failed]
        )
        for start, end in zip(
            starts[~is_short], (starts + lengths)[~is_short], strict=True
        ):
            tokens[start:end] = self.merges.merge_long(self.of_byte[symbols[start:end]])
        for text, token_id in self.special.items():
            if (word_idx := pc.index(words.arrow(), text.encode()).as_py()) >= 0:
                tokens[starts[word_idx] : starts[word_idx] + lengths[word_idx]] = -1
                tokens[starts[word_idx]] = token_id
        positions = np.flatnonzero(tokens >= 0)
        word_offsets = np.searchsorted(positions, np.append(starts, len(symbols)))
        return to_list_array(tokens[positions].astype(np.int32), word_offsets)

    def _propose(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match. Return each id at its first byte, and -1 elsewhere."""
        tokens = np.full(len(symbols), -1)
        lengths = self.pieces.lengths
        while len(starts):
            for match_starts, _, token_ids in self.trie.matches(symbols, starts):
                tokens[match_starts] = token_ids
            starts = starts[tokens[starts] >= 0]
            starts = starts + lengths[tokens[starts]]
        return tokens


def _require_plain_byte_bpe(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or settings.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            added.get(option)
            for added in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Special token strings in the text are encoded as those tokens. Null or empty text yields no
    tokens, and invalid UTF-8 is read as U+FFFD. Each row is encoded independently, without
    truncation or deduplication. Merges of equal rank are applied left to right. Empty input gives
    empty output, and an existing ``token_ids`` column is replaced.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(Strings.of(texts).texts())]

    return with_computed_columns(
        docs, text_col, "token_ids array<int>", encode, ENCODING_CHUNK_BYTES
    )


def decode_documents(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, keeping special tokens in the text.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``text_col`` column is replaced.
    """
    return with_computed_columns(
        df, ids_col, f"`{text_col}` string", lambda ids: [tokenizer.decode(ids)]
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` into one Python process instead of two."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = tokenizer.encode(Strings.of(texts).texts())
        return ids, tokenizer.decode(ids)

    schema = f"token_ids array<int>, `{decoded_col}` string"
    return with_computed_columns(
        docs, text_col, schema, round_trip, ENCODING_CHUNK_BYTES
    )
