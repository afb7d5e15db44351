"""Train language models on labelled documents and predict the language of each document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array, struct

from logmill.llm.batches import (
    Batches,
    rename_columns_by_position,
    iter_chunks,
    map_batches,
    with_computed_columns,
)
from logmill.llm.language.lattice import Lattice, extract_distinct_words
from logmill.llm.strings import Strings, sums
from logmill.llm.vocabulary import Trie
from logmill.runtime.scratch import materialize
from logmill.runtime.task_files import SideTable, build_side_table

UNDETERMINED = "und"
LANGUAGES_PER_BATCH = 256
# Probability mass spread uniformly over the vocabulary, so that no piece has zero probability.
_UNIFORM_SMOOTHING = 1e-3
# Bytes of text per chunk. Each distinct word is processed once per chunk.
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over the ``size`` pieces in ``trie``.

    ``table`` has one row per ``lang``, with its expected piece counts in ``uses``.
    """

    table: SideTable
    trie: Trie
    size: int

    @property
    def is_empty(self) -> bool:
        """Whether the model contains no languages."""
        return self.table.is_one_part and not len(self.table.content)

    def probabilities(self) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each language and its smoothed piece probabilities (uniform if it has no counts)."""
        for part in self.table.parts():
            for language, piece_counts in zip(
                part["lang"].to_pylist(), part["uses"], strict=True
            ):
                piece_ids, counts = (
                    field.to_numpy() for field in piece_counts.values.flatten()
                )
                smoothed = np.full(self.size, _UNIFORM_SMOOTHING / self.size)
                smoothed[piece_ids] += (1 - _UNIFORM_SMOOTHING) * counts / counts.sum()
                yield language, smoothed / smoothed.sum()

    def likeliest(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability.

        The posterior is normalised over all languages plus a uniform background model.
        """
        words, word_indices, text_offsets = extract_distinct_words(self.trie, texts)
        lattice = Lattice(self.trie, words)

        def compute_log_likelihoods(probabilities: np.ndarray) -> np.ndarray:
            return sums(
                lattice.log_probabilities(probabilities).take(word_indices),
                text_offsets,
            )

        log_total = compute_log_likelihoods(np.full(self.size, 1 / self.size))
        log_best = np.full(len(texts), -np.inf)
        labels = np.full(len(texts), UNDETERMINED, object)
        for language, probabilities in self.probabilities():
            log_probs = compute_log_likelihoods(probabilities)
            labels[
                (log_probs > log_best) | (log_probs == log_best) & (labels > language)
            ] = language
            log_best = np.maximum(log_best, log_probs)
            log_total = np.logaddexp(log_total, log_probs)
        return labels, np.exp(log_best - log_total)


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    text_col: str = "text",
    lang_col: str = "lang",
    iterations: int = 2,
    languages_at_once: int = LANGUAGES_PER_BATCH,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on the word counts of each language.

    Rows with a null or undetermined language, or with no letters, are ignored. Every remaining
    language is trained. Up to ``languages_at_once`` languages are shipped with the tasks; larger
    models are stored in a table that tasks read in batches of that size. Single bytes missing from
    ``pieces`` are added to the vocabulary.
    """
    vocabulary = dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
    trie = Trie.of({piece: piece_id for piece_id, piece in enumerate(vocabulary)})
    labelled = docs.select(
        col(lang_col).alias("lang"), col(text_col).alias("text")
    ).filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    word_counts = materialize(_count_words(labelled, trie))

    def build_model(piece_counts: DataFrame) -> LanguageModel:
        return LanguageModel(
            build_side_table(piece_counts, languages_at_once), trie, len(vocabulary)
        )

    empty_counts = array().cast("array<struct<piece: long, used: double>>")
    model = build_model(
        word_counts.select("lang").distinct().withColumn("uses", empty_counts)
    )
    for _ in range(iterations):
        model = build_model(_compute_expected_counts(word_counts, model))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and ``score``, its posterior probability.

    The prior is uniform over the trained languages plus one unknown language, so text in an unseen
    script scores near 0. Ties go to the first language by name. Null texts and texts with no
    letters get ``und`` with score 0, as do all texts if the model is empty.

    Long texts are not truncated, duplicate rows get the same prediction, and empty input returns no
    rows. Existing ``lang_pred`` and ``score`` columns are replaced.
    """

    def predict(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Strings.of(column)
        labels, scores = model.likeliest(texts)
        has_letters = [any(map(str.isalpha, text)) for text in texts.texts()]
        return np.where(has_letters, labels, UNDETERMINED), scores * has_letters

    return with_computed_columns(
        docs, text_col, "lang_pred string, score double", predict, _CHUNK_BYTES
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving all columns.

    An empty model cannot score texts, so it drops only those with no letters, including null and
    empty texts. Long texts are not truncated, and duplicate rows are kept or dropped together.
    """
    if model.is_empty:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    renamed, renamed_text_col = rename_columns_by_position(docs, text_col)
    scored = identify_languages(renamed, model, renamed_text_col)
    identified = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return identified.select(renamed.columns).toDF(*docs.columns)


def _count_words(labelled: DataFrame, trie: Trie) -> DataFrame:
    """Count occurrences of each ``word`` per ``lang``, pre-aggregating within each chunk."""

    def count_partition(batches: Batches) -> Batches:
        for chunk, texts in iter_chunks(batches, "text", _CHUNK_BYTES):
            words, word_indices, text_offsets = extract_distinct_words(trie, texts)
            languages = chunk["lang"].dictionary_encode()
            lang_indices = np.repeat(
                languages.indices.to_numpy().astype(np.int64), np.diff(text_offsets)
            )
            packed_keys, counts = np.unique(
                lang_indices << 32 | word_indices, return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(packed_keys >> 32),
                    "word": words.arrow()
                    .take(packed_keys & 0xFFFFFFFF)
                    .cast(pa.binary()),
                    "count": counts,
                }
            )

    partial_counts = map_batches(
        labelled, count_partition, "lang string, word binary, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(word_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute expected piece counts per language (E-step). Vocabulary size bounds each row."""

    def compute_partial_counts(batches: Batches) -> Batches:
        for chunk, words in iter_chunks(batches, "word"):
            languages, counts = (
                chunk["lang"].dictionary_encode(),
                chunk["count"].to_numpy(),
            )
            lang_to_index = {
                name: index
                for index, name in enumerate(languages.dictionary.to_pylist())
            }
            for language, probabilities in model.probabilities():
                if language in lang_to_index:
                    row_indices = np.flatnonzero(
                        languages.indices.to_numpy() == lang_to_index[language]
                    )
                    piece_counts = Lattice(
                        model.trie, words.take(row_indices)
                    ).expected_counts(probabilities, counts[row_indices])
                    piece_ids = np.flatnonzero(piece_counts)
                    labels = pa.repeat(language, len(piece_ids))
                    yield pa.record_batch(
                        {
                            "lang": labels,
                            "piece": piece_ids,
                            "used": piece_counts[piece_ids],
                        }
                    )

    return (
        word_counts.sortWithinPartitions("lang")
        .transform(
            map_batches, compute_partial_counts, "lang string, piece long, used double"
        )
        .groupBy("lang", "piece")
        .agg(F.sum("used").alias("used"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("piece", "used"))).alias("uses"))
    )
