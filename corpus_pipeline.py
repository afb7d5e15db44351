"""Pipeline that turns raw documents into token IDs for language model training.

Each stage takes a SparkSession, the output of the previous stage, and the table directory.
All stages except the last preserve their input columns, including extra columns with any name.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from logmill.llm.bpe.codec import Tokenizer, encode_and_decode
from logmill.llm.decontamination import drop_contaminated
from logmill.llm.jaccard.join import drop_near_duplicates
from logmill.llm.language.identifier import drop_unidentified, train_language_model
from logmill.llm.secrets.scan import redact_secrets, train_tagger
from logmill.llm.tables import BENCHMARK, DOCUMENTS
from logmill.llm.vocabulary import (
    BPE_FILE,
    PIECES_FILE,
    read_ranked_pieces,
    resolve_tokenizer_path,
)
from logmill.runtime.scratch import scratch_path, short_lived_tables
from logmill.sources.tables import read_table, ensure_min_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop unidentified documents.

    Texts that are null, empty or have no letters are dropped. Each document is classified on its
    full text, even if ``lang`` is null. Duplicate rows are kept or dropped together, and ties
    between languages are broken by name.
    """
    model = train_language_model(
        docs, read_ranked_pieces(resolve_tokenizer_path(PIECES_FILE))
    )
    return drop_unidentified(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Texts are compared in full. Null IDs sort last, identical rows are reduced to one, and all null
    and empty texts are kept.
    """
    return drop_near_duplicates(docs)


def keep_benchmark_unseen(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, without dropping any documents.

    Texts are scanned in full. Null and empty texts are unchanged, and duplicate rows are kept.
    """
    redacted = redact_secrets(docs, train_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode back to the text).

    Existing columns with these names are replaced. Null text is treated as empty and has no tokens.
    """
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    decoded = encode_and_decode(docs, tokenizer, decoded_col="round_trip")
    return decoded.withColumns(
        {
            "round_trip": col("round_trip") == coalesce("text", lit("")),
            "n_tokens": size("token_ids").cast("long"),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_benchmark_unseen),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = ensure_min_parallelism(spark.read.parquet(DOCUMENTS.path(sf_dir)), "doc_id")
    for name, stage in STAGES:
        # Clean up a stage's intermediate tables as soon as its output is written.
        with short_lived_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path := scratch_path(spark, name))
        docs = spark.read.parquet(path)
    return docs
