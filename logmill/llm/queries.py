"""Queries that run each corpus operator on a table directory and return easily compared results."""

import hashlib
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    translate,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from logmill.llm.batches import with_computed_columns
from logmill.llm.bpe.codec import Tokenizer, encode_and_decode
from logmill.llm.decontamination import find_leaks
from logmill.llm.jaccard.join import near_duplicate_groups
from logmill.llm.language.identifier import identify_languages, train_language_model
from logmill.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    record_digest,
)
from logmill.llm.packing.sequences import tokenize_and_split, pack_pieces
from logmill.llm.pages.extraction import extract_main_text
from logmill.llm.quality.classifier import (
    score_quality,
    train_quality_model,
    with_statistics,
)
from logmill.llm.repeats.passages import find_shared_passages
from logmill.llm.repeats.removal import remove_repeats
from logmill.llm.secrets.patterns import PATTERN_KINDS
from logmill.llm.secrets.scan import find_secrets, train_tagger
from logmill.llm.suffix_tree.fitting import fit_suffix_tree
from logmill.llm.suffix_tree.scoring import score_texts
from logmill.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from logmill.llm.top_k import top_k
from logmill.llm.vectors import quantize_vector
from logmill.llm.vocabulary import (
    BPE_FILE,
    PIECES_FILE,
    read_ranked_pieces,
    resolve_tokenizer_path,
)
from logmill.llm.whitening.transform import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from logmill.runtime.scratch import materialize
from logmill.sources.tables import read_spread, read_table


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_table(spark, sf_dir, DOCUMENTS))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of 3/4 of the documents."""
    held_out = _in_fold(4, 2)
    doc_stats = materialize(with_statistics(_read_texts(spark, sf_dir)).drop("text"))
    labels = read_table(spark, sf_dir, LABELS).filter(~held_out)
    model = train_quality_model(doc_stats.join(labels, "doc_id", "left"))
    return score_quality(doc_stats, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that leak a benchmark item, with the item and the amount of overlap."""
    return find_leaks(_read_texts(spark, sf_dir), read_table(spark, sf_dir, BENCHMARK))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by integer inner product for every 50th embedding."""
    embeddings = read_table(spark, sf_dir, EMBEDDINGS)
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarise the result per document.

    Fifty short words fall below that threshold, so the last two columns report the number of
    passages over 50 words that are shared with another document, and their total word count.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col, expr("0L"), lambda acc, span: acc + span.end - span.start
        )

    docs = _read_texts(spark, sf_dir)
    counts = {
        "n_shared_passages": size("passages"),
        "n_shared_words": sum_span_lengths("passages"),
    }
    passages_by_doc = find_shared_passages(docs, 51).groupBy("doc_id")
    shared_stats = passages_by_doc.agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    dedup_stats = remove_repeats(docs, 400).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return dedup_stats.join(shared_stats, "doc_id", "left").fillna(0, list(counts))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: pattern match counts and digest, plus pattern and tagger spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = _read_texts(spark, sf_dir)
    return find_secrets(docs, train_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the documents."""
    held_out = _in_fold(3, 1)
    pieces = read_ranked_pieces(resolve_tokenizer_path(PIECES_FILE))
    model = train_language_model(
        read_spread(spark, sf_dir, DOCUMENTS).filter(~held_out), pieces
    )
    predictions = identify_languages(_read_texts(spark, sf_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on 6/7 of the corpus."""
    held_out = _in_fold(7, 2)
    docs = _read_texts(spark, sf_dir)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    encoded = encode_and_decode(
        _read_texts(spark, sf_dir), tokenizer, decoded_col="text"
    )
    decoded = encoded.select(
        "doc_id", "token_ids", sha2("text", 256).alias("decoded_sha256")
    )
    return with_computed_columns(
        decoded, "token_ids", "ids_sha256 string", _hash_token_ids
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    pages = extract_main_text(read_spread(spark, sf_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance.

    ``deviation`` is ``n ** 2`` times the squared distance from the mean, or null on long overflow.
    """
    offset = 1_000_000
    quantized = quantize_vector("embedding", 64, offset).alias("vector")
    materialized = materialize(
        read_spread(spark, sf_dir, EMBEDDINGS).select("vec_id", quantized)
    )
    vectors = materialized.filter(isnotnull("vector"))
    model = fit_whitening(vectors, 32, fill=offset)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(vectors.withColumn("deviation", _squared_deviation(model)), model)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(explained_variance, "place").alias("explained"),
            lit(identity_error(vectors, model)).alias("identity_error"),
        )
    )


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify each document's Merkle proof after lowercasing 1/5 of them to simulate tampering."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    tampered_digest = record_digest(
        *(lowercased if name == "text" else name for name in DOCUMENT_FIELDS)
    )
    presented_digest = when(_in_fold(5, 0), tampered_digest).alias("presented")
    manifest = build_manifest(
        read_spread(spark, sf_dir, DOCUMENTS), carried=[presented_digest]
    )
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        compute_root_from_proof(coalesce("presented", "leaf")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    pieces = tokenize_and_split(_read_texts(spark, sf_dir), tokenizer, 2048)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"), 2048
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_spread(spark, sf_dir, DOCUMENTS).select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``crc32(doc_id) % num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _squared_deviation(model: WhiteningModel) -> Column:
    """Sum ``(n * x - S) ** 2`` over the dimensions of ``vector``, returning null on overflow."""

    def squared_diff(value: Column, mean: Column) -> Column:
        diff = try_subtract(coalesce(value, lit(model.fill)), mean[0])
        scaled_diff = try_subtract(try_multiply(diff, lit(model.count)), mean[1])
        return try_multiply(scaled_diff, scaled_diff)

    means = lit([list(divmod(total, model.count)) for total in model.sums])
    squares = zip_with("vector", means.cast("array<array<long>>"), squared_diff)
    return aggregate(squares, lit(0).cast("long"), try_add)


def _hash_token_ids(ids: pa.ListArray) -> list[list[str]]:
    return [
        [hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids]
    ]
