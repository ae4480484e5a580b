"""Queries that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    col,
    crc32,
    get,
    isnotnull,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tallyworks.llm import byte_bpe
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.exact_dedup import find_copies
from tallyworks.llm.language_id import fit_profiles, identify_language
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.quality import fit_quality, score_quality
from tallyworks.llm.simhash import find_near_copies
from tallyworks.llm.token_counts import count_tokens
from tallyworks.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyworks.llm.url_filter import Rule, filter_urls, fit_url_model
from tallyworks.llm.vocabulary import ByteVocabulary, PieceVocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
THRESHOLD = 0.5
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which should have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``); only the driver needs it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    vocabulary = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the containment of its best match."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        isnotnull("license").alias("has_license"),
        "license",
        "containment",
        array_join("licenses", ",").alias("licenses"),
        get("matches", 0)["first_word"].alias("first_word"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _training_labels(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    return find_copies(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_copies(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def classify_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block pages by ``URL_RULES``, falling back to a model fit on ``(url, blocked)``."""
    classified = filter_urls(pages, fit_url_model(labelled_urls), URL_RULES, THRESHOLD)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    vocabulary = ByteVocabulary(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(byte_bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document covered by benchmark 10-grams, and report the items hit.

    ``n_near_items`` counts additional items that match with gaps of one or two words.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    near_items = array_except(array_compact("spans.item_id"), "item_ids")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size(near_items).cast("bigint").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, _training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model, host="source", path="lang").select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).alias("keep"),
        "text_score",
        "host_rate",
        "path_rate",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting the profiles with one of three folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(3).eqNullSafe(1)
    predictions = identify_language(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _label_is_held_out() -> Column:
    return _fold_id(5).eqNullSafe(0)


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))
