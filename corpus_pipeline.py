"""Corpus pipeline: toxicity filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages handle edge cases the same way. Null text is treated as empty,
and text is never truncated. Nulls in other columns pass through; null ids sort last in tie-breaks.
Rows with the same id but different text are distinct documents. Empty input produces empty output,
and all input columns outside ``DOCUMENT_COLUMNS`` are dropped, regardless of name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from tallyworks.llm import byte_bpe, queries
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.exact_dedup import find_copies
from tallyworks.llm.simhash import find_near_copies
from tallyworks.llm.toxicity import score_toxicity
from tallyworks.llm.vocabulary import ByteVocabulary
from tallyworks.operators.joins import lookup
from tallyworks.sources.scratch import Scratch, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that the trained toxicity model scores below the threshold, including duplicates."""
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") < queries.THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return _filter_and_deduplicate(
        docs, find_copies(docs, doc_id=_document_key()), col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster."""
    clusters_df = find_near_copies(
        docs, shingle_words=4, max_distance=4, doc_id=_document_key()
    )
    return _filter_and_deduplicate(
        docs, clusters_df, col("doc_id") == col("component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that have no n-gram overlap with any benchmark item, including duplicates."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    contaminated_df = find_contamination(
        docs, benchmark_df, doc_id=_document_key()
    ).filter("n_hit > 0")
    contaminated_keys_df = contaminated_df.select(col("doc_id").alias("identity"))
    return (
        _with_document_key(docs)
        .join(contaminated_keys_df, "identity", "left_anti")
        .drop("identity")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``; ``lossless`` flags an exact decode round trip."""
    vocabulary = ByteVocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    original_bytes = coalesce("text", lit("")).cast("binary")
    return byte_bpe.encode(docs.select(*DOCUMENT_COLUMNS), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (byte_bpe.decode("token_ids", vocabulary) == original_bytes).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each result as Parquet in shared scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.release_earlier()
    return docs


def _document_key() -> Column:
    """Build a composite key that sorts by id, nulls last, and distinguishes texts sharing an id."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(_document_key().alias("identity"), *DOCUMENT_COLUMNS)


def _filter_and_deduplicate(
    docs: DataFrame, decisions_df: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return one row per retained document, aggregating full rows only for duplicated keys."""
    key_counts_df = decisions_df.groupBy(col("doc_id").alias("identity")).agg(
        bool_or(keep_condition).alias("stays"), count("*").alias("rows")
    )
    retained_keys_df = materialize(key_counts_df.filter("stays"), "chosen-documents")
    unique_df, duplicates_df = (
        lookup(
            _with_document_key(docs),
            retained_keys_df.filter(count_filter),
            "identity",
            "left_semi",
        )
        for count_filter in ("rows = 1", "rows > 1")
    )
    deduplicated_df = duplicates_df.groupBy("identity").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("row")
    )
    return unique_df.drop("identity").unionByName(deduplicated_df.select("row.*"))
