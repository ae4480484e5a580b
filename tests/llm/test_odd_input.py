"""Edge-case input tests shared by all operators."""

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm import byte_bpe, queries
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.exact_dedup import find_copies
from tallyworks.llm.language_id import fit_profiles, identify_language
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.quality import fit_quality, score_quality
from tallyworks.llm.simhash import find_near_copies
from tallyworks.llm.token_counts import count_tokens
from tallyworks.llm.toxicity import fit_toxicity, score_toxicity
from tallyworks.llm.url_filter import UrlModel, filter_urls
from tallyworks.llm.vocabulary import ByteVocabulary
from tests.llm.corpus import stored
from tests.support import collect_sorted_rows, sort_rows

CONFLICTING_COLUMN_NAMES = (
    """score SCORE n_tokens token_ids lang_pred fingerprint component_id keep_id kept
    n_words n_hit license words start host path rule verdict content range run plain
    a.b `c""".split()
)


def load_byte_vocabulary():
    return ByteVocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))


OPERATORS = {
    "token_counts": lambda docs: count_tokens(docs, load_byte_vocabulary()),
    "licenses": scan_licenses,
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, docs)),
    "exact_dedup": find_copies,
    "simhash": find_near_copies,
    "url_filter": lambda docs: filter_urls(
        docs, UrlModel(1.0), queries.URL_RULES, url="text"
    ),
    "byte_bpe": lambda docs: byte_bpe.encode(docs, load_byte_vocabulary()),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", lit(1))
    ),
    "quality": lambda docs: score_quality(
        docs, fit_quality(docs, docs), "lang", "lang"
    ),
    "language_id": lambda docs: identify_language(docs, fit_profiles(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_and_invalid_utf8(frame, name):
    # The second text is deliberately invalid UTF-8.
    rows = [
        (1, b"All rights reserved http://a.net/", "en", 1),
        (2, b"caf\xe9 \xff", None, 0),
    ]
    docs = frame("doc_id bigint, text binary, lang string, label int", rows)
    docs = docs.withColumn("text", col("text").cast("string"))
    baseline_df = OPERATORS[name](docs).drop("text")
    extra_columns_df = OPERATORS[name](
        docs.select("*", *(lit("x").alias(n) for n in CONFLICTING_COLUMN_NAMES))
    )
    assert collect_sorted_rows(
        extra_columns_df.select(baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)
    assert baseline_df.count() == 2


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.quality_scores, queries.languages]
)
def test_every_row_gets_a_score(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    rows = query(spark, data_dir).collect()
    ids = stored(data_dir, "documents", "doc_id")
    assert sort_rows((row.doc_id,) for row in rows) == sort_rows(ids)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_license_scan_returns_one_row_per_doc_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids = set(stored(data_dir, "documents", "doc_id"))
    report = queries.license_scan(spark, data_dir).select("doc_id", "has_license")
    assert collect_sorted_rows(report) == sort_rows((doc_id, False) for doc_id, in ids)
