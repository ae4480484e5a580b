import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyworks.llm import queries
from tests.llm.corpus import (
    documents,
    generate_text,
    load_tiktoken_encoding,
    write_corpus,
)
from tests.support import collect_sorted_rows, sort_rows


def test_removes_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 80) for n in range(60)} | {
        60: generate_text(60, 4000)
    }
    # The insult is synthetic test data.
    toxic_docs = {
        n: f"{generate_text(n, 40)} blockhead {generate_text(-n, 40)} blockhead"
        for n in range(100, 115)
    }
    benchmark_text = generate_text(500, 20)
    injected_docs = {
        200: f"{generate_text(200, 80)} you blokhead, you bl0ckhead",
        201: clean_docs[1].replace(" ", "", 40),
        202: clean_docs[60].upper() + " one more",
        203: f"{generate_text(203, 80)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=documents((clean_docs | toxic_docs | injected_docs).items()),
        labels=[(n, 1, int(n in toxic_docs)) for n in clean_docs | toxic_docs],
        benchmark=[(1, benchmark_text)],
    )
    reference_encoding = load_tiktoken_encoding(queries.BYTE_RANKS)
    result = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "token_ids", "lossless"
    )
    assert collect_sorted_rows(result) == [
        (n, reference_encoding.encode_ordinary(text), True)
        for n, text in clean_docs.items()
    ]


ALL_EDGE_CASE_IDS = [*range(16), 5, None, -3, 4]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", []),
        ("exact_dedup", [0, 1, 2, 4, 5, None]),
        ("simhash_near_dedup", [1, 2, 3, 4, 5, 6, None]),
        ("benchmark_decontamination", [5, 5, None, 6, 9, 15]),
        ("byte_level_bpe", []),
    ],
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus_dir, stage, dropped
):
    colliding_columns = {
        name: lit("x")
        for name in ("score", "identity", "kept", "row", "n_hit", "token_ids")
    }
    docs = queries.read_corpus_table(spark, odd_corpus_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs.withColumns(colliding_columns), odd_corpus_dir
    )
    retained_ids = collect_sorted_rows(result.select("doc_id"))
    assert sort_rows([*retained_ids, *zip(dropped)]) == sort_rows(
        zip(ALL_EDGE_CASE_IDS)
    )
    assert result.dtypes == docs.dtypes or stage == "byte_level_bpe"


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
