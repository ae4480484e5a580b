import pytest
from pyspark.errors import AnalysisException

from tallyworks.llm import cli, queries
from tallyworks.sources import scratch
from tests.llm.corpus import documents, write_corpus
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_writes_output_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        tmp_path, documents=documents([(1, "ab"), (2, "a b"), (3, "c")])
    )
    shared_dir = tmp_path / "shared"
    output_dir = str(tmp_path / "copies")
    monkeypatch.setattr(scratch, "shared_dir", lambda session: str(shared_dir))
    cli.main(["copies", "--data-dir", data_dir, "--output", output_dir])
    canonical_ids = spark.read.parquet(output_dir).select("doc_id", "keep_id")
    assert collect_sorted_rows(canonical_ids) == [(1, 2), (2, 2), (3, 3)]
    assert not list(shared_dir.iterdir())


def test_existing_output_dir_is_not_overwritten(tmp_path):
    data_dir = write_corpus(tmp_path, documents=documents([(1, "a")]))
    tokenizer_args = [
        "--tokenizer-dir",
        str(queries.resolve_tokenizer_path(queries.PIECE_MODEL).parent),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(
            [
                "count-tokens",
                "--data-dir",
                data_dir,
                "--output",
                data_dir,
                *tokenizer_args,
            ]
        )


def test_classifies_urls_using_provided_labels(spark, frame, tmp_path):
    # These URLs are synthetic test data.
    labelled_urls = [("http://casino.test/", True), ("http://museum.test/", False)]
    pages = [(1, "http://big-casino.test/", None), (2, "http://old-museum.test/", None)]
    labels_dir = str(tmp_path / "labelled")
    output_dir = str(tmp_path / "verdicts")
    frame("url string, blocked boolean", labelled_urls).write.parquet(labels_dir)
    data_dir = write_corpus(tmp_path, pages=pages)
    cli.main(
        [
            "urls",
            "--data-dir",
            data_dir,
            "--labelled-urls",
            labels_dir,
            "--output",
            output_dir,
        ]
    )
    verdicts = spark.read.parquet(output_dir).select("page_id", "verdict")
    assert collect_sorted_rows(verdicts) == [(1, "block"), (2, "allow")]
