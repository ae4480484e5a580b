from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    longest_text_suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    benchmark_items = [
        (10, "WORLD it s"),
        (9, "see"),
        (9, "see"),
        (3, None),
        (4, "?"),
        (None, "straße"),
    ]
    invalid_labels = [(6, None, None), (None, 1, 1), (11, 0, 7), (99, 1, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=documents(EDGE_CASE_ROWS),
        labels=[(0, 0, 0), (5, 1, 0), (5, 1, 1), *invalid_labels],
        benchmark=[*benchmark_items, (6, "hello it 2024"), (5, longest_text_suffix)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir: str) -> str:
    """Return the directory of generated tables with enough held-out labels to evaluate a classifier."""
    return str(Path(sample_dir).with_name("sf0.1"))
