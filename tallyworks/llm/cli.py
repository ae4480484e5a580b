"""Command-line interface for the corpus operators: ``python -m tallyworks.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import queries
from tallyworks.session import build_session
from tallyworks.sources.scratch import removing_scratch


def judge_urls(spark: SparkSession, data_dir: str, labelled_urls: str) -> DataFrame:
    """Allow or block each page using rules, falling back to a model trained on labelled URLs."""
    pages = queries.read_corpus_table(spark, data_dir, "pages")
    return queries.classify_urls(pages, spark.read.parquet(labelled_urls))


JOBS = {
    "count-tokens": queries.token_counts,
    "round-trip": queries.token_round_trip,
    "copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "contamination": queries.benchmark_overlap,
    "licenses": queries.license_scan,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "languages": queries.languages,
    "urls": judge_urls,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a directory of tables, then write the result or show its first rows."""
    options = vars(_parser().parse_args(argv))
    job, master, output = (options.pop(name) for name in ("job", "master", "output"))
    with removing_scratch():
        result = job(build_session(master), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks.llm")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: show its start"
        )
    for name in ("count-tokens", "round-trip"):
        subparsers.choices[name].add_argument(
            "--tokenizer-dir", help="default: $TOKENIZER_DIR"
        )
    subparsers.choices["urls"].add_argument(
        "--labelled-urls",
        required=True,
        help="Parquet table with the columns url and blocked",
    )
    return parser
