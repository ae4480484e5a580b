"""Extraction from a service that charges per request: a day with N pages costs N + 1 requests.

Each response determines whether another request is needed, so one task paginates each day and only
the days run in parallel. ``extraction.extract`` is faster on large days because it prefetches.
"""

import json
from collections.abc import Iterator, Mapping
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, substring_index, when

from tallyworks.functions.json_values import BEYOND_LIMITS
from tallyworks.plans.sales.extraction import resolve_token
from tallyworks.plans.sales.pages import get_sale_dates, page_file_name
from tallyworks.session import small_arrow_batches
from tallyworks.sources.named_files import TaskFileSystem
from tallyworks.sources.sales_service import NOT_FOUND, OK, PageFetcher, SalesService
from tallyworks.sources.scratch import materialize
from tallyworks.sources.zones import (
    AtomicFolder,
    check_no_overlap,
    parse_days,
    explode_days,
)

LAST_REQUEST_SCHEMA = "sale_date date, last_page int, status int, outcome string"


def extract_metered(
    spark: SparkSession,
    service: SalesService,
    targets: Mapping[str | date, str],
    *,
    token: str | None = None,
) -> DataFrame:
    """Overwrite each date's folder in ``targets`` with that day's pages, saved byte for byte.

    Folder names are arbitrary, but all must be on the same file system. An error on page 1 leaves
    the folder unchanged. Failed requests are not retried, and a retried task resumes after its last
    saved response. The token defaults to the ``AUTH_TOKEN`` environment variable.

    Returns ``(sale_date, page, status, outcome, file_name)`` for every request. Evaluating the
    result sends no new requests. ``outcome`` is ``saved`` or the reason pagination stopped.
    """
    days = parse_days(targets)
    token = resolve_token(token)
    if len(days) < len(targets):
        raise ValueError("a date is given twice")
    folders = {str(day): AtomicFolder.at(spark, path) for day, path in targets.items()}
    check_no_overlap(folder.current for folder in folders.values())

    with folders[str(days[0])].draft() as draft:
        draft_uri = draft.uri
        days_df = spark.range(1, numPartitions=1).select(explode_days(days))
        downloads = service.walk_days(
            days_df,
            token,
            lambda day, fetch_page: download_day_pages(day, fetch_page, draft_uri),
            LAST_REQUEST_SCHEMA,
        )
        with small_arrow_batches(spark):
            last_requests = materialize(downloads, "last-requests")
        first_page_failed = (col("last_page") == 1) & col("outcome").isin(
            "error", BEYOND_LIMITS
        )
        for day in get_sale_dates(last_requests.filter(~first_page_failed)):
            folders[str(day)].replace_with(draft / day)

    is_saved = col("page") < col("last_page")
    return last_requests.withColumn(
        "page", explode(sequence(lit(1), "last_page"))
    ).select(
        "sale_date",
        "page",
        when(is_saved, OK).otherwise(col("status")).alias("status"),
        when(is_saved, "saved").otherwise(col("outcome")).alias("outcome"),
        when(is_saved, substring_index(page_file_name(), "/", -1)).alias("file_name"),
    )


def download_day_pages(day: date, fetch_page: PageFetcher, draft_uri: str) -> dict:
    """Save a day's pages under ``draft_uri`` and return the details of its last request."""
    fs = TaskFileSystem(draft_uri)
    completion_marker = f"_ended/{day}"
    if not fs.exists(completion_marker):
        for page, name in _unsaved_pages(day, fs):
            status, body = fetch_page(page)
            if (outcome := classify_response(status, body)) != "saved":
                break
            fs.save(name, body.encode())
        last_request = {"last_page": page, "status": status, "outcome": outcome}
        fs.save(completion_marker, json.dumps(last_request).encode())
    return {"sale_date": day, **json.loads(fs.read(completion_marker))}


def classify_response(status: int | None, body: str | None) -> str:
    """Return ``saved`` or the response's stop reason, mirroring ``extraction.classify_answers``."""
    if status != OK:
        return "missing" if status == NOT_FOUND else "error"
    try:
        # ``int`` rejects NaN and Infinity, which are invalid JSON; ``float`` has no digit limit.
        value = json.loads(body or "", parse_constant=int, parse_int=float)
    except ValueError:
        return "bad_json"
    except RecursionError:
        return BEYOND_LIMITS
    return "saved" if value else "empty"


def _unsaved_pages(day: date, fs: TaskFileSystem) -> Iterator[tuple[int, str]]:
    saved_count = len(fs.sizes(str(day), ".json"))
    return ((page, f"{day}/sales_{day}_{page}.json") for page in count(saved_count + 1))
