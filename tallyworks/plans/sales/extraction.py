"""Extract pages from the sales service into one raw JSON file per page."""

import logging
import os
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from tallyworks.functions import json_values as J
from tallyworks.plans.sales.pages import get_sale_dates, page_file_name
from tallyworks.session import small_arrow_batches
from tallyworks.sources.named_files import write_files_lazily
from tallyworks.sources.sales_service import NOT_FOUND, OK, PAGE_KEY, SalesService
from tallyworks.sources.scratch import Scratch, materialize
from tallyworks.sources.zones import Days, Zone, parse_days, explode_days

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "AUTH_TOKEN"
MAX_PAGE = 2**31 - 1
# Stop reasons that mean the service may still have more pages for the day.
FAILURE_STOP_REASONS = ("error", "bad_json", J.BEYOND_LIMITS)


class ExtractionError(RuntimeError):
    """Raised with ``on_error="fail"`` when the service fails before a day is fully extracted."""


def extract(
    spark: SparkSession,
    service: SalesService,
    days: Days,
    raw_dir: str,
    *,
    token: str | None = None,
    on_error: Literal["stop", "fail"] = "stop",
) -> DataFrame:
    """Overwrite each day's ``<raw_dir>/sales/<day>`` with the pages fetched from the service.

    Pages are saved byte for byte, starting at 1 and stopping at the first that is ``missing``,
    ``error``, ``bad_json``, ``beyond_limits`` (exceeds parser limits) or ``empty``. An error on
    page 1 leaves the day unchanged, so an outage does not delete existing data. With
    ``on_error="fail"``, any incomplete day raises and nothing is overwritten. The token defaults
    to the ``AUTH_TOKEN`` environment variable.

    Returns ``(sale_date, pages_saved, records_saved, stop_reason, replaced)`` for each day.
    """
    days = parse_days(days)
    zone = Zone(spark, raw_dir)
    token = resolve_token(token)
    if on_error not in ("stop", "fail"):
        raise ValueError("on_error must be 'stop' or 'fail'")

    with Scratch(spark, "extraction") as scratch, zone.draft() as draft:
        content = when(isnull("stop_reason"), col("body")).alias("content")
        responses = scan_pages(spark, service, days, token, scratch)
        files = responses.select(
            "sale_date",
            "stop_reason",
            "records",
            page_file_name().alias("name"),
            content,
        )
        with small_arrow_batches(spark):
            report = materialize(
                _build_daily_report(write_files_lazily(files, draft.uri)),
                "extraction-report",
            )
        outcomes = sorted(report.collect())

        incomplete_days = [
            day for day in outcomes if day.stop_reason in FAILURE_STOP_REASONS
        ]
        for day in incomplete_days:
            log.warning(
                "sales of %s stopped at page %d: %s",
                day.sale_date,
                day.pages_saved + 1,
                day.stop_reason,
            )
        if incomplete_days and on_error == "fail":
            raise ExtractionError(
                f"incomplete days: {', '.join(str(day.sale_date) for day in incomplete_days)}"
            )
        zone.publish(draft, [day.sale_date for day in outcomes if day.replaced])
    return report


def scan_pages(
    spark: SparkSession,
    service: SalesService,
    days: list[date],
    token: str,
    scratch: Scratch,
) -> DataFrame:
    """Fetch each day's responses, up to and including the one that ends pagination.

    The page count is not known in advance, and sequential pagination would run the largest day in
    a single task. Pages are instead requested in growing windows, each distributed across tasks.
    Each window is persisted to ``scratch`` so downstream steps never call the service again.
    """
    if service.first_window < 1:
        raise ValueError("the first window must hold at least one page")
    first, last = 1, service.first_window
    while True:
        batch = scratch.save(
            classify_answers(
                service.fetch(_build_page_requests(spark, days, first, last), token)
            )
        )
        days = sorted(
            set(days) - set(get_sale_dates(batch.filter("stop_reason IS NOT NULL")))
        )
        if not days:
            break
        first = last + 1
        last = min(max(last * service.window_growth, last + 1), MAX_PAGE)

    responses = scratch.read_all()
    last_pages = (
        responses.filter("stop_reason IS NOT NULL")
        .groupBy("sale_date")
        .agg(F.min("page").alias("last_page"))
    )
    return (
        responses.join(broadcast(last_pages), "sale_date")
        .filter("page <= last_page")
        .drop("last_page")
    )


def classify_answers(responses: DataFrame) -> DataFrame:
    """Add ``stop_reason`` (null if the page should be saved) and ``records`` (its array length)."""
    document = col("document")
    stop_reason = (
        when(col("status") == NOT_FOUND, "missing")
        .when(~col("status").eqNullSafe(OK), "error")
        .when(document.isNull(), J.parse_failure_reason())
        .when(J.is_empty(document), "empty")
    )
    record_count = zeroifnull(
        when(col("status") == OK, array_size(J.as_array(document)))
    )
    return (
        J.with_document(responses, fail_beyond_limits=False)
        .withColumns({"stop_reason": stop_reason, "records": record_count})
        .drop("document")
    )


def find_changed_days(responses: DataFrame) -> list[date]:
    """Return the days that need a reload because a page has more than one response."""
    return get_sale_dates(responses.groupBy(*PAGE_KEY).count().filter("count > 1"))


def resolve_token(token: str | None) -> str:
    """Validate and return the access token, falling back to the environment variable."""
    token = (token or os.environ.get(TOKEN_ENV_VAR, "")).strip()
    if not token:
        raise PermissionError(f"no access token: pass one or set {TOKEN_ENV_VAR}")
    # The HTTP library would also reject this header, but its error message would leak the token.
    if not (token.isascii() and token.isprintable()):
        raise PermissionError(
            "the access token holds characters that a header cannot carry"
        )
    return token


def _build_page_requests(
    spark: SparkSession, days: list[date], first: int, last: int
) -> DataFrame:
    return spark.range(first, last + 1).select(
        explode_days(days), col("id").cast("int").alias("page")
    )


def _build_daily_report(responses: DataFrame) -> DataFrame:
    report = responses.groupBy("sale_date").agg(
        count_if(isnull("stop_reason")).alias("pages_saved"),
        F.sum("records").alias("records_saved"),
        F.max("stop_reason").alias("stop_reason"),
    )
    first_page_failed = col("stop_reason").isin("error", J.BEYOND_LIMITS) & (
        col("pages_saved") == 0
    )
    return report.withColumn("replaced", ~first_page_failed)
