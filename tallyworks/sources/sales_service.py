"""Clients for the paginated sales service: live over HTTP or replayed from a response log."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from http.client import HTTPException
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.session import task_count

OK = 200
UNAUTHORIZED = 401
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500

PAGE_KEY = ["sale_date", "page"]

PageResponse = tuple[int | None, str | None]
Transport = Callable[[str, str, float], PageResponse]
PageFetcher = Callable[[int], PageResponse]
DayPaginator = Callable[[date, PageFetcher], dict]


class SalesService(Protocol):
    """Interface for fetching sales pages, either in bulk or sequentially for each day."""

    first_window: int
    """Number of pages to request per day initially, while the page count is unknown."""

    window_growth: int
    """Factor by which the page window grows when a day has more pages."""

    def fetch(self, requests: DataFrame, token: str) -> DataFrame:
        """Add ``status`` (null if the request failed) and ``body`` to ``(sale_date, page)`` rows."""

    def walk_days(
        self, days: DataFrame, token: str, paginate: DayPaginator, schema: str
    ) -> DataFrame:
        """Run ``paginate`` on the executors and return its result row for each ``sale_date``.

        ``paginate`` receives a page fetcher that makes exactly one request per call and must be
        called in ascending page order.
        """


def http_get(url: str, token: str, timeout: float) -> PageResponse:
    """Send a single GET request. The token is not forwarded on redirects."""
    request = urllib.request.Request(url)
    request.add_unredirected_header("Authorization", token)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status, content = response.status, response.read()
    except urllib.error.HTTPError as http_error:
        return http_error.code, None
    except (OSError, HTTPException):
        return None, None
    try:
        return status, content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return status, None


@dataclass(frozen=True)
class HttpSalesService:
    """Sends ``GET <base_url>/sales?date=&page=`` from at most ``connections`` concurrent tasks."""

    base_url: str
    connections: int = 16
    first_window: int = 4
    window_growth: int = 2
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def fetch(self, requests: DataFrame, token: str) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    status, body = self._get(
                        request["sale_date"], request["page"], token
                    )
                    row = batch.slice(index, 1).append_column(
                        "status", pa.array([status], pa.int32())
                    )
                    yield row.append_column("body", pa.array([body], pa.string()))

        partitioned_df = requests.select(*PAGE_KEY).repartition(
            self.connections, *PAGE_KEY
        )
        return partitioned_df.mapInArrow(
            fetch_partition, "sale_date date, page int, status int, body string"
        )

    def walk_days(
        self, days: DataFrame, token: str, paginate: DayPaginator, schema: str
    ) -> DataFrame:
        no_retry_client = replace(self, attempts=1)
        arrow_schema = _ddl_to_arrow_schema(schema)

        def paginate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for day in batch["sale_date"].to_pylist():
                    result = paginate(
                        day, partial(no_retry_client._get, day, token=token)
                    )
                    yield pa.RecordBatch.from_pylist([result], arrow_schema)

        return days.repartition(self.connections, "sale_date").mapInArrow(
            paginate_partition, schema
        )

    def _get(self, day: object, page: int, token: str) -> PageResponse:
        """Request a page, retrying transient failures with exponential backoff."""
        url = f"{self.base_url.rstrip('/')}/sales?date={day}&page={page}"
        status, body = self.transport(url, token, self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status != TOO_MANY_REQUESTS
                and status < SERVER_ERROR
            ):
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self.transport(url, token, self.timeout_seconds)
        return status, body


@dataclass(frozen=True)
class RecordedSalesService:
    """Replays a response log, returning each page's latest response, or 404 if there is none.

    Each page window scans the log and extra requests are cheap, so windows grow quickly. If
    ``accepted_token`` is set, any other token gets a 401, matching the live service.
    """

    responses: DataFrame
    accepted_token: str | None = field(default=None, repr=False)
    first_window: int = 256
    window_growth: int = 16

    def fetch(self, requests: DataFrame, token: str) -> DataFrame:
        if self.accepted_token not in (None, token):
            return requests.withColumns(
                {"status": lit(UNAUTHORIZED), "body": lit(None).cast("string")}
            )
        matching_responses = self.responses.join(requests, PAGE_KEY, "left_semi")
        # Resolve each request's response ID first, so the bodies are shuffled only once.
        resolved_requests = requests.join(
            _latest_ids(matching_responses), PAGE_KEY, "left"
        )
        joined_df = resolved_requests.join(
            matching_responses, [*PAGE_KEY, "response_id"], "left"
        )
        status = when(isnull("response_id"), NOT_FOUND).otherwise(col("status"))
        return joined_df.select(*PAGE_KEY, status.alias("status"), "body")

    def walk_days(
        self, days: DataFrame, token: str, paginate: DayPaginator, schema: str
    ) -> DataFrame:
        is_unauthorized = self.accepted_token not in (None, token)
        arrow_schema = _ddl_to_arrow_schema(schema)

        def fetch_page(
            day_responses: Iterator[dict], cursor: dict, page: int
        ) -> PageResponse:
            while cursor["page"] < page and (
                next_response := next(day_responses, None)
            ):
                cursor.update(next_response)
            if is_unauthorized or cursor["page"] != page:
                return UNAUTHORIZED if is_unauthorized else NOT_FOUND, None
            return cursor["status"], cursor["body"]

        def paginate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            )
            for day, day_responses in groupby(
                responses, key=lambda response: response["sale_date"]
            ):
                result = paginate(day, partial(fetch_page, day_responses, {"page": 0}))
                yield pa.RecordBatch.from_pylist([result], arrow_schema)

        responses_df = days.join(
            latest_responses(self.responses), "sale_date", "left"
        ).fillna({"page": 0})
        partitioned_df = responses_df.repartition(
            task_count(days.sparkSession), "sale_date"
        )
        return partitioned_df.sortWithinPartitions(*PAGE_KEY).mapInArrow(
            paginate_partition, schema
        )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the response with the highest ID for each page, selected without reading bodies."""
    return responses.join(
        _latest_ids(responses).select("response_id"), "response_id", "left_semi"
    )


def _latest_ids(responses: DataFrame) -> DataFrame:
    return responses.groupBy(*PAGE_KEY).agg(F.max("response_id").alias("response_id"))


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
