"""Continuous staging of the sales service's responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.json_values import BEYOND_LIMITS
from tallyworks.functions.sums import sum_or_zero
from tallyworks.operators.merge import partition_filter
from tallyworks.plans.sales.pages import select_valid_records, validate_pages, rejected
from tallyworks.session import run_concurrently
from tallyworks.sources.sales_service import OK, PAGE_KEY
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import BatchId, PartitionFilter, Table
from tallyworks.streaming.runner import StreamOptions, for_each_batch

RESPONSE_KEY_SCHEMA = "sale_date date, page int, response_id bigint"
RECORDS_SCHEMA = f"{RESPONSE_KEY_SCHEMA}, record_no int, client string, purchase_date string, product string, price int"
REJECTED_SCHEMA = f"{RESPONSE_KEY_SCHEMA}, record_no int, reason string, field_name string, json string"
PAGES_SCHEMA = f"{RESPONSE_KEY_SCHEMA}, records_staged bigint, records_rejected bigint, total_price bigint"


class StagedSales:
    """Staging tables for the latest response to each page.

    The tables ``records``, ``rejected`` and ``pages`` are partitioned by ``sale_date``. Newer
    responses are appended, and all three tables are filtered to the latest responses on read, so
    correcting a page needs no rewrite. Superseded records and pages are dropped during compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._records = Table(
            spark, f"{root}/records", RECORDS_SCHEMA, partition_by="sale_date"
        )
        self._rejected = Table(
            spark, f"{root}/rejected", REJECTED_SCHEMA, partition_by="sale_date"
        )
        self._pages = Table(
            spark, f"{root}/pages", PAGES_SCHEMA, partition_by="sale_date"
        )

    def pages(self, date_filter: PartitionFilter = None) -> DataFrame:
        """Return each page's latest response and its totals."""
        return _get_latest_responses(self._pages.read(date_filter))

    def records(self, date_filter: PartitionFilter = None) -> DataFrame:
        """Return the valid sales records from the latest responses."""
        return self._of_winners(self._records.read(date_filter), date_filter)

    def rejected(self, date_filter: PartitionFilter = None) -> DataFrame:
        """The winning responses' other elements, and the pages beyond the parser's limits."""
        rejected_df = self._rejected.read(date_filter)
        return self._of_winners(rejected_df, date_filter).unionByName(
            rejected_df.filter("record_no = 0")
        )

    def merge(
        self, validated_df: DataFrame, batch: BatchId, retention_seconds: float
    ) -> None:
        """Stage responses newer than their page's stored one, reading only the affected partitions."""
        date_filter = partition_filter(validated_df, "sale_date")
        is_unparsed = expr("record_no = 0 AND fault IS NOT NULL")
        with Scratch(self._spark, "winning-pages") as scratch:
            latest_responses = scratch.save(
                self._winners(validated_df.filter(~is_unparsed), date_filter)
            )
            elements = validated_df.join(latest_responses, "response_id", "left_semi")
            rejected_df = rejected(
                elements.unionByName(validated_df.filter(is_unparsed))
            )
            append_tasks = [
                partial(
                    self._records.append, select_valid_records(elements), batch=batch
                ),
                partial(self._rejected.append, rejected_df, batch=batch),
            ]
            run_concurrently(self._spark, append_tasks)
            # Write pages last, so the batch becomes visible only once it is complete and a replay
            # selects the same responses.
            self._pages.append(latest_responses, batch=batch)
        self._records.tidy(
            retention_seconds,
            lambda df: self._of_winners(df, partition_filter(df, "sale_date")),
        )
        self._rejected.tidy(retention_seconds)
        self._pages.tidy(retention_seconds, _get_latest_responses)

    def _of_winners(self, df: DataFrame, date_filter: PartitionFilter) -> DataFrame:
        return df.join(self.pages(date_filter), [*PAGE_KEY, "response_id"], "left_semi")

    def _winners(
        self, validated_df: DataFrame, date_filter: PartitionFilter
    ) -> DataFrame:
        response_totals = validated_df.groupBy(*PAGE_KEY, "response_id").agg(
            count("record.price").alias("records_staged"),
            count("fault").alias("records_rejected"),
            sum_or_zero("record.price").alias("total_price"),
        )
        stored_ids = (
            self._pages.read(date_filter)
            .groupBy(*PAGE_KEY)
            .agg(F.max("response_id").alias("stored_id"))
        )
        return (
            _get_latest_responses(response_totals)
            .join(stored_ids, PAGE_KEY, "left")
            .filter("stored_id IS NULL OR response_id > stored_id")
        )


def stage_responses(
    responses: DataFrame, root: str, options: StreamOptions
) -> StreamingQuery:
    """Continuously merge ``responses`` into the ``StagedSales`` tables under ``root``.

    A response that failed or whose body is not a JSON array is skipped and replaces nothing.
    """
    validated_df = validate_pages(
        responses.filter(col("status") == OK).select(*PAGE_KEY, "response_id", "body")
    )
    eligible_df = validated_df.filter(
        f"record_no > 0 OR fault IS NULL OR fault.reason = '{BEYOND_LIMITS}'"
    )
    staged_sales = StagedSales(responses.sparkSession, root)
    merge_batch = partial(
        staged_sales.merge, retention_seconds=options.retention_seconds
    )
    return for_each_batch(eligible_df, merge_batch, options)


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    latest = F.max(
        struct("response_id", "records_staged", "records_rejected", "total_price")
    )
    return (
        responses.groupBy(*PAGE_KEY)
        .agg(latest.alias("latest"))
        .select(*PAGE_KEY, "latest.*")
    )
