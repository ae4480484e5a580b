"""Data quality checks for missed, rejected, revised and duplicate records in the sales feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from tallyworks.functions import json_values as J
from tallyworks.functions.sums import sum_or_zero
from tallyworks.operators.joins import lookup
from tallyworks.plans.sales.pages import (
    SALE_FIELDS,
    select_valid_records,
    validate_pages,
    get_current_pages,
    explode_elements,
    rejected,
    parse_valid_sales,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.sales_service import OK, PAGE_KEY
from tallyworks.sources.scratch import Scratch, materialize
from tallyworks.sources.table import Table


def quarantine(
    responses: DataFrame, sales_table: Table, quarantine_table: Table
) -> None:
    """Write each element of the current pages to either the sales table or the quarantine table.

    Unlike staging, where one invalid record fails the whole day, this keeps every valid sale.
    """
    pages = get_current_pages(responses).select(*PAGE_KEY, "body")
    with Scratch(responses.sparkSession, "quarantine") as scratch:
        validated = scratch.save(validate_pages(pages))
        run_concurrently(
            responses.sparkSession,
            [
                lambda: sales_table.replace(select_valid_records(validated)),
                lambda: quarantine_table.replace(rejected(validated)),
            ],
        )


def audit_feed(responses: DataFrame) -> DataFrame:
    """Report the page where each day's extraction stops and the valid pages missed after it."""
    record_count = array_size(J.as_array(col("document"))).alias("records")
    valid_pages = materialize(
        J.with_document(get_current_pages(responses)).select(*PAGE_KEY, record_count),
        "page-lengths",
    )
    valid_pages = valid_pages.filter("records > 0")
    daily_stats = responses.groupBy("sale_date").agg(
        count("*").alias("responses"),
        count_if(~col("status").eqNullSafe(OK)).alias("failed_responses"),
    )

    # The first gap is either page 1 or directly after a valid page, so no per-day sort is needed.
    next_pages = valid_pages.filter("page >= 1").selectExpr(
        "sale_date", "page + 1L AS page"
    )
    gaps = next_pages.union(daily_stats.select("sale_date", lit(1))).join(
        valid_pages, PAGE_KEY, "left_anti"
    )
    first_gaps = gaps.groupBy("sale_date").agg(
        F.min("page").cast("int").alias("first_bad_page")
    )

    is_after_gap = col("page") > col("first_bad_page")
    counts = (
        lookup(valid_pages, first_gaps, "sale_date")
        .groupBy("sale_date")
        .agg(
            count("*").alias("good_pages"),
            count_if(is_after_gap).alias("stranded_pages"),
            sum_or_zero(when(is_after_gap, col("records"))).alias("stranded_records"),
        )
    )
    audit = (
        daily_stats.join(first_gaps, "sale_date")
        .join(counts, "sale_date", "left")
        .fillna(0)
    )
    return audit.select(
        *daily_stats.columns,
        "good_pages",
        "first_bad_page",
        "stranded_pages",
        "stranded_records"
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count each (field, JSON type) pair per day and report the date it was first seen."""
    members = explode(J.as_object(col("element"))).alias("field_name", "value")
    fields = explode_elements(get_current_pages(responses)).select("sale_date", members)
    typed = fields.withColumn("json_type", J.json_type(col("value")))
    counts = typed.groupBy("sale_date", "field_name", "json_type").agg(
        count("*").alias("records")
    )
    field_type_window = Window.partitionBy("field_name", "json_type")
    return counts.withColumns(
        {
            "in_schema": col("field_name").isin(SALE_FIELDS),
            "first_seen": F.min("sale_date").over(field_type_window),
        }
    )


def compare_revisions(responses: DataFrame) -> DataFrame:
    """Return the sales whose count differs between a page's first and last array responses."""
    succeeded = responses.filter(col("status") == OK)
    # Few pages have multiple responses, so filter to those first and skip parsing the rest.
    repeated_pages = succeeded.groupBy(*PAGE_KEY).count().filter("count > 1")
    array_responses = J.with_document(
        lookup(succeeded, repeated_pages, PAGE_KEY, "left_semi")
    ).filter(J.as_array(col("document")).isNotNull())
    revised = array_responses.groupBy(*PAGE_KEY).agg(
        min_by("body", "response_id").alias("before"),
        max_by("body", "response_id").alias("after"),
    )
    versions = revised.filter("before != after").selectExpr(
        *PAGE_KEY, "stack(2, false, before, true, after) AS (is_after, body)"
    )
    counts = (
        parse_valid_sales(versions)
        .groupBy(*PAGE_KEY, *SALE_FIELDS)
        .agg(
            count_if(~col("is_after")).alias("count_before"),
            count_if("is_after").alias("count_after"),
        )
    )
    return counts.filter("count_before != count_after")


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return duplicate sales with their occurrence count, page count and sale date range."""
    per_page = sales.groupBy(*SALE_FIELDS, *PAGE_KEY).count()
    totals = per_page.groupBy(*SALE_FIELDS).agg(
        F.sum("count").alias("copies"),
        count("*").alias("page_count"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return totals.filter("copies > 1")
