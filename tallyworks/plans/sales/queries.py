"""Sales jobs that run against the ``sale_feed`` response log table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.sales import quality, reports, staging
from tallyworks.plans.sales.daily_load import load_days
from tallyworks.plans.sales.extraction import classify_answers, extract, scan_pages
from tallyworks.plans.sales.metered import extract_metered
from tallyworks.plans.sales.pages import (
    get_current_pages,
    get_sale_dates,
    page_file_name,
    parse_valid_sales,
    staged_file_name,
)
from tallyworks.sources.catalog import read_table
from tallyworks.sources.sales_service import PAGE_KEY, RecordedSalesService
from tallyworks.sources.scratch import Scratch, scratch_dir
from tallyworks.sources.table import Table

# Replays never call the live service, so a placeholder token is enough.
REPLAY_TOKEN = "replay"

EXTRACTION_REPORT = (
    "sale_date date, pages_saved bigint, records_saved bigint, stop_reason string"
)
REQUEST_REPORT = (
    "sale_date date, page int, status int, outcome string, file_name string"
)
LOAD_REPORT = (
    "sale_date date, outcome string, pages_saved bigint, files_converted bigint, "
    "records_staged bigint, total_price bigint"
)


def sales_page_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each page in the log independently and classify its response."""
    feed = read_table(spark, data_dir, "sale_feed")
    responses = RecordedSalesService(feed).fetch(
        feed.select(*PAGE_KEY).distinct(), REPLAY_TOKEN
    )
    return classify_answers(responses).drop("body")


def sales_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that an extraction would save, without writing to any zone."""
    feed = read_table(spark, data_dir, "sale_feed")
    responses = scan_pages(
        spark,
        RecordedSalesService(feed),
        get_sale_dates(feed),
        REPLAY_TOKEN,
        Scratch(spark, "pages"),
    )
    return responses.filter("stop_reason IS NULL").select(*PAGE_KEY, "records")


def sales_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and staging file paths for each page in the log."""
    pages = read_table(spark, data_dir, "sale_feed").select(*PAGE_KEY).distinct()
    return pages.withColumns(
        {
            "raw_file": page_file_name(),
            "staged_file": staged_file_name(page_file_name()),
        }
    )


def extract_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw zone from the log, and report each day's counts and stop reason."""
    feed = read_table(spark, data_dir, "sale_feed")
    if not (days := get_sale_dates(feed)):
        return spark.createDataFrame([], EXTRACTION_REPORT)
    service = RecordedSalesService(feed, REPLAY_TOKEN)
    base_dir = output_dir or scratch_dir(spark, "sales")
    return extract(spark, service, days, f"{base_dir}/raw", token=REPLAY_TOKEN).drop(
        "replaced"
    )


def metered_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate through each day in the log without prefetching, and report every request."""
    feed = read_table(spark, data_dir, "sale_feed")
    if not (days := get_sale_dates(feed)):
        return spark.createDataFrame([], REQUEST_REPORT)
    base_dir = output_dir or scratch_dir(spark, "sales")
    service = RecordedSalesService(feed, REPLAY_TOKEN)
    targets = {day: f"{base_dir}/{day}" for day in days}
    return extract_metered(spark, service, targets, token=REPLAY_TOKEN)


def sales_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw zone from the log, and return its files with their content."""
    base_dir = output_dir or scratch_dir(spark, "sales")
    extract_sales(spark, data_dir, base_dir)
    return staging.read_raw(spark, f"{base_dir}/raw")


def sales_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw and staging zones from the log, and report each day's load metrics."""
    feed = read_table(spark, data_dir, "sale_feed")
    if not (days := get_sale_dates(feed)):
        return spark.createDataFrame([], LOAD_REPORT)
    service = RecordedSalesService(feed, REPLAY_TOKEN)
    base_dir = output_dir or scratch_dir(spark, "sales")
    report = load_days(spark, service, days, base_dir, token=REPLAY_TOKEN)
    return report.drop("replaced", "stop_reason")


def sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales from each page's latest response as typed rows."""
    return parse_valid_sales(
        get_current_pages(read_table(spark, data_dir, "sale_feed")).select(
            *PAGE_KEY, "body"
        )
    )


def sales_avro_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid sales to one Avro file per page, then read back and return the records."""
    zone_dir = output_dir or scratch_dir(spark, "sales")
    staging.export_valid_records(
        get_current_pages(read_table(spark, data_dir, "sale_feed")), zone_dir
    )
    return staging.read_staged(spark, zone_dir)


def sales_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantined records, and return the rejection reasons."""
    root = output_dir or scratch_dir(spark, "sales")
    quarantine_table = Table(spark, f"{root}/quarantine")
    quality.quarantine(
        read_table(spark, data_dir, "sale_feed"),
        Table(spark, f"{root}/sales"),
        quarantine_table,
    )
    return quarantine_table.read().select(
        *PAGE_KEY, "record_no", "reason", "field_name"
    )


def sales_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day for valid pages that are missed because extraction stops early."""
    return quality.audit_feed(read_table(spark, data_dir, "sale_feed"))


def sales_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's fields and types, to show what staging would drop or reject."""
    return quality.profile_fields(read_table(spark, data_dir, "sale_feed"))


def sales_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that were added or removed between a page's first and last revisions."""
    return quality.compare_revisions(read_table(spark, data_dir, "sale_feed"))


def sales_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales in the feed."""
    return quality.find_duplicate_sales(sales_records(spark, data_dir))


def sales_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact all sales into one table by purchase day, and summarize it."""
    table = reports.compact_sales(
        spark, sales_records(spark, data_dir), output_dir or scratch_dir(spark, "sales")
    )
    return reports.summarize_by_purchase_day(table.read())


def sales_daily_top_products(
    spark: SparkSession, data_dir: str, ranks: int = 5
) -> DataFrame:
    """Rank each day's best-selling products by revenue."""
    return reports.top_products(sales_records(spark, data_dir), ranks)


def sales_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent clients and products in the feed, with approximate counts."""
    return reports.heavy_hitters(
        sales_records(spark, data_dir), share=share, error=share / 10
    )
