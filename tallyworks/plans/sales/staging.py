"""Convert daily partitions from the raw zone to the staging zone, and read both zones."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, isnotnull, struct, when

from tallyworks.functions import json_values as J
from tallyworks.functions.records import RecordSchema
from tallyworks.plans.sales.conversion import validate_files, convert
from tallyworks.plans.sales.pages import SALE_SCHEMA, get_sale_dates, page_file_name
from tallyworks.sources.avro import read_avro_files, write_avro_files
from tallyworks.sources.named_files import list_folder_files, with_text
from tallyworks.sources.scratch import Scratch, materialize
from tallyworks.sources.zones import (
    Days,
    Zone,
    check_no_overlap,
    parse_days,
    explode_days,
    folder_sale_date,
)

log = logging.getLogger(__name__)


def stage(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    *,
    days: Days | None = None,
    schema: RecordSchema = SALE_SCHEMA,
) -> DataFrame:
    """Convert ``<raw_dir>/sales/<day>/*.json`` to ``<staging_dir>/sales/<day>/*.avro``.

    A day is staged only if every record of every file conforms to ``schema``. Its staging folder
    is then fully overwritten, leaving it empty if there are no raw files. A failed day keeps its
    existing staging files and does not block other days. ``days`` defaults to all raw zone days.

    Returns ``(sale_date, staged, files_converted, records_staged, faults, first_fault)`` per day.
    """
    raw_zone = Zone(spark, raw_dir)
    staging_zone = Zone(spark, staging_dir)
    check_no_overlap([raw_zone.root, staging_zone.root])
    days = _resolve_days(raw_zone, days)
    staging_zone.settle()
    files = convert(
        spark, raw_zone.folders(days), [staging_zone.day(day) for day in days], schema
    )
    report = materialize(_build_daily_report(files, days), "staging-report")
    for failed_day in report.filter("NOT staged").collect():
        log.warning(
            "sales of %(sale_date)s not staged: %(faults)d faults, first %(first_fault)s",
            failed_day.asDict(),
        )
    return report


def export_valid_records(
    pages: DataFrame, zone_dir: str, schema: RecordSchema = SALE_SCHEMA
) -> None:
    """Write one Avro file per ``(sale_date, page, body)`` row, overwriting the affected days.

    Unlike ``stage``, this drops invalid records instead of failing the whole day.
    """
    zone = Zone(pages.sparkSession, zone_dir)
    page_files = pages.select("sale_date", page_file_name("avro").alias("name"), "body")
    with Scratch(pages.sparkSession, "export") as scratch, zone.draft() as draft:
        over_limit = col("first_fault.fault.reason") == J.BEYOND_LIMITS
        files, over_limit_count = scratch.save_counting(
            validate_files(page_files, schema), over_limit
        )
        if over_limit_count:
            raise ValueError(f"{over_limit_count} pages hold {J.LIMITS_COMPLAINT}")
        write_avro_files(files, schema, draft, col("sound_records"))
        zone.publish(draft, get_sale_dates(files))


def read_raw(spark: SparkSession, raw_dir: str, days: Days | None = None) -> DataFrame:
    """Read raw files as ``(sale_date, file_name, body)``; the body is null for invalid UTF-8."""
    zone = Zone(spark, raw_dir)
    days = _resolve_days(zone, days)
    listing = materialize(
        list_folder_files(spark, zone.folders(days), "json"), "raw-files"
    )
    return with_text(listing).select(folder_sale_date(days), "file_name", "body")


def scan_raw(spark: SparkSession, raw_dir: str, days: Days | None = None) -> DataFrame:
    """Return ``(sale_date, file_name, is_json, records)`` for each raw file.

    Only files that contain a JSON array have a record count.
    """
    record_count = array_size(J.as_array(col("document"))).cast("bigint")
    parsed = J.with_document(read_raw(spark, raw_dir, days))
    return parsed.select(
        "sale_date",
        "file_name",
        isnotnull("document").alias("is_json"),
        record_count.alias("records"),
    )


def read_staged(
    spark: SparkSession,
    staging_dir: str,
    days: Days | None = None,
    schema: RecordSchema = SALE_SCHEMA,
) -> DataFrame:
    """Read the staged records with their ``sale_date``, ``file_name`` and ``record_no``."""
    zone = Zone(spark, staging_dir)
    days = _resolve_days(zone, days)
    return read_avro_files(spark, zone.folders(days), schema).select(
        folder_sale_date(days), "file_name", "record_no", "record.*"
    )


def list_files(
    spark: SparkSession, zone_dir: str, extension: str, days: Days | None = None
) -> DataFrame:
    """List ``(sale_date, file_name, bytes)`` for files with ``extension``, without opening them."""
    zone = Zone(spark, zone_dir)
    days = _resolve_days(zone, days)
    return list_folder_files(spark, zone.folders(days), extension).select(
        folder_sale_date(days), "file_name", "bytes"
    )


def _resolve_days(zone: Zone, days: Days | None) -> list[date]:
    return zone.days() if days is None else parse_days(days)


def _build_daily_report(files: DataFrame, days: list[date]) -> DataFrame:
    fault = struct("file_name", "first_fault.record_no", "first_fault.fault.*")
    daily_stats = files.groupBy(folder_sale_date(days)).agg(
        count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("faults").alias("faults"),
        F.min(when(isnotnull("first_fault"), fault)).alias("first_fault"),
    )
    requested_days = files.sparkSession.range(1, numPartitions=1).select(
        explode_days(days)
    )
    return (
        requested_days.join(daily_stats, "sale_date", "left")
        .fillna(0)
        .selectExpr(
            "sale_date",
            "faults = 0 AS staged",
            "if(faults = 0, files, 0) AS files_converted",
            "if(faults = 0, records, 0) AS records_staged",
            "faults",
            "first_fault",
        )
    )
