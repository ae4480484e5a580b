"""The daily job: extraction, then staging."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallyworks.plans.sales.extraction import extract
from tallyworks.plans.sales.pages import get_sale_dates
from tallyworks.plans.sales.staging import read_staged, stage
from tallyworks.sources.location import Location
from tallyworks.sources.sales_service import SalesService
from tallyworks.sources.scratch import materialize
from tallyworks.sources.zones import Days, parse_days


def load_days(
    spark: SparkSession,
    service: SalesService,
    days: Days,
    base_dir: str,
    *,
    token: str | None = None,
    on_error: Literal["stop", "fail"] = "stop",
) -> DataFrame:
    """Extract the given days to ``<base_dir>/raw`` and stage them to ``<base_dir>/stg``.

    Both steps overwrite whole days, so an interrupted job is safe to rerun. Each day's ``outcome``
    is ``staged``, ``failed`` (raw files are kept for inspection) or ``no_data``. Metrics for staged
    days are computed from the written Avro files. ``replaced`` is false if the service failed on
    the day's first page, in which case its folders are left unchanged.
    See ``extract`` for ``stop_reason`` and ``on_error``.
    """
    days = parse_days(days)
    base = Location(spark, base_dir)
    raw_dir = f"{base}/raw"
    staging_dir = f"{base}/stg"

    extracted = extract(spark, service, days, raw_dir, token=token, on_error=on_error)
    staged_days = []
    if extracted_days := get_sale_dates(extracted.filter("replaced")):
        staged = stage(spark, raw_dir, staging_dir, days=extracted_days)
        staged_days = get_sale_dates(staged.filter("staged"))

    is_staged = col("sale_date").isin(staged_days)
    records = read_staged(spark, staging_dir, days).filter(is_staged)
    metrics = records.groupBy("sale_date").agg(
        count_distinct("file_name").alias("files_converted"),
        count("*").alias("records_staged"),
        F.sum("price").alias("total_price"),
    )
    outcome = (
        when(col("pages_saved") == 0, "no_data")
        .when(is_staged, "staged")
        .otherwise("failed")
    )
    report = extracted.select(
        "sale_date", outcome.alias("outcome"), "replaced", "stop_reason", "pages_saved"
    )
    return materialize(
        report.join(metrics, "sale_date", "left").fillna(0), "load-report"
    )
