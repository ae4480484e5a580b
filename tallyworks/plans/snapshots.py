"""Time-dependent queries, pinned to fixed timestamps in summer 2022 for reproducibility."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.packages import queries as packages
from tallyworks.plans.rentals import listings
from tallyworks.plans.rentals import queries as rentals

REPORT_TIME = "2022-07-15"
LOAD_TIME = "2022-08-01"


def late_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.late_rentals(spark, data_dir, REPORT_TIME)


def late_rentals_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.late_rentals_sorted_export(spark, data_dir, REPORT_TIME)


def overdue_rentals_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.overdue_rentals_by_customer(spark, data_dir, REPORT_TIME)


def unreturned_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.unreturned_rentals(spark, data_dir, REPORT_TIME)


def json_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return packages.json_document_table(spark, data_dir, LOAD_TIME)


def checked_document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return packages.checked_document_append(spark, data_dir, LOAD_TIME)
