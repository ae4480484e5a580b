"""Convert folders of JSON files to Avro, preserving file stems, rows and row order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from tallyworks.functions import json_values as J
from tallyworks.functions.records import RecordSchema, validation_error
from tallyworks.functions.sums import sum_or_zero
from tallyworks.operators.merge import partition_values
from tallyworks.plans.sales.pages import SALE_SCHEMA, page_fault, staged_file_name
from tallyworks.sources.avro import read_avro_files, write_avro_files
from tallyworks.sources.location import Location
from tallyworks.sources.named_files import (
    list_folder_files,
    with_text,
    with_value_or_text,
)
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.zones import AtomicFolder, check_no_overlap

# Spark tracks every written file until the job ends, so large backfills run in batches.
FOLDERS_AT_ONCE = 32


def convert_folders(
    spark: SparkSession, targets: Mapping[str, str], schema: RecordSchema = SALE_SCHEMA
) -> DataFrame:
    """Convert each source folder's top-level ``*.json`` files to Avro in its target folder.

    ``targets`` maps source folders to target folders. Names are arbitrary, but folders must not
    overlap and all targets must be on the same file system. A target is fully overwritten, and only
    if all of its source files are valid; an empty or missing source produces an empty target.
    Returns ``(source_dir, *convert(...).columns)``.
    """
    if not targets:
        raise ValueError("a source and a target folder are required")
    sources = [Location(spark, source) for source in targets]
    target_folders = [AtomicFolder.at(spark, target) for target in targets.values()]
    check_no_overlap([*sources, *(target.current for target in target_folders)])
    report = convert(spark, [source.uri for source in sources], target_folders, schema)
    source_dir = lit(list(map(str, targets)))[col("folder_no").cast("int")]
    return report.select(source_dir.alias("source_dir"), "*")


def convert(
    spark: SparkSession,
    sources: Sequence[str],
    targets: Sequence[AtomicFolder],
    schema: RecordSchema,
) -> DataFrame:
    """Convert the source folders to Avro in batches and report the outcome for each file.

    Returns ``(folder_no, file_name, outcome, records, faults, first_fault)``. A file is ``faulty``
    unless it is a JSON array of records matching ``schema``. A valid file is ``converted``, or
    ``held_back`` if another file in its folder is invalid.
    """
    reports = Scratch(spark, "conversion-report")
    for offset in range(0, max(len(sources), 1), FOLDERS_AT_ONCE):
        batch = slice(offset, offset + FOLDERS_AT_ONCE)
        with Scratch(spark, "conversion") as scratch:
            listing = scratch.save(list_folder_files(spark, sources[batch], "json"))
            files = scratch.save(validate_listed_files(listing, schema))
            failed_folders = partition_values(files.filter("faults > 0"), "folder_no")
            _publish(files, targets[batch], failed_folders, schema)
            outcome = when(col("faults") > 0, "faulty").otherwise(
                when(col("folder_no").isin(failed_folders), "held_back").otherwise(
                    "converted"
                )
            )
            reports.save(
                files.select(
                    (col("folder_no") + offset).alias("folder_no"),
                    "file_name",
                    outcome.alias("outcome"),
                    col("sound_records").alias("records"),
                    "faults",
                    "first_fault",
                )
            )
    return reports.read_all()


def validate_listed_files(listing: DataFrame, schema: RecordSchema) -> DataFrame:
    """Run ``validate_files`` on a materialized file listing.

    As a fast path, files that clearly match the schema are converted on read.
    """
    if not (reader := schema.plain_reader()):
        return validate_files(with_text(listing), schema)
    fast_path_field = StructField("plain", ArrayType(schema.spark_type))
    return validate_files(with_value_or_text(listing, reader, fast_path_field), schema)


def validate_files(files: DataFrame, schema: RecordSchema) -> DataFrame:
    """Replace ``body`` with a ``file_no``, an array of valid ``records`` and validation results.

    A file already known to be valid may supply its records in a ``plain`` column instead.
    """

    def validate_element(element: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("record_no"),
            schema.fault(element).alias("fault"),
            element.alias("value"),
        )

    elements = J.as_array(col("document"))
    file_error = struct(
        lit(0).alias("record_no"),
        validation_error(page_fault()).alias("fault"),
        lit(None).cast("variant").alias("value"),
    )
    items = coalesce(transform(elements, validate_element), array(file_error))
    invalid = F.filter("items", lambda item: item["fault"].isNotNull())
    valid = F.filter("items", lambda item: item["fault"].isNull())
    converted = transform(valid, lambda item: schema.convert(item["value"]))
    fast_path = schema.convert_plain(col("body"), col("document"))
    return (
        J.with_document(files, fail_beyond_limits=False)
        .withColumn(
            "plain",
            coalesce("plain", fast_path) if "plain" in files.columns else fast_path,
        )
        .withColumn("items", when(isnull("plain"), items))
        .select(
            *files.drop("body", "plain").columns,
            monotonically_increasing_id().alias("file_no"),
            coalesce("plain", converted).alias("records"),
            coalesce(*map(array_size, ("plain", valid)))
            .cast("bigint")
            .alias("sound_records"),
            coalesce(array_size(invalid), lit(0)).cast("bigint").alias("faults"),
            get(invalid, 0).dropFields("value").alias("first_fault"),
        )
    )


def describe_sale_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the Avro files and return ``(folder_no, file_name, records, total_price)`` for each."""
    folders = [Location(spark, folder).uri for folder in folders]
    file_key = ["folder_no", "file_name"]
    totals = (
        read_avro_files(spark, folders, SALE_SCHEMA)
        .groupBy(*file_key)
        .agg(
            count("*").alias("records"),
            sum_or_zero("record.price").alias("total_price"),
        )
    )
    return (
        list_folder_files(spark, folders, "avro")
        .select(*file_key)
        .join(totals, file_key, "left")
        .fillna(0)
    )


def _publish(
    files: DataFrame,
    targets: Sequence[AtomicFolder],
    failed_folders: list[int],
    schema: RecordSchema,
) -> None:
    valid_folders = [
        folder_no
        for folder_no in range(len(targets))
        if folder_no not in failed_folders
    ]
    if not valid_folders:
        return
    name = concat_ws("/", "folder_no", staged_file_name("file_name"))
    with targets[valid_folders[0]].draft() as draft:
        output_files = files.filter(col("folder_no").isin(valid_folders)).withColumn(
            "name", name
        )
        write_avro_files(output_files, schema, draft, col("sound_records"))
        for folder_no in valid_folders:
            targets[folder_no].replace_with(draft / folder_no)
