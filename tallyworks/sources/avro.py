"""Read and write Avro files with an exact name, schema and row order.

Spark's built-in writer and reader handle all encoding and decoding. The writer generates its own
file names, so each file is written to an identifiable temporary path and then renamed by a task.
"""

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from tallyworks.functions.records import RecordSchema
from tallyworks.sources.literals import literal_table
from tallyworks.sources.location import Location, TempFolder
from tallyworks.sources.named_files import (
    TaskFileSystem,
    list_folder_files,
    estimate_read_tasks,
    with_content,
    write_files,
)
from tallyworks.sources.scratch import materialize, scratch_dir

# The class ships with Spark; only the short name "avro" needs the separate spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Not a valid Avro field name, so it cannot collide with a record field.
RUN_COLUMN = "run-no"
FILES_PER_RUN = 64
# A record count shared by a smaller fraction of files is not worth an extra scan of all files.
COMMON_SHARE = 0.04
RECORDS_PER_TASK = 250_000
# The writer numbers the part files of each partition from 0.
PART_NUMBER = re.compile(r"c([0-9]+)\.avro$")
# On a mounted disk, Hadoop would write sidecar checksum files, which the renames would orphan.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_avro_files(
    files: DataFrame,
    schema: RecordSchema,
    folder: Location,
    record_count: Column | None = None,
) -> None:
    """Write each row's ``records`` array to ``<folder>/<name>``.

    ``files`` is scanned several times, so it must be materialized, and it needs a unique
    ``file_no``. A precomputed ``record_count`` avoids reading the arrays just to get their size.

    A partition directory costs more than a file. Files with a common record count, such as full
    pages, are therefore grouped into runs: each run is one partition, which the writer splits using
    ``maxRecordsPerFile``. Every other file gets its own run.
    """
    files = files.withColumn(
        "length", F.size("records") if record_count is None else record_count
    )
    size_histogram = dict(files.groupBy("length").count().collect())
    min_files = max(FILES_PER_RUN, COMMON_SHARE * sum(size_histogram.values()))
    common_sizes = [
        size for size, count in size_histogram.items() if size and count >= min_files
    ]
    total_records = sum(size * count for size, count in size_histogram.items())
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(total_records / RECORDS_PER_TASK), num_cores)
    is_common = col("length").isin(common_sizes)
    file_no = col("file_no")
    files = files.withColumns(
        {
            "cut": when(is_common, col("length")).otherwise(0),
            RUN_COLUMN: when(is_common, file_no - file_no % FILES_PER_RUN).otherwise(
                file_no
            ),
        }
    )

    def explode_records(max_records: int) -> DataFrame:
        return (
            files.filter(col("cut") == max_records)
            .repartition(tasks, RUN_COLUMN)
            .select(
                RUN_COLUMN, "file_no", posexplode("records").alias("place", "record")
            )
            .sortWithinPartitions(RUN_COLUMN, "file_no", "place")
            .select(RUN_COLUMN, "record.*")
        )

    def write_parts(
        df: DataFrame, target: Location, max_records: int, *partition_by: str
    ) -> None:
        writer = df.write.format(AVRO_FORMAT).options(**WITHOUT_CHECKSUM_FILES)
        writer.options(
            avroSchema=schema.json,
            compression="uncompressed",
            maxRecordsPerFile=max_records,
        )
        writer.save(target.uri, partitionBy=list(partition_by))

    with TempFolder(folder, "parts") as parts:
        for max_records in sorted(
            {size if size in common_sizes else 0 for size in size_histogram if size}
        ):
            write_parts(
                explode_records(max_records),
                parts / max_records,
                max_records,
                RUN_COLUMN,
            )
        write_parts(
            files.limit(0).select(inline("records")), empty_dir := parts / "empty", 0
        )
        (empty_name,) = (name for name in empty_dir.names() if name.endswith(".avro"))
        _name_parts(
            files, folder.uri, parts.name, (empty_dir / empty_name).read_bytes(), tasks
        )


def read_avro_files(
    spark: SparkSession, folders: Sequence[str], schema: RecordSchema
) -> DataFrame:
    """Read Avro files directly in ``folders`` as ``(folder_no, file_name, record_no, record)``."""
    listing = materialize(list_folder_files(spark, folders, "avro"), "avro-files")
    # Spark's readers skip files whose names start with "_" or ".", so read those from copies.
    hidden_files = listing.filter(col("file_name").rlike("^[_.]"))
    sources = [
        (Location(spark, folder), folder_no, 0)
        for folder_no, folder in enumerate(folders)
    ]
    if hidden_files.count():
        copies_dir = Location(spark, scratch_dir(spark, "visible-copies"))
        name = format_string("%d/x%s", "folder_no", "file_name")
        write_files(with_content(hidden_files).withColumn("name", name), copies_dir.uri)
        sources += [
            (copies_dir / folder_no, folder_no, 1) for folder_no in range(len(folders))
        ]
    sources = [source for source in sources if source[0].exists()]

    reader = spark.read.format(AVRO_FORMAT).schema(schema.spark_type)
    reader.options(
        pathGlobFilter="*.avro", recursiveFileLookup=True, **WITHOUT_CHECKSUM_FILES
    )
    # Spark reports paths as URIs, where "+" is a literal plus sign rather than an encoded space.
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    records = reader.load([folder.pattern for folder, _, _ in sources]).select(
        path.alias("path"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        struct(*schema.spark_type.names).alias("record"),
    )
    # Spark assumes a 4 MB open cost per file, so it would launch a task for every few small files.
    records = records.coalesce(estimate_read_tasks(listing))
    name = substring_index("path", "/", -1)
    folder_lookup = literal_table(
        spark,
        (
            (f"{folder}/", folder_no, prefix_length)
            for folder, folder_no, prefix_length in sources
        ),
        "parent string, folder_no bigint, added_letters int",
    )
    # This runs for every record, so slice by bytes to avoid counting the path's characters.
    parent_bytes = octet_length("path") - octet_length(name)
    parent = substring(col("path").cast("binary"), 1, parent_bytes).cast("string")
    matched = records.withColumn("parent", parent).join(
        broadcast(folder_lookup), "parent"
    )
    # Each file holds one page, so a window partition is no larger than a single response.
    record_no = row_number().over(
        Window.partitionBy("folder_no", "file_name").orderBy("place")
    )
    return matched.withColumn(
        "file_name", substr(name, col("added_letters") + 1)
    ).select("folder_no", "file_name", record_no.alias("record_no"), "record")


def _name_parts(
    files: DataFrame, folder: str, parts: str, empty_file: bytes, tasks: int
) -> None:
    def rename_run_files(output_fs: TaskFileSystem, run: dict) -> None:
        partition = f"{parts}/{run['cut']}/{RUN_COLUMN}={run[RUN_COLUMN]}"
        part_files = output_fs.sizes(partition, ".avro")
        parts_by_number = {
            int(PART_NUMBER.search(part)[1]): part for part in part_files
        }
        if len(parts_by_number) < len(part_files):
            raise FileExistsError(f"{folder}/{partition} was written more than once")
        for part_no, file in enumerate(run["files"]):
            if not file["length"]:
                output_fs.save(file["name"], empty_file)
            elif part_no in parts_by_number:
                output_fs.move(f"{partition}/{parts_by_number[part_no]}", file["name"])
            # A previous task attempt may have already renamed the file.
            elif not output_fs.exists(file["name"]):
                raise FileNotFoundError(f"{folder}/{partition}")

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_fs = TaskFileSystem(folder)
        for batch in batches:
            for run in batch.to_struct_array():
                rename_run_files(output_fs, run.as_py())
            yield batch.select([RUN_COLUMN])

    sorted_files = sort_array(collect_list(struct("file_no", "name", "length"))).alias(
        "files"
    )
    runs = (
        files.repartition(tasks, RUN_COLUMN)
        .groupBy("cut", RUN_COLUMN)
        .agg(sorted_files)
    )
    runs.mapInArrow(rename_files, f"`{RUN_COLUMN}` bigint").count()
