"""List, read and write files with exact names on executors.

Spark's writers generate their own file names, and its readers skip empty files and names that
start with ``_`` or ``.``. When every file and its name matter, tasks do the file I/O directly, so
no file listing is ever collected to the driver. A file gets its final name only once it is
complete, and a retried task simply rewrites it.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_validate_utf8
from pyspark.sql.types import StructField, StructType

from tallyworks.session import BYTES_PER_BATCH, small_arrow_batches, task_count

BYTES_PER_TASK = 64 << 20
# Opening a file takes as long as reading this many bytes.
FILE_OPEN_COST_BYTES = 32 << 10
ARROW_SCHEMES = {"s3a": "s3"}
CONTENT_SCHEMA = "folder_no bigint, file_name string, content binary"


class TaskFileSystem:
    """File access under a qualified Hadoop path for Python tasks. Writes one file at a time."""

    def __init__(self, folder: str):
        scheme, _, path = folder.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._root = path
        else:
            uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
            self._system, self._root = fs.FileSystem.from_uri(uri)
        self._folders: set[str] = set()
        # Use a temp folder per task; a shared one would cause lock contention on every file.
        self._partial = f"_partial/{uuid.uuid4().hex}/file"
        self._stream: pa.NativeFile | None = None
        self.name: str | None = None

    def sizes(self, folder: str, suffix: str) -> dict[str, int]:
        """Return the size of each file directly in ``folder`` whose name ends in ``suffix``."""
        selector = fs.FileSelector(
            f"{self._root}/{folder}".rstrip("/"), allow_not_found=True
        )
        entries = self._system.get_file_info(selector)
        return {
            entry.base_name: entry.size
            for entry in entries
            if entry.is_file and entry.base_name.endswith(suffix)
        }

    def exists(self, name: str) -> bool:
        return self._system.get_file_info(f"{self._root}/{name}").is_file

    def read(self, name: str) -> bytes:
        with self._system.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            return stream.read()

    def move(self, name: str, new_name: str) -> None:
        self._system.move(f"{self._root}/{name}", self._prepared(new_name))

    def save(self, name: str, content: bytes) -> None:
        self.start(name)
        self.write(content)
        self.finish()

    def start(self, name: str) -> None:
        """Commit the current file and open a new one for the relative path ``name``."""
        self.finish()
        self._stream = self._system.open_output_stream(
            self._prepared(self._partial), compression=None
        )
        self.name = name

    def write(self, content: bytes) -> None:
        self._stream.write(content)

    def finish(self) -> None:
        if self.name is not None:
            self._stream.close()
            self.move(self._partial, self.name)
            self.name = None

    def _prepared(self, name: str) -> str:
        """Return the full path of ``name``, creating its parent folder if needed."""
        path = f"{self._root}/{name}"
        if (parent := posixpath.dirname(path)) not in self._folders:
            self._system.create_dir(parent)
            self._folders.add(parent)
        return path


def list_folder_files(
    spark: SparkSession, folders: Sequence[str], extension: str
) -> DataFrame:
    """List files directly in the qualified ``folders`` as ``(folder_no, folder, file_name, bytes)``.

    The extension is case-sensitive. A missing folder is treated as empty.
    """
    folders = list(folders)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder_no in batch["id"].to_pylist():
                if sizes := TaskFileSystem(folders[folder_no]).sizes(
                    "", f".{extension}"
                ):
                    yield pa.record_batch(
                        {
                            "folder_no": [folder_no] * len(sizes),
                            "folder": [folders[folder_no]] * len(sizes),
                            "file_name": list(sizes),
                            "bytes": list(sizes.values()),
                        }
                    )

    folder_ids = spark.range(
        len(folders), numPartitions=max(min(len(folders), task_count(spark)), 1)
    )
    return folder_ids.mapInArrow(
        list_folders, "folder_no bigint, folder string, file_name string, bytes bigint"
    )


def estimate_read_tasks(listing: DataFrame) -> int:
    """Estimate the tasks needed to read a materialized listing's files, at least one per core."""
    (cost_bytes,) = listing.agg(F.sum(col("bytes") + FILE_OPEN_COST_BYTES)).first()
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((cost_bytes or 0) / BYTES_PER_TASK), num_cores)


def with_content(listing: DataFrame) -> DataFrame:
    """Read the files in a materialized listing as ``(folder_no, file_name, content)``.

    The number of tasks scales with the total file size.
    """
    return _repartition_listing(listing).mapInArrow(_read_files, CONTENT_SCHEMA)


def with_text(listing: DataFrame) -> DataFrame:
    """Read files as ``(folder_no, file_name, body)``; the body is null for invalid UTF-8."""
    return _decode_content(with_content(listing))


def with_value_or_text(
    listing: DataFrame,
    decode: Callable[[pa.BinaryArray], pa.Array],
    value_field: StructField,
) -> DataFrame:
    """Read files like ``with_text``, adding the result of ``decode`` as ``value_field``.

    Decoding runs in the task that reads the file. The body is kept only if the decoded value is
    null.
    """

    def read_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _read_files(batches):
            values = decode(batch["content"])
            undecoded_content = pc.if_else(values.is_null(), batch["content"], None)
            columns = [
                batch["folder_no"],
                batch["file_name"],
                undecoded_content,
                values,
            ]
            yield pa.record_batch(columns, [*batch.schema.names, value_field.name])

    return _decode_content(
        _repartition_listing(listing).mapInArrow(
            read_and_decode, StructType.fromDDL(CONTENT_SCHEMA).add(value_field)
        )
    )


def write_files(df: DataFrame, folder: str) -> None:
    """Write each row's non-null ``content`` to ``<folder>/<name>``."""
    with small_arrow_batches(df.sparkSession):
        write_files_lazily(
            df.select("name", "content", lit(True).alias("done")), folder
        ).count()


def write_files_lazily(df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<name>`` and pass the other columns through.

    The files are written when an action evaluates the result, ideally under
    ``small_arrow_batches``. No file is written for a row with null content.
    """
    output_schema = df.drop("name", "content").schema

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_fs = TaskFileSystem(folder)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                if name.is_valid and content.is_valid:
                    output_fs.save(name.as_py(), content.as_py())
            yield batch.select(output_schema.names)

    return df.withColumn("content", col("content").cast("binary")).mapInArrow(
        write_batches, output_schema
    )


def _repartition_listing(listing: DataFrame) -> DataFrame:
    return listing.repartition(estimate_read_tasks(listing), "folder_no", "file_name")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(TaskFileSystem)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, file in enumerate(batch.to_pylist(), 1):
            contents.append(get_file_system(file["folder"]).read(file["file_name"]))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                file_keys = batch.select(["folder_no", "file_name"])[
                    end - len(contents) : end
                ]
                yield file_keys.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _decode_content(files: DataFrame) -> DataFrame:
    body = try_validate_utf8(col("content").cast("string"))
    return files.withColumn("body", body).drop("content")
