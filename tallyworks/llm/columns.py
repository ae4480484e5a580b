"""Helpers for reading the text column and adding per-row result columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.ragged import bounded_slices

# Limits on how much a task processes at once. Working arrays use tens of bytes per byte of text.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_TEXTS = 1024
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column


def sanitize_text(text: str | Column) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_id_and_text(
    docs: DataFrame, doc_id: str | Column, text: str | Column
) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with intermediate columns."""
    return docs.select(
        as_column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices bounded by byte size and row count, keeping each text intact."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES, MAX_SLICE_TEXTS
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand ``struct_col``, evaluated once per row, into columns, replacing same-named ones."""
    # The struct may depend on a column it replaces, so unpack it under temporary names first.
    temp_names = {f"{name}_{uuid.uuid4().hex}": name for name in names}
    unpacked = df.select("*", inline(array(struct_col)).alias(*temp_names))
    return unpacked.drop(*names).withColumnsRenamed(temp_names)


def with_text_results(
    docs: DataFrame,
    text: str | Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns using ``compute``, which maps a text slice to column arrays."""
    limit_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_batch(texts: pa.Array) -> pa.Array:
        results = (list(compute(texts[chunk])) for chunk in text_slices(texts))
        return pa.concat_arrays(
            [
                pa.record_batch(columns, schema=arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return with_struct_fields(
        docs, compute_batch(sanitize_text(text)), spark_schema.names
    )
