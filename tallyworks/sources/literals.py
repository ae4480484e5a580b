"""Small tables embedded as literals in the query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(inline(from_json(lit(records_json), ArrayType(row_type))))
