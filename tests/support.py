"""Helpers for building small test tables and comparing query results."""

import inspect
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.plans import snapshots
from tallyworks.sources.catalog import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows nulls first, rounding float keys so floating-point noise does not affect order."""

    def sort_key(value: object) -> tuple:
        normalized = (
            round(value, 6)
            if isinstance(value, float)
            else repr(value) if isinstance(value, list | dict) else value
        )
        return (value is not None, normalized)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sort_rows(collect_rows(result))


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[:3]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    ), result.schema
    assert_same_rows(collect_sorted_rows(result), collect_rows(expected))


def build_sql_query_params(*module_names: str) -> list:
    """Build a pytest parameter for each query with a matching statement in ``duckdb_sql``.

    Queries that depend on the current time are replaced by their snapshot variants.
    """
    params = []
    for query_module in map(import_module, module_names):
        sql_module = import_module(".duckdb_sql", query_module.__package__)
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                deterministic_query = getattr(snapshots, name, query)
                params.append(
                    pytest.param(
                        deterministic_query, getattr(sql_module, name.upper()), id=name
                    )
                )
    return params


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan after an action on ``df`` itself."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages.extend(map(store.lastStageAttempt, stage_ids))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
