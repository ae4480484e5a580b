import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.llm.corpus import run_sql
from tests.support import build_sql_query_params, collect_sorted_rows


@pytest.mark.parametrize("query, sql", build_sql_query_params("tallyworks.llm.queries"))
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    result = query(spark, corpus_dir)
    expected = run_sql(sql, corpus_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
