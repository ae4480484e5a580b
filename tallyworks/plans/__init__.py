"""Batch jobs and reports, one package per business domain.

In each package the transformation modules take and return DataFrames, ``queries`` binds them to a
directory of input tables, and ``duckdb_sql`` provides reference SQL for the tests.
"""
