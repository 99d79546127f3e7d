"""Helpers for comparing results as multisets of rows and running reference SQL with DuckDB."""

import datetime as dt
from collections import Counter

import duckdb

from clickloom.plain_sql import load_statement
from clickloom.sources.schemas import INPUT_SCHEMAS


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{round(value, 9):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return repr(value) if isinstance(value, list | dict) else value


def to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_rows(df):
    """Collect the rows as a multiset, with timestamps in UTC and doubles rounded to nine digits."""
    return to_multiset(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect(data_dir):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(data_dir, query_name):
    """Run the named reference SQL query and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(load_statement(query_name)).fetchall()


def assert_matches_reference_sql(df, job_name, data_dir):
    """Assert that the DataFrame's columns and rows match those of the job's reference SQL query."""
    assert_rows_match_reference_sql(df.columns, collect_rows(df), job_name, data_dir)


def assert_rows_match_reference_sql(columns, actual, job_name, data_dir):
    with connect(data_dir) as connection:
        result = connection.sql(load_statement(job_name))
        assert columns == result.columns
        expected = to_multiset(result.fetchall())
    assert expected, "the tables give the job nothing to do"
    assert not actual - expected, "rows that the statement doesn't have"
    assert not expected - actual, "rows that the job lacks"
