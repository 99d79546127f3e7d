"""Lookups in event and item parameter arrays, whose entries hold a key and a typed value.

Higher-order functions such as `filter` and `exists` would disable whole-stage code generation and
read every value field. Searching the key array avoids both: a job that only needs the session ID
never reads the long URL and title strings.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, size

ValueField = Literal["string_value", "int_value", "double_value"]


def param(
    key: str, field: ValueField = "string_value", params_col: str = "event_params"
) -> Column:
    """Return the given value field of the first entry with `key`, or null if there is none."""
    return expr(param_sql(key, field, params_col))


def param_sql(key: str, field: ValueField, params_col: str) -> str:
    """Return the SQL for `param`, for use inside a SQL lambda."""
    position = f"int(array_position({params_col}.key, {_quote_sql_string(key)}))"
    return f"get({params_col}.value.{field}, {position} - 1)"


def has_param(key: str, value: str, params_col: str = "event_params") -> Column:
    """Check whether any entry with `key` has exactly this string value. Never returns null."""
    entries = f"arrays_zip({params_col}.key, {params_col}.value.string_value)"
    entry = f"struct({_quote_sql_string(key)} AS key, {_quote_sql_string(value)} AS string_value)"
    has_key = f"array_contains({params_col}.key, {_quote_sql_string(key)})"
    return expr(f"coalesce({has_key} AND array_contains({entries}, {entry}), false)")


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return size(array_distinct(values)) < size(values)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
