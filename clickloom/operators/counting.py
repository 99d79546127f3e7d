"""Roll-ups and exact distinct counts.

Every step uses partial aggregation before the shuffle, and the counted IDs are part of the
shuffle key, so a skewed user or market never ends up in a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from clickloom.functions.numbers import safe_divide
from clickloom.operators.joins import lookup_join


class DistinctCount(NamedTuple):
    """A measure that counts distinct non-null values of `column` in rows matching `where`."""

    column: str
    where: Column | None = None


def any_row(condition: Column | str) -> Column:
    """Check whether any row in the group meets the condition. Never returns null."""
    return coalesce(bool_or(condition), lit(False))


def aggregate_flags(
    df: DataFrame,
    keys: Sequence[Column | str],
    flags: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Group by `keys`, such as a session or user-day, and flag the conditions that any row meets."""
    flag_aggregates = [
        any_row(condition).alias(name) for name, condition in flags.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *flag_aggregates)


def distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group and distinct value of each column, with the other columns null."""
    if len(columns) == 1:
        grouped = df.groupBy(*group_cols, *columns)
    else:
        grouped = df.groupingSets(
            [[*group_cols, column] for column in columns], *group_cols, *columns
        )
    return grouped.agg(lit(True).alias("_occurs"), *aggregates).drop("_occurs")


def distinct_counts(
    df: DataFrame, group_cols: Sequence[str], **measures: DistinctCount
) -> DataFrame:
    """Compute several exact distinct counts per group in one pass.

    Spark expands each row once for every `count_distinct` with its own condition. Here the
    conditions become flags on the counted value, so a funnel over users and sessions needs only
    two copies of each row, regardless of the number of steps.
    """
    columns = list(dict.fromkeys(measure.column for measure in measures.values()))
    flags, counts = [], []
    for name, (column, condition) in measures.items():
        value = col(column)
        if condition is not None:
            flags.append(bool_or(condition).alias(f"_in_{name}"))
            value = when(col(f"_in_{name}"), value)
        counts.append(count(value).alias(name))
    return (
        distinct_values(df, group_cols, columns, *flags)
        .groupBy(*group_cols)
        .agg(*counts)
    )


def with_share(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group's total, without shuffling the whole group to one task."""
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    return (
        lookup_join(df, totals, group_cols)
        .withColumn(output_col, safe_divide(value_col, "_total"))
        .drop("_total")
    )
