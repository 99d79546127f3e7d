"""Expressions for sums, monetary totals and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, lit, try_divide

# Relative differences between a double and its decimal cast below this count as rounding error.
FLOAT_TOLERANCE = 1e-14


def sum_or_zero(column: Column | str) -> Column:
    """Sum a group's values, returning 0 if all are null."""
    return coalesce(F.sum(column), lit(0))


def sum_array_sizes(array_field: str) -> Column:
    """Sum a group's array sizes. Pass a single nested field so that only that field is read."""
    return sum_or_zero(array_size(array_field))


def sum_money(amount_sql: str, scale: int | None = None) -> Column:
    """Sum a monetary SQL expression over a group, returning a double (0 if all values are null)."""
    return expr(sum_money_sql(amount_sql, scale))


def sum_money_sql(amount_sql: str, scale: int | None = None) -> str:
    """Return the SQL for `sum_money`, rounding half up to `scale` decimal places if given.

    Amounts are summed as decimals, so totals are exact and independent of row order. Residuals
    the decimal can't represent (overflow, excess precision or non-finite values) are summed
    separately as doubles and added to the total.
    """
    decimal_amount = f"try_cast({amount_sql} AS DECIMAL(28, 9))"
    residual = f"({amount_sql} - coalesce(double({decimal_amount}), 0))"
    decimal_sum = f"coalesce(sum({decimal_amount}), 0)"
    residual_sum = f"coalesce(sum(if(abs({residual}) < {FLOAT_TOLERANCE} * abs({amount_sql}), 0, {residual})), 0)"
    total = f"double({decimal_sum}) + {residual_sum}"
    return total if scale is None else f"round({total}, {scale})"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is 0."""
    return try_divide(numerator, denominator)
