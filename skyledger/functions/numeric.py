"""Null handling and deterministic rounding that is independent of row order.

The last digits of a floating-point sum depend on summation order, which is enough to round a mean
such as 12.625 either way. Published metrics are therefore computed in fixed point, as integer
thousandths. These are stored as doubles, which sum integers exactly up to 2**53 and, unlike integer
types, do not overflow on a sentinel value such as 1e36.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, get, lit, shiftright


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Spark sorts NaN above infinity."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    return expr(finite_or_null_sql(f"double({quote_identifier(name)})"))


def round_half_even_sql(value: str) -> str:
    """Return SQL that rounds to the nearest integer, with ties to even."""
    return f"rint({value})"


def round_half_away_sql(value: str) -> str:
    """Return SQL that rounds to the nearest integer, with ties away from zero.

    Equivalent to SQL's `round`, but avoids allocating a BigDecimal for every row.
    """
    return f"IF(abs({value} - rint({value})) = 0.5D, {value} + sign({value}) / 2, rint({value}))"


def thousandths_sql(value: str) -> str:
    """Return SQL that scales a value to integer thousandths."""
    return round_half_away_sql(f"{value} * 1000")


def array_median(sorted_values: Column) -> Column:
    """Return the median of an ascending array without nulls, or null if the array is empty."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def array_sum(values: Column) -> Column:
    """Sum an array of non-null doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
