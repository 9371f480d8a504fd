"""Strict string parsing and formatting. Spark's casts alone are too lenient."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    lit,
    regexp_replace,
    repeat,
    size,
    substring_index,
    when,
)

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def are_iso_dates(date_strings: Column, dates: Column) -> Column:
    """Check that every element of `date_strings` is null or a valid yyyy-MM-dd date.

    `dates` is the same array after a lenient cast. Matching the whole array at once is several
    times faster than calling `parse_iso_date` on each element.
    """
    matches_format = array_join(date_strings, ",").rlike(
        rf"\A(?:{_ISO_DATE}(?:,|\z))*+\z"
    )
    return matches_format & (
        size(array_compact(dates)) == size(array_compact(date_strings))
    )


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; null if invalid."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def format_degrees(angle: Column) -> Column:
    """Format an angle as the shortest round-trip decimal string, without scientific notation."""
    text = angle.cast("string")
    # For valid angles, the cast only uses scientific notation (1.25E-5) at magnitudes below 0.001.
    digits = regexp_replace(substring_index(text, "E", 1), r"\.0$|[-.]", "")
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    prefix = when(angle < 0, "-0.").otherwise("0.")
    return when(text.contains("E-"), concat(prefix, zeros, digits)).otherwise(text)
