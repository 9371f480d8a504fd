"""Season, date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

DAYS_PER_YEAR = 365.25
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Published season labels in chart order, with their months. Both hemispheres use this mapping.
SEASON_MONTHS = {
    "Invierno": (12, 1, 2),
    "Primavera": (3, 4, 5),
    "Verano": (6, 7, 8),
    "Otoño": (9, 10, 11),
}
SEASONS = tuple(SEASON_MONTHS)


def season_sql(date_col: str) -> str:
    """Return SQL that maps a date to its season. Null dates default to the last season."""
    *explicit_seasons, default_season = SEASONS
    branches = " ".join(
        f"WHEN month({date_col}) IN {SEASON_MONTHS[label]} THEN '{label}'"
        for label in explicit_seasons
    )
    return f"CASE {branches} ELSE '{default_season}' END"


def season(date_col: str = "date") -> Column:
    """Return the season label for a date column."""
    return expr(season_sql(date_col))


def season_order(season_col: str = "season") -> Column:
    """Return a season's sort order, from 1 for winter to 4 for autumn."""
    return array_position(lit(list(SEASONS)), col(season_col)).cast("int")


def year_and_month(date_col: str = "date") -> dict[str, Column]:
    """Derive `year` and `month` columns from a date column."""
    return {"year": year(date_col), "month": month(date_col)}


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp_col) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
