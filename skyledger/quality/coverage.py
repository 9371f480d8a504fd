"""Data coverage, freshness and gap detection per station."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    isnull,
    lag,
    lit,
    when,
)

from skyledger.functions.weather import finite_measures
from skyledger.operators.skew import HotKeys, repartition_by_row_count
from skyledger.operators.station_days import (
    DailyAggregation,
    aggregate_consecutive_runs,
    aggregate_daily_values,
)
from skyledger.schemas import STATION_KEY
from skyledger.sources.archive import ARCHIVE_URL, DEFAULT_START, with_request_url
from skyledger.storage import materialize_with_count


def build_coverage_report(
    stations: DataFrame, raw: DataFrame, run_date: date
) -> DataFrame:
    """Return coverage statistics for every station in `stations`, `raw` or both.

    `days_behind` is the number of days from a station's last date to the day before `run_date`.
    """
    station_stats = HotKeys.find(raw, STATION_KEY).in_one_shuffle(
        raw, _compute_station_stats
    )
    return (
        stations.select(*STATION_KEY, lit(True).alias("listed"))
        .join(station_stats, "station_id", "full")
        .fillna({"listed": False, "row_count": 0, "undated_rows": 0, "day_count": 0})
        .withColumn(
            "days_behind", datediff(lit(run_date - timedelta(days=1)), "last_date")
        )
    )


def _compute_station_stats(raw: DataFrame) -> DataFrame:
    daily_counts = raw.groupBy(*STATION_KEY, "date").count()
    return daily_counts.groupBy(*STATION_KEY).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("date"), col("count"))).alias("undated_rows"),
        count("date").alias("day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def find_missing_ranges(
    stations: DataFrame, raw: DataFrame, run_date: date
) -> DataFrame:
    """Return the date ranges with no measurements for each station in `stations`.

    Covers each station's start date through the day before `run_date`. The result is partitioned
    by station, and the partition count scales with the number of gaps.
    """
    has_measure = coalesce(*finite_measures().values()).isNotNull()
    history_df = raw.filter(col("date") < lit(run_date))
    covered_days = aggregate_daily_values(
        history_df, {"present": DailyAggregation(has_measure, F.max)}
    ).filter("present")
    covered_ranges = aggregate_consecutive_runs(covered_days, STATION_KEY).drop(
        "day_count"
    )

    # A sentinel range on the run date closes each station's trailing gap, even if it has no data.
    sentinel_ranges = stations.select(*STATION_KEY).withColumns(
        dict.fromkeys(("first_day", "last_day"), lit(run_date))
    )
    # Stations that report on alternate days or weekly produce one range per row.
    ranges, range_count = materialize_with_count(
        covered_ranges.unionByName(sentinel_ranges)
    )
    day_after_prev_range = (
        lag("last_day").over(Window.partitionBy(*STATION_KEY).orderBy("first_day")) + 1
    )
    expected_start = coalesce("start_date", lit(DEFAULT_START))
    gaps = (
        repartition_by_row_count(ranges, STATION_KEY, range_count)
        .join(stations.select(*STATION_KEY, "start_date"), "station_id")
        .select(
            *STATION_KEY,
            greatest(day_after_prev_range, expected_start).alias("gap_start"),
            date_sub("first_day", 1).alias("gap_end"),
        )
        .withColumn("day_count", datediff("gap_end", "gap_start") + 1)
    )
    return gaps.filter(col("day_count") > 0)


def build_backfill_requests(
    stations: DataFrame,
    gaps: DataFrame,
    bridge_days: int = 30,
    base_url: str = ARCHIVE_URL,
) -> DataFrame:
    """Build backfill requests, each with a `missing_days` count, from `find_missing_ranges` output.

    An extra API call costs more than fetching a few redundant days, so gaps at most `bridge_days`
    apart are merged into one request.
    """
    gap_window = Window.partitionBy(*STATION_KEY).orderBy("gap_start")
    days_between = datediff("gap_start", lag("gap_end").over(gap_window)) - 1
    merged_ranges = (
        gaps.withColumn("is_far", days_between > bridge_days)
        .withColumn("request", count_if("is_far").over(gap_window))
        .groupBy(*STATION_KEY, "request")
        .agg(
            F.min("gap_start").alias("start_date"),
            F.max("gap_end").alias("end_date"),
            F.sum("day_count").alias("missing_days"),
        )
    )
    requests = with_request_url(
        merged_ranges.join(stations.drop("start_date"), "station_id"), base_url
    )
    return requests.select(
        *STATION_KEY, "start_date", "end_date", "missing_days", "url", "problem"
    )
