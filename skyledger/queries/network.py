"""Queries across stations: districts, neighbours, storms and network-wide estimates."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import network, sketches
from skyledger.analysis.events import find_storms
from skyledger.analysis.homogenisation import find_shifts, homogenise
from skyledger.operators.proximity import nearest_neighbours
from skyledger.operators.station_days import (
    get_non_null_days,
    get_rainy_days,
    aggregate_station_days,
)
from skyledger.queries import duckdb_sql as sql
from skyledger.sources.tables import read_table


def district_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature and rain by district and year, with subtotals and a network total."""
    daily_df = aggregate_station_days(
        read_table(spark, data_dir, "daily_weather"), "temperature", "rain"
    )
    return network.district_rollup(daily_df, read_table(spark, data_dir, "stations"))


_DISTRICT_DAYS = f"""(
    SELECT days.*, station_name, coalesce(district, 'unknown') AS area, year(date)::INT AS year
    FROM {sql.STATION_DAYS} days LEFT JOIN stations USING (station_id))"""

DISTRICT_YEAR_ROLLUP_SQL = f"""
    SELECT if(area IS NULL, 'network', if(year IS NULL, 'district', 'year')) AS level,
           coalesce(area, 'all') AS district, coalesce(year::VARCHAR, 'all') AS period,
           count(DISTINCT station_id) AS station_count, count(*) AS station_days,
           avg(temperature) AS mean_temperature, avg(rain) AS mean_rain,
           count(*) FILTER (rain > 0) AS rainy_days
    FROM {_DISTRICT_DAYS} WHERE coalesce(temperature, rain) IS NOT NULL
    GROUP BY ROLLUP (area, year) HAVING station_days > 0
"""


def wettest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest station-days per district and year."""
    rainy_days_df = get_rainy_days(read_table(spark, data_dir, "daily_weather"))
    return network.wettest_days(
        rainy_days_df, read_table(spark, data_dir, "stations"), 10
    )


WETTEST_STATION_DAYS_SQL = f"""
    SELECT area AS district, year,
           (row_number() OVER (PARTITION BY area, year ORDER BY rain DESC, date, station_id))::INT
               AS position,
           station_id, station_name, date, rain
    FROM {_DISTRICT_DAYS} WHERE rain > 0 QUALIFY position <= 10
"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours within 50 km."""
    return nearest_neighbours(
        read_table(spark, data_dir, "stations"), count=5, radius_m=50_000
    )


NEAREST_STATIONS_SQL = f"SELECT * FROM {sql.NEIGHBOURS}"


def duplicate_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations into connected components, linking pairs up to 2 km apart."""
    return network.group_colocated_stations(
        read_table(spark, data_dir, "stations"), radius_m=2000
    )


DUPLICATE_STATION_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (FROM {sql.DISTANCES} WHERE distance_m <= 2000), reached AS (
        SELECT station_id, station_id AS member FROM stations
        UNION
        SELECT reached.station_id, neighbour_id FROM reached JOIN links ON member = links.station_id
    )
    SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group heavy-rain station-days that are adjacent in space and time into storm events."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return find_storms(raw_df, read_table(spark, data_dir, "stations"))


STORM_EVENTS_SQL = f"""
    WITH RECURSIVE heavy AS (
        SELECT row_number() OVER (ORDER BY date, station_id) AS id, station_id, date, rain,
               floor(2 * latitude) AS north, (floor(2 * longitude) + 720) % 720 AS east
        FROM {sql.STATION_DAYS} JOIN {sql.GEOLOCATED_STATIONS} USING (station_id) WHERE rain >= 30
    ), links AS (
        SELECT a.id AS one, b.id AS other
        FROM heavy a JOIN heavy b ON b.date BETWEEN a.date - 1 AND a.date + 1
        WHERE abs(a.north - b.north) <= 1 AND abs(a.east - b.east) IN (0, 1, 719)
    ), reached AS (
        SELECT id, id AS member FROM heavy
        UNION
        SELECT id, other FROM reached JOIN links ON member = one
    )
    SELECT min(date) AS start_date, arg_min(station_id, id) AS first_station_id,
           max(date) AS end_date, count(DISTINCT station_id) AS station_count,
           count(*) AS station_days, max(rain) AS peak_rain
    FROM heavy JOIN (SELECT id, min(member) AS event FROM reached GROUP BY id) USING (id)
    GROUP BY event
"""


def homogenise_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's temperatures for level shifts detected relative to its neighbours."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    return homogenise(daily_df, read_table(spark, data_dir, "stations"))


def temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing and size of temperature level shifts, to check against station history."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    return find_shifts(daily_df, read_table(spark, data_dir, "stations"))


def approx_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measure by season across all stations."""
    return sketches.seasonal_distribution(read_table(spark, data_dir, "daily_weather"))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations and station-days per month, per year and overall."""
    return sketches.network_coverage(read_table(spark, data_dir, "daily_weather"))
