"""Queries that fit a model to the daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import predictions, station_fits
from skyledger.learning.climate_types import climate_clusters
from skyledger.learning.patterns import anomaly_patterns
from skyledger.operators.station_days import get_non_null_days, aggregate_station_days
from skyledger.sources.tables import read_table

# Train/test split: models are trained on earlier dates and evaluated on the rest.
CUTOFF = date(2025, 1, 1)


def learned_mean_temperature_fill(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict mean temperature from the daily high and low for missing values and the test set."""
    daily_df = aggregate_station_days(
        read_table(spark, data_dir, "daily_weather"), "high", "low", "temperature"
    )
    return predictions.estimate_mean_temperature(daily_df, cutoff).predictions


def next_day_temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return one-day-ahead mean temperature forecasts with the observed values."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    return predictions.forecast_temperature(daily_df, cutoff).predictions


def next_day_rain_probability(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return one-day-ahead rain probabilities with the observed outcomes."""
    daily_df = get_non_null_days(read_table(spark, data_dir, "daily_weather"), "rain")
    return predictions.forecast_rain(daily_df, cutoff).predictions


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature trend and annual cycle for each station with at least two years of data."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    return station_fits.temperature_trends(daily_df)


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10-year and 50-year return levels of daily rainfall for each station."""
    daily_df = get_non_null_days(read_table(spark, data_dir, "daily_weather"), "rain")
    return station_fits.rain_return_levels(daily_df, periods=(10, 50))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into eight climate types by their annual temperature and rain profiles."""
    daily_df = aggregate_station_days(
        read_table(spark, data_dir, "daily_weather"), "temperature", "rain"
    )
    return climate_clusters(daily_df, count=8)


def temperature_anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station loadings on the top three components of monthly temperature anomalies."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    return anomaly_patterns(daily_df, count=3)
