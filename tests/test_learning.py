"""Test fitted models against NumPy on the full dataset and against baselines on held-out days."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from skyledger.learning import predictions
from skyledger.learning.climate_types import climate_clusters, refine_centres
from skyledger.learning.patterns import anomaly_patterns
from skyledger.learning.regression import fit_least_squares
from skyledger.learning.station_fits import rain_return_levels
from skyledger.operators.station_days import get_non_null_days, aggregate_station_days
from skyledger.queries import duckdb_sql as sql
from skyledger.queries import learning
from skyledger.schemas import RAIN, TEMP_MEAN
from skyledger.sources.tables import read_table
from tests.support import (
    assert_rows,
    day,
    raw_table,
    reading,
    run_duckdb,
    sample_dir,
    table,
)

CASES = f"""
    SELECT *, date < DATE '{learning.CUTOFF}' AS training, (rain > 0)::INT AS rained,
           avg(temperature) OVER yesterday AS previous, avg(temperature) OVER month AS recent,
           max(rained) OVER yesterday AS rained_before
    FROM {sql.STATION_DAYS}
    WINDOW series AS (PARTITION BY station_id ORDER BY date),
        yesterday AS (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
        month AS (series RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def cases(sample):
    return run_duckdb(CASES, sample).to_pandas()


def daily_values(data_dir):
    query = f"""SELECT *, year(date) AS year, month(date) AS month,
                           (date - DATE '2020-01-01') / 365.25 AS t FROM {sql.STATION_DAYS}"""
    return run_duckdb(query, data_dir).to_pandas()


def join_expected(result_df, expected):
    """Join a result to the expected cases, asserting that both cover the same station-days."""
    actual = result_df.toArrow().to_pandas()
    joined = expected.merge(actual, on=["station_id", "date"], suffixes=("", "_got"))
    assert len(joined) == len(expected) == len(actual)
    return joined


def least_squares(train, test, features, target):
    def build_design_matrix(pdf):
        return pdf[features].assign(constant=1.0).to_numpy()

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train[target])[0]
    )


def test_mean_temperature_imputation_error_is_close_to_least_squares(
    spark, sample, cases
):
    valid_cases = cases.dropna(subset=["high", "low"])
    is_training = valid_cases.training & valid_cases.temperature.notna()
    joined = join_expected(
        learning.learned_mean_temperature_fill(spark, sample), valid_cases[~is_training]
    )
    assert (joined.role == np.where(joined.temperature.isna(), "fill", "test")).all()
    assert np.isfinite(joined.estimate).all()
    baseline = least_squares(
        valid_cases[is_training], joined, ["high", "low"], "temperature"
    )
    assert (joined.estimate - joined.observed).abs().mean() <= 1.05 * (
        (baseline - joined.temperature).abs().mean()
    )


def test_temperature_forecast_beats_baseline_and_reports_rmse(spark, sample, cases):
    valid_cases = cases.dropna(subset=["temperature", "previous"])
    days_df = get_non_null_days(
        read_table(spark, sample, "daily_weather"), "temperature"
    )
    scored = predictions.forecast_temperature(days_df, learning.CUTOFF)
    joined = join_expected(scored.predictions, valid_cases[~valid_cases.training])
    assert np.allclose(
        joined[["observed", "previous_got"]], joined[["temperature", "previous"]]
    )

    def rmse(forecast):
        return math.sqrt(((forecast - joined.temperature) ** 2).mean())

    assert (scored.error, scored.test_rows) == pytest.approx(
        (rmse(joined.forecast), len(joined))
    )
    baseline = least_squares(
        valid_cases[valid_cases.training], joined, ["previous", "recent"], "temperature"
    )
    assert scored.error <= rmse(baseline)


def test_rain_forecast_beats_baseline(spark, sample, cases):
    valid_cases = cases.dropna(subset=["rained", "rained_before"])
    joined = join_expected(
        learning.next_day_rain_probability(spark, sample),
        valid_cases[~valid_cases.training],
    )
    assert (joined.rained == joined.rained_got).all() and joined.probability.between(
        0, 1
    ).all()
    rain_rates = (
        valid_cases[valid_cases.training].groupby("rained_before").rained.mean()
    )
    baseline = joined.rained_before.map(rain_rates)
    assert ((joined.probability - joined.rained) ** 2).mean() <= (
        (baseline - joined.rained) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("forecast", "value", "measure"),
    [
        (predictions.forecast_temperature, "temperature", TEMP_MEAN),
        (predictions.forecast_rain, "rain", RAIN),
    ],
)
def test_forecast_does_not_leak_same_day_or_future_data(
    spark, awkward_dir, forecast, value, measure
):
    raw_df = read_table(spark, awkward_dir, "daily_weather")
    is_modified = col("date") >= lit(day(380))
    modified_df = raw_df.withColumn(
        measure, when(is_modified, 1.0).otherwise(col(measure))
    )

    def collect_forecasts(df):
        rows = forecast(
            get_non_null_days(df, value), learning.CUTOFF
        ).predictions.collect()
        return {row[:2]: row[-1] for row in rows if row.date <= day(380)}

    before = collect_forecasts(raw_df)
    after = collect_forecasts(modified_df)
    assert any(forecast_date == day(380) for _, forecast_date in before)
    assert {key: after[key] for key in before} == pytest.approx(before)


def test_predictions_fall_back_to_naive_baseline_without_training_data(spark):
    raw_df = raw_table(
        spark, [reading(1, day(n), 20.0, 10.0, 12.0 + n, 1.0) for n in range(2)]
    )
    days_df = aggregate_station_days(raw_df, "high", "low", "temperature", "rain")
    fallbacks = {
        predictions.estimate_mean_temperature: 15.0,
        predictions.forecast_temperature: 12.0,
        predictions.forecast_rain: 0.5,
    }
    for predict, expected in fallbacks.items():
        assert predict(days_df, date(2000, 1, 1)).predictions.first()[-1] == expected


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = table(
        spark, "a double, b double, c double", [(n, 2 * n, 0.1) for n in range(9)]
    )
    model = fit_least_squares(df, 5 * col("a") + 3, ["a", "b", "c"])
    assert model.weights == pytest.approx({"a": 1, "b": 2, "c": 0}, abs=1e-9)
    assert model.intercept == pytest.approx(3)


def test_trends_match_numpy(spark, data_dir):
    expected = []
    for station_id, days in (
        daily_values(data_dir).dropna(subset="temperature").groupby("station_id")
    ):
        if len(days) >= 730:
            t = days.t.to_numpy()
            design_matrix = np.c_[t**0, t, np.cos(math.tau * t), np.sin(math.tau * t)]
            (a, b, c, d), (rss,), *_ = np.linalg.lstsq(design_matrix, days.temperature)
            rmse = math.sqrt(rss / len(days))
            expected.append((station_id, len(days), a, 10 * b, math.hypot(c, d), rmse))
    assert expected
    assert_rows(
        learning.station_temperature_trend(spark, data_dir), expected, tolerance=1e-8
    )


def assert_maximum_likelihood(fit, maxima):
    standardised = (np.asarray(maxima) - fit.location) / fit.scale
    # Both partial derivatives of the Gumbel log-likelihood are zero at its maximum.
    assert np.exp(-standardised).mean() == pytest.approx(1, abs=1e-9)
    assert (standardised * (1 - np.exp(-standardised))).mean() == pytest.approx(
        1, abs=1e-9
    )
    levels = (np.array([fit.level_10, fit.level_50]) - fit.location) / fit.scale
    assert np.exp(-np.exp(-levels)) == pytest.approx([0.9, 0.98])
    assert fit.year_count == len(maxima)


def test_return_levels_maximise_likelihood(spark, sample):
    annual_rain = (
        daily_values(sample).groupby(["station_id", "year"]).rain.agg(["max", "count"])
    )
    maxima = (
        annual_rain[annual_rain["count"] >= 330].groupby("station_id")["max"].agg(list)
    )
    fits = learning.rainfall_return_levels(spark, sample).collect()
    assert sorted(fit.station_id for fit in fits) == list(
        maxima.index[maxima.map(len) >= 5]
    )
    for fit in fits:
        assert_maximum_likelihood(fit, maxima[fit.station_id])


def test_return_levels_fit_extreme_maxima_and_skip_constant_or_short_series(spark):
    maxima = {
        1: [0.0] * 4 + [2000.0],
        2: [1999.9] + [2000.0] * 4,
        3: [5.0] * 5,
        4: [1.0, 2.0],
    }
    rows = [
        (n, day(366 * year), rain)
        for n in maxima
        for year, rain in enumerate(maxima[n])
    ]
    days_df = table(spark, "station_id long, date date, rain double", rows)
    fits = rain_return_levels(days_df, min_days=1).collect()
    assert sorted(fit.station_id for fit in fits) == [1, 2]
    for fit in fits:
        assert_maximum_likelihood(fit, maxima[fit.station_id])


def best_k_means_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centres = rng.choice(points, k, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centres = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_converge_with_cost_near_best_k_means_run(spark, sample):
    profiles = daily_values(sample).pivot_table(
        ["temperature", "rain"], "station_id", "month"
    )
    profiles = profiles.dropna()
    profiles = (profiles - profiles.mean()) / profiles.std(ddof=0)
    result = learning.station_climate_clusters(spark, sample).toArrow().to_pandas()
    result = result.set_index("station_id").sort_index()
    assert result.index.equals(profiles.index)

    clusters = profiles.groupby(result.cluster_id)
    assert [members.index.min() for _, members in clusters] == list(clusters.groups)
    distances = pd.DataFrame(
        {
            n: np.linalg.norm(profiles - members.mean(), axis=1)
            for n, members in clusters
        },
        index=profiles.index,
    )
    assert distances.shape[1] == 8
    assert (distances.idxmin(axis=1) == result.cluster_id).all()
    assert np.allclose(distances.min(axis=1), result.distance)
    assert (result.distance**2).sum() <= 1.5 * best_k_means_cost(profiles.to_numpy(), 8)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    temps = {1: 0.1, 2: 0.1, 3: 25.0, 4: 25.0, 5: 9.0}
    rows = [
        reading(n, day(31 * m), mean=temps[n], rain=0.0)
        for n in temps
        for m in range(12)
    ]
    days_df = aggregate_station_days(raw_table(spark, rows[:-1]), "temperature", "rain")
    assert_rows(
        climate_clusters(days_df), [(1, 1, 0.0), (2, 1, 0.0), (3, 3, 0.0), (4, 3, 0.0)]
    )


def test_no_empty_clusters_when_most_profiles_are_duplicates(spark):
    temps = [0.0] * 200 + [10.0**-power for power in range(-1, 7)]
    rows = [
        (n, day(31 * month), t, 1.0) for n, t in enumerate(temps) for month in range(12)
    ]
    days_df = table(
        spark, "station_id long, date date, temperature double, rain double", rows
    )
    assert climate_clusters(days_df).select("cluster_id").distinct().count() == 8


def test_poor_initial_centres_converge_without_empty_clusters(spark):
    rows = [([float(n)] * 24,) for n in (0, 2, 20, 22, 90)]
    profiles_df = table(spark, "rounded array<double>", rows)
    centres = refine_centres(profiles_df, [[0.0] * 24, [-50.0] * 24], count=3)
    assert sorted(centre[0] for centre in centres) == [1.0, 21.0, 90.0]


@pytest.mark.parametrize("one_pass_months", [1800, 0])
def test_anomaly_patterns_match_numpy_svd(spark, sample, one_pass_months):
    observed = daily_values(sample).dropna(subset="temperature")
    monthly_means = observed.groupby(["station_id", "year", "month"]).temperature.mean()
    anomalies = monthly_means - monthly_means.groupby(
        ["station_id", "month"]
    ).transform("mean")
    matrix = anomalies.unstack(["year", "month"], fill_value=0).sort_index(axis=1)
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)
    expected = [
        (station_id, component, loading, value**2 / (singular_values**2).sum())
        for component, value, vector in zip(
            (1, 2, 3), singular_values, singular_vectors
        )
        for station_id, loading in (
            matrix @ vector * np.sign(max(vector, key=abs))
        ).items()
    ]
    days_df = get_non_null_days(
        read_table(spark, sample, "daily_weather"), "temperature"
    )
    assert_rows(
        anomaly_patterns(days_df, one_pass_months=one_pass_months),
        expected,
        tolerance=1e-6,
    )


def test_anomaly_patterns_omit_zero_variance_and_break_sign_ties_by_earliest_month(
    spark,
):
    rows = [(1, day(0), 1.0), (1, day(366), 5.0), (2, day(0), 7.0)]
    days_df = table(spark, "station_id long, date date, temperature double", rows)
    assert_rows(
        anomaly_patterns(days_df), [(1, 1, -math.sqrt(8), 1.0), (2, 1, 0.0, 1.0)]
    )
    assert anomaly_patterns(days_df.where("station_id = 2")).count() == 0
