"""Test cleaning, file summaries and mart summaries against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import Observation

from skyledger.analysis import charts
from skyledger.operators.cleaning import clean, profile_cleaning
from skyledger.operators.enrichment import enrich
from skyledger.operators.models import INTERMEDIATE, STAGING, apply_daily_models
from skyledger.operators.summaries import MART_SUMMARISER, FILE_SUMMARISER
from skyledger.quality.model_checks import build_check_report
from skyledger.schemas import SUNSHINE, SUNSHINE_SECONDS, TEMP_MEAN
from tests.support import NAN, assert_rows, day, raw_table, reading, table

SERIES = [
    (1, date(2023, 12, 31), 16.0, 8.0, 12.0, 0.0, 10.0, 8.0),
    (1, date(2024, 1, 1), 15.0, 5.0, 10.0, 0.5, 20.0, 6.0),
    (1, date(2024, 1, 1), 15.0, 5.0, 10.0, 0.5, 20.0, 6.0),
    (1, date(2024, 1, 2), 14.0, 6.0, NAN, 1.0, 30.0, 4.0),
    (1, date(2024, 2, 29), 18.0, 9.0, 14.0, None, 15.0, None),
    (1, date(2024, 3, 1), 20.0, 10.0, 15.0, 10.0, 25.0, 2.0),
    (1, date(2024, 6, 1), 32.0, 20.0, 26.0, 0.0, 12.0, 13.0),
    (1, date(2024, 9, 1), 28.0, 18.0, 23.0, 30.0, 40.0, 1.0),
]
MONTHS = [
    (2023, 12, "December", 12.0, 16.0, 8.0, 0.0, 0, 8.0),
    (2024, 1, "January", 12.25, 15.0, 5.0, 1.5, 2, 5.0),
    (2024, 2, "February", 14.0, 18.0, 9.0, 0.75, 1, 5.0),
    (2024, 3, "March", 15.0, 20.0, 10.0, 10.0, 1, 2.0),
    (2024, 6, "June", 26.0, 32.0, 20.0, 0.0, 0, 13.0),
    (2024, 9, "September", 23.0, 28.0, 18.0, 30.0, 1, 1.0),
]


@pytest.fixture
def raw(spark):
    return raw_table(spark, SERIES)


def test_clean_removes_duplicates_and_imputes_medians(raw, either_plan):
    observation = Observation()
    imputed_rows = [
        (1, date(2024, 1, 2), 14.0, 6.0, 14.5, 1.0, 30.0, 4.0),
        (1, date(2024, 2, 29), 18.0, 9.0, 14.0, 0.75, 15.0, 5.0),
    ]
    assert_rows(
        clean(raw, observation=observation).collect(),
        SERIES[:2] + imputed_rows + SERIES[5:],
    )
    assert observation.get == {"rows_removed": 1, "nulls_filled": 3}


def test_clean_imputes_numeric_columns_with_arbitrary_names(spark, either_plan):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, None, "c"),
        (2, None, "d"),
        (None, 7, "e"),
        (None,) * 3,
    ]
    cleaned_df = clean(
        table(spark, "`Station ID` long, `Gust No. 1` int, Note string", rows)
    )
    assert cleaned_df.columns == ["station_id", "gust_no._1", "note"]
    assert_rows(cleaned_df, [*rows[:2], (1, 1.5, "c"), *rows[3:5], (None, 7.0, None)])


def test_clean_keeps_duplicates_created_by_imputation(spark):
    rows = [reading(1, day(0), mean=5.0), reading(1, day(0))]
    assert_rows(clean(raw_table(spark, rows)), [rows[0]] * 2)


def test_profile_reports_no_imputed_values_without_median(spark):
    rows = [
        reading(1, day(0), mean=5.0),
        reading(1, day(0), mean=5.0),
        reading(1, None),
    ]
    report_df = profile_cleaning(raw_table(spark, rows)).filter(
        "measure LIKE '%mean' OR measure LIKE 'sun%'"
    )
    assert_rows(
        report_df, [(1, TEMP_MEAN, 3, 1, 1, 5.0, 1), (1, SUNSHINE, 3, 1, 2, None, 0)]
    )


def test_monthly_summary(raw):
    assert_rows(
        FILE_SUMMARISER.by_month(enrich(clean(raw))),
        [(1, *row) for row in MONTHS],
        tolerance=0,
    )


def test_single_series_does_not_require_station_column(raw):
    daily_df = enrich(clean(raw.drop("station_id"), keys=()))
    assert_rows(FILE_SUMMARISER.by_month(daily_df, keys=()), MONTHS, tolerance=0)


def test_single_series_charts_match_with_and_without_station_key(raw):
    daily_df = enrich(clean(raw))
    chart_builders = [
        charts.temperature_series,
        charts.climatology,
        charts.rain_class_counts,
        lambda df, keys: charts.season_boxes(
            charts.with_season_quartiles(df, keys), keys
        ),
        lambda df, keys: charts.latest_months(
            FILE_SUMMARISER.by_month(df, keys), 2, keys
        ),
    ]
    for build_chart in chart_builders:
        expected_df = build_chart(daily_df, ["station_id"]).drop("station_id")
        assert_rows(build_chart(daily_df.drop("station_id"), ()), expected_df)


def test_summary_and_mart_differ_on_rounding_duplicates_and_nulls(raw):
    winter_cases = [
        (FILE_SUMMARISER.by_season(enrich(clean(raw))), 12.62, 2.25),
        (MART_SUMMARISER.by_season(apply_daily_models(clean(raw))), 12.63, 2.25),
        (MART_SUMMARISER.by_season(apply_daily_models(raw)), 11.5, 2.0),
    ]
    for seasonal_df, mean, rain in winter_cases:
        expected = [(1, "Invierno", mean, 18.0, 5.0, rain, 3)]
        assert_rows(seasonal_df.filter("season = 'Invierno'"), expected, tolerance=0)


def test_null_date_counts_only_in_autumn_file_summary(spark):
    raw_df = raw_table(spark, [reading(1, None, mean=3.0)])
    assert_rows(
        FILE_SUMMARISER.by_season(enrich(raw_df)),
        [(1, "Otoño", 3.0, None, None, 0.0, 0)],
    )
    assert FILE_SUMMARISER.by_month(enrich(raw_df)).isEmpty()
    assert MART_SUMMARISER.by_season(apply_daily_models(raw_df)).isEmpty()


def test_null_precipitation_is_heavy_rain_in_files_and_no_rain_in_warehouse(spark):
    raw_df = raw_table(spark, [reading(1, day(0))])
    assert enrich(raw_df).first().rain_category == "Lluvia intensa"
    assert apply_daily_models(raw_df).first().rain_category == "Sin lluvia"


def test_enrich_converts_sunshine_seconds_to_hours(spark):
    raw_df = raw_table(
        spark, [reading(1, day(0), sun=seconds) for seconds in (450, 1962, 2070)]
    )
    daily_df = enrich(raw_df.withColumnRenamed(SUNSHINE, SUNSHINE_SECONDS))
    assert SUNSHINE_SECONDS not in daily_df.columns
    assert_rows(daily_df.select(SUNSHINE), [(0.12,), (0.55,), (0.57,)], tolerance=0)


def test_box_plot(spark, either_plan):
    rows = [
        reading(1, day(n), mean=value) for n, value in enumerate((1, 2, 4, 8, 9, 40))
    ]
    quartiles_df = charts.with_season_quartiles(enrich(raw_table(spark, rows)))
    assert_rows(
        charts.season_boxes(quartiles_df),
        [(1, "Invierno", 1, 6, 2.5, 6.0, 8.75, 1.0, 9.0, 1)],
    )
    assert_rows(
        charts.season_outliers(quartiles_df), [(1, day(5), "Invierno", 40.0, "high")]
    )


def test_checks_fail_on_raw_data_and_pass_on_cleaned_data(spark, raw):
    def get_failed_checks(daily_df):
        staging_df = STAGING.apply(daily_df)
        intermediate_df = INTERMEDIATE.apply(staging_df)
        models = {
            "staging": staging_df,
            "intermediate": intermediate_df,
            "monthly_mart": MART_SUMMARISER.by_month(intermediate_df),
            "seasonal_mart": MART_SUMMARISER.by_season(intermediate_df),
        }
        report = build_check_report(spark, models).collect()
        assert len(report) == 19
        return {check[:4] for check in report if not check.passed}

    assert get_failed_checks(clean(raw)) == set()
    assert get_failed_checks(raw) == {
        ("staging", "date", "unique", 1),
        ("staging", "precipitation_sum", "not_null", 1),
        ("intermediate", "date", "unique", 1),
    }
