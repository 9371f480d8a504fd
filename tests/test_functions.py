"""Test scalar expressions on boundary values."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from skyledger.functions import calendar, geo, numeric, text, weather
from skyledger.functions.conventions import FILE_CONVENTIONS, WAREHOUSE_CONVENTIONS
from tests.support import INF, NAN, instant, collect_rows, table


def evaluate(spark, data_type, expression, inputs):
    """Evaluate the expression for each input, supplied as column `v`."""
    df = table(spark, f"v {data_type}", [(value,) for value in inputs])
    return [value for (value,) in collect_rows(df.select(expression))]


def assert_maps(spark, data_type, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expression, expected)))
        == expected
    )


def test_non_finite_values_become_null(spark):
    values = evaluate(
        spark,
        "double",
        numeric.finite_or_null("v"),
        [1.5, -999.0, NAN, INF, -INF, None],
    )
    assert values == [1.5, -999.0, None, None, None, None]


@pytest.mark.parametrize(
    ("conventions", "expected"),
    [
        (FILE_CONVENTIONS, [12.62, -12.62, 0.14, 1.0, 1e36]),
        (WAREHOUSE_CONVENTIONS, [12.63, -12.63, 0.14, 1.01, 1e36]),
    ],
)
def test_ties_are_rounded_with_decimal_semantics(spark, conventions, expected):
    rounded = expr(conventions.two_decimals_sql(numeric.thousandths_sql("v")))
    values = evaluate(spark, "double", rounded, [12.625, -12.625, 0.135, 1.005, 1e36])
    assert values == pytest.approx(expected, rel=1e-15)


def test_rounding_does_not_return_negative_zero(spark):
    assert_maps(
        spark,
        "double",
        expr(FILE_CONVENTIONS.two_decimals_sql("v")).cast("string"),
        {-3.0: "0.0"},
    )


def test_sunshine_hours_match_numpy_for_every_second_of_day(spark):
    hours_df = spark.range(86401).select(
        weather.sunshine_in_hours(col("id").cast("double"))
    )
    assert (
        hours_df.toArrow()[0].to_pylist()
        == np.round(np.arange(86401) / 3600, 2).tolist()
    )


def test_rain_category_boundaries(spark):
    expected = {
        0.0: "Sin lluvia",
        **dict.fromkeys((-1.0, 0.9), "Inapreciable"),
        **dict.fromkeys((1.0, 9.9), "Lluvia débil"),
        **dict.fromkeys((10.0, 29.9), "Lluvia moderada"),
        **dict.fromkeys((30.0, None), "Lluvia intensa"),
    }
    assert_maps(spark, "double", expr(weather.rain_category_sql("v")), expected)


def test_season_boundaries(spark):
    expected = {
        **dict.fromkeys((date(2023, 12, 1), date(2024, 2, 29)), "Invierno"),
        **dict.fromkeys((date(2024, 3, 1), date(2024, 5, 31)), "Primavera"),
        **dict.fromkeys((date(2024, 6, 1), date(2024, 8, 31)), "Verano"),
        **dict.fromkeys((date(2024, 9, 1), date(2024, 11, 30), None), "Otoño"),
    }
    assert_maps(spark, "date", calendar.season("v"), expected)


@pytest.mark.parametrize(
    ("conventions", "sunday", "january"),
    [(FILE_CONVENTIONS, 6, "January"), (WAREHOUSE_CONVENTIONS, 0, "Jan")],
)
def test_calendar_conventions(spark, conventions, sunday, january):
    attributes = conventions.day_attributes_sql("v", "1", "1", "1")
    for name, value in (("weekday", sunday), ("month_name", january)):
        assert_maps(
            spark, "date", expr(attributes[name]), {date(2024, 1, 7): value, None: None}
        )


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    assert_maps(
        spark, "timestamp", calendar.utc_date("v"), {instant(23.9): date(2026, 1, 1)}
    )
    expected_hour = instant(23).replace(tzinfo=None)
    assert_maps(
        spark, "timestamp", calendar.utc_hour("v"), {instant(23.9): expected_hour}
    )


def test_parse_iso_date_accepts_only_valid_full_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-1-1",
        "2024",
        " 2024-01-01",
        "2024-01-01\n",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert_maps(spark, "string", text.parse_iso_date(col("v")), expected)


def test_parse_decimal_accepts_only_decimal_literals(spark):
    invalid_numbers = ["1,5", "1d", " 1", "Infinity", "0x1p3", ".", "1e", "1\n"]
    expected = {"-1.5": -1.5, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01} | dict.fromkeys(
        invalid_numbers
    )
    assert_maps(spark, "string", text.parse_decimal(col("v")), expected)


def test_format_degrees_returns_shortest_plain_decimal(spark):
    rng = random.Random(1)
    angles = [40.0, -3.87, 0.0, 0.001, 0.0005, -1.25e-5, 1e-10, -180.0, 1.05e-4]
    angles += [rng.uniform(-180, 180) * 10 ** -rng.randrange(9) for _ in range(3000)]
    expected = {angle: f"{Decimal(repr(angle)):f}" for angle in angles}
    assert_maps(spark, "double", text.format_degrees(col("v")), expected)


def test_array_median(spark):
    arrays = [[], [1.0], [1.0, 4.0], [1.0, 4.0, 9.0]]
    medians = evaluate(spark, "array<double>", numeric.array_median(col("v")), arrays)
    assert medians == [None, 1.0, 2.5, 4.0]


def test_has_valid_coordinates_requires_both_in_range(spark):
    coordinates = [(90.0, -180.0), (90.1, 0.0), (0.0, NAN), (None, 0.0)]
    df = table(spark, "latitude double, longitude double", coordinates)
    assert collect_rows(df.select(geo.has_valid_coordinates())) == [
        (True,),
        (False,),
        (False,),
        (False,),
    ]
