"""Boundary-condition tests that compare query results with hand-computed rows."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.queries import climate, ingestion, quality, updates
from skyledger.schemas import RAIN, TEMP_MAX, TEMP_MIN, WIND
from skyledger.sources.tables import TABLE_SCHEMAS, table_path
from tests.payloads import document, response, revision
from tests.support import NAN, assert_rows, day, instant, station_row, reading


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables as Parquet and returns their directory."""

    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            schema = to_arrow_schema(TABLE_SCHEMAS[name])
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_tables


def series(station_id, measure, values, first=0):
    return [
        reading(station_id, day(n), **{measure: value})
        for n, value in enumerate(values, first)
    ]


def test_dry_spell_requires_ten_consecutive_dry_days(spark, tables):
    rows = series(
        1, "rain", [0] * 9 + [0.1] + [0] * 10 + [None] + [0] * 12 + [-1] + [0] * 10
    )
    rows += series(2, "rain", [0] * 10) + series(2, "rain", [2], first=9)
    assert_rows(
        climate.dry_spells(spark, tables(daily_weather=rows)),
        [
            (1, day(21), day(32), 12, 1),
            (1, day(10), day(19), 10, 2),
            (1, day(34), day(43), 10, 3),
        ],
    )


def test_heat_wave_requires_three_days_and_one_year_of_history(spark, tables):
    trailing_highs = [31, 32, 20, 30, 33, 33, 999.9, 35]
    rows = series(1, "high", [20] * 358 + trailing_highs) + series(
        2, "high", [20] * 357 + trailing_highs
    )
    assert_rows(
        climate.heat_waves(spark, tables(daily_weather=rows)),
        [(1, day(361), day(363), 3, 20.0, 33.0, day(362))],
    )


def test_record_breaking_days_require_365_prior_days_and_exclude_ties(spark, tables):
    rows = series(1, "high", [20] * 364 + [25, 26, 26, 27])
    rows += series(2, "low", [5] * 365 + [4, -999])
    assert_rows(
        climate.record_breaking_days(spark, tables(daily_weather=rows)),
        [
            (1, "heat", day(365), 26.0, 25.0, day(364)),
            (1, "heat", day(367), 27.0, 26.0, day(365)),
            (2, "cold", day(365), 4.0, 5.0, day(0)),
        ],
    )


def test_interpolates_only_gaps_up_to_seven_days(spark, tables):
    rows = series(1, "mean", [0] + [None] * 7 + [15] + [-999] * 8 + [5, NAN])
    rows += series(1, "mean", [17], first=8) * 2
    assert_rows(
        climate.interpolate_temperature_gaps(spark, tables(daily_weather=rows)),
        [
            (1, day(n), value, "observed")
            for n, value in ((0, 0.0), (8, 16.0), (17, 5.0))
        ]
        + [(1, day(n), 2.0 * n, "interpolated") for n in range(1, 8)]
        + [(1, day(n), None, "missing") for n in range(9, 17)],
    )


def test_rolling_window_includes_29_preceding_days(spark, tables):
    values_by_day = {0: (10, 1), 29: (20, 0), 30: (30, 4), 60: (None, -1)}
    rows = [
        reading(1, day(n), mean=mean, rain=rain)
        for n, (mean, rain) in values_by_day.items()
    ]
    assert_rows(
        climate.rolling_30_day_weather(spark, tables(daily_weather=rows)),
        [
            (1, day(0), 1, 10.0, 1, 1.0),
            (1, day(29), 2, 15.0, 2, 1.0),
            (1, day(30), 2, 25.0, 2, 4.0),
            (1, day(60), 0, None, 0, None),
        ],
    )


def test_sigma_clipping_iterates_and_keeps_value_at_exactly_three_sigma(spark, tables):
    rows = series(1, "mean", [0] * 9 + [10]) + series(
        2, "mean", [9, 11] * 10 + [30, -999]
    )
    assert_rows(
        climate.clipped_temperature_normals(spark, tables(daily_weather=rows)),
        [(1, 1, 10, 10, 0, 1.0, 3.0), (2, 1, 22, 20, 2, 10.0, 1.0)],
    )


def test_stuck_sensor_requires_five_consecutive_days_with_same_value(spark, tables):
    rows = series(1, "wind", [7] * 4 + [-999] * 5) * 2
    rows += series(2, "high", [3] * 9) + series(2, "high", [4], first=4)
    assert_rows(
        quality.stuck_sensor_runs(spark, tables(daily_weather=rows)),
        [(1, WIND, day(4), day(8), 5, -999.0)],
    )


def test_temperature_outlier_requires_three_neighbours_and_deviation_over_eight_degrees(
    spark, tables
):
    # Station 5 is more than 50 km from the others.
    stations = [station_row(n, 40 + n / 100, 0.0) for n in range(1, 5)] + [
        station_row(5, 40.5, 0.0)
    ]
    means_by_station = {
        1: [19, 19.5, 40],
        2: [10, 10, 10],
        3: [11, 11, 11],
        4: [12, 12],
        5: [0, 0, 0],
    }
    rows = [
        row
        for station_id, values in means_by_station.items()
        for row in series(station_id, "mean", values)
    ]
    assert_rows(
        quality.neighbour_temperature_check(
            spark, tables(daily_weather=rows, stations=stations)
        ),
        [(1, day(1), 19.5, 3, 11.0, 8.5)],
    )


def test_backfill_merges_only_gaps_up_to_30_days_apart(spark, tables):
    start_dates = {1: day(0), 2: None, 3: day(66)}
    stations = [
        station_row(station_id, 1.0, 2.0, start=start)
        for station_id, start in start_dates.items()
    ]
    rows = series(1, "sun", [1] * 30 + [NAN] + [1] * 31, first=2) + series(
        9, "sun", [1]
    )
    data_dir = tables(daily_weather=rows, stations=stations)
    full_history_gap = (2, date(2020, 1, 1), day(65), 1461 + 66)
    assert_rows(
        quality.missing_date_ranges(spark, data_dir, run_date=day(66)),
        [
            (1, day(0), day(1), 2),
            (1, day(32), day(32), 1),
            (1, day(64), day(65), 2),
            full_history_gap,
        ],
    )
    requests_df = quality.backfill_request_urls(spark, data_dir, run_date=day(66))
    assert_rows(
        requests_df.drop("url", "problem"),
        [(1, day(0), day(32), 3), (1, day(64), day(65), 2), full_history_gap],
    )
    assert (
        "start_date=2024-01-01&end_date=2024-02-02&" in min(requests_df.collect()).url
    )


def test_revision_history_breaks_ties_by_highest_id_and_skips_unchanged_values(
    spark, tables
):
    revisions_by_id = {
        7: (1, 11.0),
        8: (1, 12.0),
        3: (2, 12.0),
        2: (3, NAN),
        1: (4, 12.0),
    }
    rows = [
        revision(n, 1, day(0), issued_hour, high=high)
        for n, (issued_hour, high) in revisions_by_id.items()
    ]
    history_df = updates.revision_history(spark, tables(daily_revisions=rows * 2))
    assert_rows(
        history_df.select(
            "version", "revision_id", TEMP_MAX, "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 8, 12.0, instant(1), instant(3), False),
            (2, 2, None, instant(3), instant(4), False),
            (3, 1, 12.0, instant(4), None, True),
        ],
    )


def test_refetch_changes_compares_latest_two_valid_responses(spark, tables):
    def make_body(*daily_rows):
        return document(
            [
                (*leading_fields, None, rain, None, None)
                for *leading_fields, rain in daily_rows
            ]
        )

    responses = [
        response(9, 1, make_body((day(0), 0, 0, 0)), hour=0),
        response(1, 1, make_body((day(0), 20, 5, 1), (day(1), None, 3, None)), hour=1),
        response(
            2,
            1,
            make_body((day(0), 9, 9, 9), (day(0), 21, 5.0, 1), (day(2), None, None, 4)),
            1,
        ),
        response(3, 1, "{}", hour=2),
        response(4, 2, make_body((day(0), 1, 1, 1))),
    ]
    assert_rows(
        ingestion.archive_refetch_changes(spark, tables(archive_responses=responses)),
        [
            (1, day(0), TEMP_MAX, 20.0, 21.0, "corrected"),
            (1, day(1), TEMP_MIN, 3.0, None, "removed"),
            (1, day(2), RAIN, None, 4.0, "added"),
        ],
    )
