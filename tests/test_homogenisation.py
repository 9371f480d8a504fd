"""Test homogenisation on a synthetic station network with known level shifts."""

import numpy as np
import pytest

from skyledger.analysis.homogenisation import ShiftDetectionConfig, homogenise
from skyledger.queries import network
from tests.support import assert_rows, day, sample_dir, stations_table, table

LENGTH = 1500
# Injected level shifts, as {station ID: {day offset: magnitude}}.
SHIFTS = {1: {600: 1.5}, 2: {300: -2.0, 1000: 1.2}, 3: {640: 3.0}}


def test_homogenise_detects_attributes_and_corrects_shifts(spark):
    rng = np.random.default_rng(8)
    seasonality = np.sin(np.arange(LENGTH) / 58.1)
    regional_signal = 15 + 9 * seasonality + rng.normal(0, 3, LENGTH)
    rows, expected_adjustments = [], {}
    for station_id in range(1, 11):
        level = np.zeros(LENGTH)
        for start, magnitude in SHIFTS.get(station_id, {}).items():
            level[start:] += magnitude
        spikes = 25 * (rng.random(LENGTH) < 0.005)
        local_signal = (
            station_id / 3
            + rng.uniform(-0.3, 0.3) * seasonality
            + rng.normal(0, 0.6, LENGTH)
        )
        series = regional_signal + local_signal + level + spikes
        for day_offset in np.flatnonzero(rng.random(LENGTH) < 0.93):
            rows.append((station_id, day(day_offset), series[day_offset]))
            expected_adjustments[station_id, day(day_offset)] = (
                level[-1] - level[day_offset]
            )

    # Station 9 has no neighbours, and station 10 is missing from the stations table.
    stations = [
        (station_id, 40 + station_id / 50, -3.0) for station_id in range(1, 9)
    ] + [(9, 0.0, 0.0)]
    daily_df = table(spark, "station_id long, date date, temperature double", rows)
    result = homogenise(daily_df, stations_table(spark, stations)).collect()

    assert sorted(row[:3] for row in result) == sorted(rows)
    detected = sorted(
        {(row.station_id, row.next_shift_date) for row in result if row.next_shift_date}
    )
    expected = [
        (station_id, day(start))
        for station_id, shifts in SHIFTS.items()
        for start in shifts
    ]
    for (station_id, shift_date), (expected_id, expected_date) in zip(
        detected, expected, strict=True
    ):
        assert station_id == expected_id and abs((shift_date - expected_date).days) <= 7
    errors = [
        row.adjusted_temperature - row.temperature - expected_adjustments[row[:2]]
        for row in result
    ]
    assert np.quantile(np.abs(errors), 0.995) < 0.2


def test_status_distinguishes_untested_from_clean_stations(spark):
    lengths = dict.fromkeys(range(1, 11), 365) | {5: 364}
    rows = [
        (s, day(n), 3.0 * (s == 4 and n > 180))
        for s in lengths
        for n in range(lengths[s])
    ]
    neighbours = [
        (station_id, 40 + station_id / 50, -3.0) for station_id in range(1, 6)
    ]
    stations = [
        *neighbours,
        (6, 0.0, 0.0),
        (7, 9.0, 9.0),
        (8, 9.0, 9.01),
        (9, None, 1.0),
    ]
    daily_df = table(spark, "station_id long, date date, temperature double", rows)
    result_df = homogenise(daily_df, stations_table(spark, stations))
    assert_rows(
        result_df.select("station_id", "status", "pairs_tested").distinct(),
        [(station_id, "clean", 3) for station_id in (1, 2, 3)]
        + [
            (4, "shifted", 3),
            (5, "too_short", 0),
            (6, "isolated", 0),
            (7, "isolated", 1),
        ]
        + [(8, "isolated", 1), (9, "no_position", 0), (10, "unlisted", 0)],
    )


def test_first_day_adjustment_equals_sum_of_station_shifts(spark):
    data_dir = sample_dir("sf0.01")
    shifts_pdf = network.temperature_shifts(spark, data_dir).toPandas()
    daily_pdf = (
        network.homogenise_temperature_series(spark, data_dir).toArrow().to_pandas()
    )
    first_adjustments = (
        daily_pdf.sort_values("date").groupby("station_id").adjustment.first()
    )
    assert 0 < len(shifts_pdf) < len(first_adjustments) / 4
    shift_totals = shifts_pdf.groupby("station_id")["shift"].sum()
    assert first_adjustments[first_adjustments != 0].to_dict() == pytest.approx(
        shift_totals.to_dict()
    )


@pytest.mark.parametrize(
    "pairs_that_show_it", [[True], [True, False], [True, True, False, False]]
)
def test_shift_is_not_attributed_without_majority_of_pairs(pairs_that_show_it):
    differences = np.random.default_rng(9).normal(
        0, 0.5, (800, len(pairs_that_show_it))
    )
    differences[400:, pairs_that_show_it] += 3
    assert ShiftDetectionConfig().find(np.arange(800), differences) == []


def test_seasonal_amplitude_difference_is_not_detected_as_shift():
    day_offsets = np.arange(LENGTH)
    noise = np.random.default_rng(10).normal(0, 0.7, (LENGTH, 3))
    differences = noise + 3.5 * np.sin(day_offsets / 58.13)[:, None]
    assert ShiftDetectionConfig().find(day_offsets, differences) == []

    differences[700:] += 1
    ((start, magnitude, supporting_pairs),) = ShiftDetectionConfig().find(
        day_offsets, differences
    )
    assert (start, magnitude, supporting_pairs) == (
        pytest.approx(700, abs=7),
        pytest.approx(1, abs=0.1),
        3,
    )


def test_identical_or_short_series_have_no_shifts():
    assert ShiftDetectionConfig().find(np.arange(800), np.zeros((800, 3))) == []
    assert ShiftDetectionConfig().find(np.arange(5), np.full((5, 3), np.nan)) == []
