"""Test that shuffle partitions grow in count, not size, with the input and results are the same."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofyear,
    floor,
    lit,
    pmod,
    sin,
    spark_partition_id,
    when,
)

from skyledger.operators.cleaning import clean
from skyledger.operators.neighbours import BLOCK_DAYS, align_neighbour_blocks, to_blocks
from skyledger.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    PARTITION_ROWS_SETTING,
    HotKeys,
)
from skyledger.operators.station_days import get_non_null_days, aggregate_station_days
from skyledger.quality.coverage import build_backfill_requests, find_missing_ranges
from skyledger.queries.catalogue import QUERIES
from skyledger.schemas import RAIN, STATION_KEY, TEMP_MAX, TEMP_MEAN, TEMP_MIN
from skyledger.session import override_conf
from skyledger.sources.tables import table_path
from skyledger.storage import unique_name
from tests.support import (
    NAN,
    assert_rows,
    raw_table,
    reading,
    collect_rows,
    stations_table,
    table,
)

STATION_COUNT, DAY_COUNT = 24, 1900

BY_STATION = [
    "rolling_30_day_weather",
    "interpolate_temperature_gaps",
    "next_day_temperature_forecast",
    "homogenise_temperature_series",
    "neighbour_temperature_check",
    "temperature_shifts",
    "station_temperature_trend",
    "station_climate_clusters",
    "district_year_rollup",
    "temperature_anomaly_patterns",
    "monthly_temperature_anomalies",
    "next_day_rain_probability",
    "clipped_temperature_normals",
    "backfill_request_urls",
    "missing_date_ranges",
    "heat_waves",
    "dry_spells",
    "rainfall_return_levels",
    "learned_mean_temperature_fill",
    "yearly_climate_indices",
]


def generate_weather(spark, station_count, day_count):
    """Generate synthetic weather: eight climates with gaps, dry spells, spikes and a shift."""
    station_id = col("id") % station_count
    day_offset = floor(col("id") / station_count).cast("int")
    climate = station_id % 8
    noise = pmod(F.hash(climate, day_offset), lit(1000)) / 1000
    shift = when((climate == 0) & (day_offset >= 900), 3).otherwise(0)
    spike = when((climate == 1) & (day_offset % 500 == 7), 20).otherwise(0)
    mean = 10 + 8 * sin(day_offset / 58.13) + noise + shift + spike
    return (
        spark.range(station_count * day_count)
        .filter(day_offset % 200 != 199)
        .select(
            station_id.alias("station_id"),
            date_add(lit("2020-01-01"), day_offset).alias("date"),
            (mean + 4 + noise).alias(TEMP_MAX),
            (mean - 5).alias(TEMP_MIN),
            mean.alias(TEMP_MEAN),
            when(day_offset % 40 < 15, 0).otherwise(40 * noise).alias(RAIN),
        )
    )


def partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture(scope="module")
def network_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("network"))
    locations = [
        (station_id, 50 + station_id / 100, 8.0) for station_id in range(STATION_COUNT)
    ]
    stations_table(spark, locations).write.parquet(table_path(data_dir, "stations"))
    generate_weather(spark, STATION_COUNT, DAY_COUNT).write.parquet(
        table_path(data_dir, "daily_weather")
    )
    return data_dir


@pytest.fixture
def most_tasks(spark):
    """Yield a function that returns the maximum task count of any stage the test has run so far."""
    sc = spark.sparkContext
    job_group = unique_name("test")
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("stations", [400, 1600])
def test_station_days_partition_size_is_bounded(spark, stations):
    with override_conf(spark, {PARTITION_ROWS_SETTING: "1000"}):
        days_df = aggregate_station_days(
            generate_weather(spark, stations, 20), "temperature", "rain"
        )
    sizes = partition_sizes(days_df)
    assert sum(sizes) == stations * 20
    assert max(sizes) < 1500


@pytest.mark.parametrize("stations", [400, 1600])
def test_cleaned_days_partition_size_is_bounded(spark, stations):
    raw_df = generate_weather(spark, stations, 20)
    with override_conf(spark, {PARTITION_ROWS_SETTING: "1000"}):
        cleaned_df = HotKeys.find(raw_df, STATION_KEY).on_each_side(
            raw_df, lambda df, hot_keys: clean(df, hot_keys=hot_keys)
        )
    sizes = partition_sizes(cleaned_df)
    assert sum(sizes) == stations * 20
    assert max(sizes) < 1500


@pytest.mark.parametrize(
    ("hot_rows", "broadcast_rows", "hot"),
    [(1000, 9, []), (3, 9, [1, 2, None]), (3, 3, [1, 2, None]), (3, 0, [1, 2, None])],
)
def test_hot_key_detection_reports_total_row_count(
    spark, hot_rows, broadcast_rows, hot
):
    df = table(spark, "key int", [(1,), (2,), (None,)] * 4 + [(3,)])
    thresholds = {
        HOT_KEY_ROWS_SETTING: str(hot_rows),
        BROADCAST_ROWS_SETTING: str(broadcast_rows),
    }
    with override_conf(spark, thresholds):
        hot_keys = HotKeys.find(df, ["key"])
    assert hot_keys.row_count == 13
    assert_rows(
        [] if hot_keys.values is None else hot_keys.values, [(key,) for key in hot]
    )


@pytest.mark.parametrize("stations", [400, 1600])
def test_aligned_neighbour_blocks_partition_size_is_bounded(spark, stations):
    blocks_df = to_blocks(
        get_non_null_days(generate_weather(spark, stations, BLOCK_DAYS), "high"), "high"
    )
    ring_edges = [
        (n, step, (n + step) % stations)
        for n in range(stations)
        for step in range(1, 5)
    ]
    neighbours_df = table(
        spark, "station_id long, position int, neighbour_id long", ring_edges
    )
    with override_conf(spark, {PARTITION_ROWS_SETTING: "500"}):
        sizes = partition_sizes(align_neighbour_blocks(blocks_df, neighbours_df))
    assert sum(sizes) == 5 * blocks_df.count()
    assert max(sizes) < 750


@pytest.mark.parametrize("name", BY_STATION)
def test_smaller_partitions_add_tasks_without_changing_results(
    spark, network_dir, most_tasks, name
):
    with override_conf(spark, {PARTITION_ROWS_SETTING: "3000"}):
        result = collect_rows(QUERIES[name](spark, network_dir))
    assert most_tasks() >= STATION_COUNT * DAY_COUNT / 3000
    assert result
    assert_rows(result, QUERIES[name](spark, network_dir))


@pytest.mark.parametrize(
    ("readings", "day_count"), [(8000, 20), (32000, 20), (32000, 1)]
)
def test_hot_station_partition_count_scales_with_readings(
    spark, capsys, readings, day_count
):
    dates = [date(2020, 1, 1 + n) for n in range(day_count)]
    rows = [reading(1, dates[n % day_count], mean=n / 1000) for n in range(readings)]
    with override_conf(
        spark, {HOT_KEY_ROWS_SETTING: "1000", PARTITION_ROWS_SETTING: "1000"}
    ):
        days_df = aggregate_station_days(raw_table(spark, rows), "temperature")
    days_df.explain()
    shuffle_pattern = r"hashpartitioning\(.*date#\d+, \w+#\d+, (\d+)\)"
    (partition_count,) = re.findall(shuffle_pattern, capsys.readouterr().out)
    assert int(partition_count) >= readings / 1000
    midpoint = (readings - day_count) / 2
    assert_rows(
        days_df,
        [(1, obs_date, (midpoint + n) / 1000) for n, obs_date in enumerate(dates)],
    )


def test_station_day_aggregation_deduplicates_readings(spark, either_plan):
    day1, day2 = date(2020, 1, 1), date(2020, 1, 2)
    rows = [reading(1, day1, high=20.0 + n, low=-1.0 * n, mean=9.0) for n in range(6)]
    rows += [
        reading(1, day1, mean=mean, rain=1.0) for mean in (0.0, -0.0) * 3 + (3.0, 3.0)
    ]
    rows += [
        reading(1, day1, mean=mean, rain=4.0) for mean in (None, NAN, -999.0, None)
    ]
    rows += [reading(1, day2, rain=2.0)] * 5 + [reading(1, None, mean=5.0)]
    rows += [reading(2, day1, mean=mean) for mean in (1.0, 1.0, 4.0)]
    assert_rows(
        aggregate_station_days(
            raw_table(spark, rows), "high", "low", "temperature", "rain"
        ),
        [
            (1, day1, 25.0, -5.0, 4.0, 4.0),
            (1, day2, None, None, None, 2.0),
            (2, day1, None, None, 2.5, None),
        ],
    )


def gaps_on_alternate_days(spark, station_count):
    """Return stations that report only on odd days, and their missing ranges (20 per station)."""
    stations_df = stations_table(
        spark, [(station_id, 50.0, 8.0) for station_id in range(station_count)]
    )
    reported_df = generate_weather(spark, station_count, 40).filter(
        dayofyear("date") % 2 == 1
    )
    raw_df = raw_table(spark, []).unionByName(reported_df, allowMissingColumns=True)
    with override_conf(
        spark, {HOT_KEY_ROWS_SETTING: "1000", PARTITION_ROWS_SETTING: "1000"}
    ):
        return stations_df, find_missing_ranges(stations_df, raw_df, date(2020, 2, 10))


@pytest.mark.parametrize("count", [400, 1600])
def test_backfill_requests_partition_size_is_bounded(spark, count):
    sizes = partition_sizes(
        build_backfill_requests(*gaps_on_alternate_days(spark, count), bridge_days=0)
    )
    assert sum(sizes) == count * 20
    assert max(sizes) < 1500


@pytest.mark.parametrize("count", [400, 1600])
def test_missing_ranges_partition_size_is_bounded(spark, count):
    _, gaps_df = gaps_on_alternate_days(spark, count)
    assert_rows(gaps_df.groupBy("day_count").count(), [(1, count * 20)])
    assert max(partition_sizes(gaps_df)) < 1500
