"""Test every query that has a SQL equivalent against DuckDB."""

import pytest

from skyledger.queries.catalogue import QUERIES, duckdb_statement
from skyledger.session import override_conf
from tests.support import HOT_KEY_SETTINGS, assert_matches_sql, collect_rows, sample_dir

QUERIES_WITH_SQL = [name for name in QUERIES if duckdb_statement(name)]

# One query per strategy for splitting a group or graph across tasks.
WITH_HOT_KEY_PLAN = [
    "monthly_summary",
    "cleaning_profile",
    "daily_temperature_series",
    "season_temperature_boxplot",
    "station_inventory",
    "repeated_date_violations",
    "stuck_sensor_runs",
    "yearly_climate_indices",
    "measure_correlations",
    "clipped_temperature_normals",
    "revision_history",
    "duplicate_station_groups",
    "storm_events",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), duckdb_statement(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_data(spark, name):
    assert_query_matches_sql(spark, name, sample_dir("sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", WITH_HOT_KEY_PLAN)
def test_matches_duckdb_with_hot_keys(spark, awkward_dir, name):
    with override_conf(spark, HOT_KEY_SETTINGS):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "key_length"), [("monthly_summary", 3), ("seasonal_summary", 2)]
)
def test_summaries_are_sorted_by_key(spark, awkward_dir, name, key_length):
    keys = [row[:key_length] for row in collect_rows(QUERIES[name](spark, awkward_dir))]
    assert keys == sorted(keys)
