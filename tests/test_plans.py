"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.operators.models import INTERMEDIATE, STAGING
from skyledger.operators.skew import HOT_KEY_ROWS_SETTING
from skyledger.quality.model_checks import build_check_report
from skyledger.queries.catalogue import QUERIES
from skyledger.session import override_conf
from skyledger.sources.documents import diff_latest_responses, validate_responses
from skyledger.sources.tables import read_table
from tests.support import sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain_query(name):
        QUERIES[name](spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def explained_writes(monkeypatch):
    """Patch Parquet writes to print their plans, so that `plan_of` covers intermediate results."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


def get_operator_details(plan, operator):
    """Return the details block for each occurrence of `operator` in a formatted plan."""
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def list_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_profile",
        "latest_six_months",
        "daily_temperature_series",
        "rain_category_frequency",
        "season_temperature_boxplot",
        "repeated_date_violations",
        "stuck_sensor_runs",
        "rolling_30_day_weather",
        "monthly_temperature_anomalies",
        "clipped_temperature_normals",
        "measure_correlations",
        "heat_waves",
        "record_breaking_days",
        "station_temperature_trend",
        "rainfall_return_levels",
    ],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan_of, name):
    operators = list_operators(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    ]


@pytest.mark.parametrize("name", ["enrich_daily_weather", "intermediate_daily_model"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in list_operators(plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("heat_waves")
    assert (
        "ReadSchema: struct<station_id:bigint,date:date,temperature_2m_max:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(date\)", plan)
    assert "body" not in plan_of("fetch_run_outcomes")


def test_unused_medians_are_not_computed(plan_of):
    medians = re.findall(r"percentile\((\w+)", plan_of("yearly_rainfall"))
    assert medians == ["precipitation_sum"]


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    operators = list_operators(plan_of("first_days_preview"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_response_diff_parses_once_and_shuffles_once(spark, capsys):
    responses_df = read_table(spark, sample_dir("sf0.001"), "archive_responses")
    diff_latest_responses(validate_responses(responses_df)).explain("formatted")
    plan = capsys.readouterr().out
    # One typed parse, plus two fallbacks that run only for bodies that do not match the schema.
    assert plan.count("from_json(") == 3
    assert list_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["clean_daily_weather", "daily_temperature_series", "season_temperature_boxplot"],
)
def test_hot_key_split_is_applied_once_and_pushed_down(
    spark, plan_of, explained_writes, name
):
    with override_conf(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        scans = [
            scan
            for scan in get_operator_details(plan_of(name), "Scan")
            if "daily_weather" in scan
        ]
    pushdown_pattern = re.compile(
        r"PushedFilters: .*?(Not\()?EqualNullSafe\(station_id"
    )
    assert sorted(bool(pushdown_pattern.search(scan)[1]) for scan in scans) == [
        False,
        True,
    ]


@pytest.mark.parametrize("name", ["extract_to_raw_csv", "reload_refetched_stations"])
def test_response_bodies_are_not_shuffled_by_station(
    plan_of, explained_writes, without_broadcasts, name
):
    exchanges = get_operator_details(plan_of(name), "Exchange")
    station_exchanges = [
        node for node in exchanges if "hashpartitioning(station_id" in node
    ]
    assert station_exchanges and not [
        node for node in station_exchanges if re.search("body|rejected", node)
    ]


def test_check_report_scans_each_daily_model_twice(spark, capsys):
    staged_df = STAGING.apply(read_table(spark, sample_dir("sf0.001"), "daily_weather"))
    models = {"staging": staged_df, "intermediate": INTERMEDIATE.apply(staged_df)}
    build_check_report(spark, models).explain("formatted")
    assert len(get_operator_details(capsys.readouterr().out, "Scan")) == 2 * len(models)
