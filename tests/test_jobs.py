"""Test batch job reports and outputs on success, failure and restart."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.operators.skew import HOT_KEY_ROWS_SETTING
from skyledger.plans import extract, ingest, models, report, transform
from skyledger.plans import refresh as daily
from skyledger.plans.drill import run_restart_drill
from skyledger.plans.etl import PhaseFailed, run_etl
from skyledger.plans.extract import (
    ExtractError,
    Extraction,
    ExtractReport,
    read_raw_csv,
)
from skyledger.plans.workspace import Workspace
from skyledger.schemas import CSV_FILES, RAW_DAYS, RESPONSES
from skyledger.session import override_conf
from skyledger.sources.archive import RecordedArchive
from tests.payloads import csv_text, document, response
from tests.support import (
    HOT_KEY_SETTINGS,
    assert_rows,
    day,
    instant,
    raw_table,
    reading,
    collect_rows,
    stations_table,
    table,
)

RUN_DATE = date(2026, 1, 2)
DAYS = [
    (day(0), 15, 5, 10.0, 1.0, 9, 3600),
    (day(0), 15, 5, 10.0, 1.0, 9, 3600),
    (day(1), 16, 6, None, 0.0, 9, 7200),
    (day(200), 30, 20, 25.0, 0.0, 9, 36000),
]
ROWS_LOADED = {
    transform.DAILY_TABLE: 3,
    transform.MONTHLY_TABLE: 2,
    transform.SEASONAL_TABLE: 2,
}
MONTHLY_MART = [
    (1, 2024, 1, "Jan", 13.75, 16.0, 5.0, 1.0, 1, 1.5),
    (1, 2024, 7, "Jul", 25.0, 30.0, 20.0, 0.0, 0, 10.0),
]


@pytest.fixture
def extraction(spark):
    stations_df = stations_table(
        spark, [(1, 1.0, 1.0), (2, 2.0, 2.0), (3, None, 3.0), (4, 4.0, 4.0)]
    )
    responses = [
        response(1, 1, document(DAYS[:1]), hour=1),
        response(2, 1, document(DAYS), hour=2),
        response(3, 1, "", hour=3),
        response(4, 2, "{}", hour=1),
        response(5, 2, None, hour=2, status=500),
        response(6, 9, document(DAYS)),
    ]
    return Extraction(stations_df, RecordedArchive(table(spark, RESPONSES, responses)))


def list_journal_entries(workspace, run=1):
    journal_dir = workspace.folder(f"{daily.JOURNAL}/{RUN_DATE}/{run}")
    return set(storage.list_names(workspace.spark, journal_dir))


def test_extract_reports_rows_and_failed_stations(spark, extraction, workspace):
    assert extraction.run(workspace, RUN_DATE) == ExtractReport(4, RAW_DAYS.names, 3, 4)
    failed_df = spark.read.parquet(workspace.folder(extract.FAILED_STATIONS))
    assert_rows(failed_df, [(2, "http_error"), (3, "bad_position"), (4, "not_called")])

    failing_extraction = Extraction(
        extraction.stations, RecordedArchive(table(spark, RESPONSES, [])), 3
    )
    with pytest.raises(ExtractError, match="4 stations"):
        failing_extraction.run(workspace, RUN_DATE)
    assert read_raw_csv(workspace).count() == 4


def test_extract_falls_back_to_latest_valid_response(
    spark, workspace, either_plan, without_broadcasts
):
    failure_counts = {1: 0, 2: 1, 3: 15, 4: 16, 5: 1200}
    valid_bodies = {0: document(DAYS[:1]), 1: document(DAYS[:2])}
    responses = [
        response(
            10_000 * station_id + hour, station_id, valid_bodies.get(hour, "{}"), hour
        )
        for station_id, count in failure_counts.items()
        for hour in range(station_id % 2, count + 2)
    ]
    stations_df = stations_table(
        spark, [(station_id, 1.0, 1.0) for station_id in failure_counts]
    )
    Extraction(stations_df, RecordedArchive(table(spark, RESPONSES, responses))).run(
        workspace, RUN_DATE
    )
    assert_rows(
        read_raw_csv(workspace).groupBy("station_id").count(),
        [(n, 2) for n in failure_counts],
    )


def test_source_outage_preserves_raw_files_and_tables(spark, extraction, workspace):
    def snapshot_outputs():
        tables = map(workspace.warehouse.read, [*ROWS_LOADED, *models.MODELS.values()])
        return [Counter(df.collect()) for df in (read_raw_csv(workspace), *tables)]

    assert daily.refresh(extraction, workspace, RUN_DATE)
    before_outage = snapshot_outputs()
    unavailable_source = RecordedArchive(
        table(spark, RESPONSES, [response(1, 1, None, status=503)])
    )
    with pytest.raises(PhaseFailed, match="extract"):
        daily.refresh(
            replace(extraction, source=unavailable_source), workspace, RUN_DATE
        )
    assert all(before_outage) and snapshot_outputs() == before_outage


def test_etl_reports_run_metrics(extraction, workspace):
    etl_report = run_etl(extraction, workspace, RUN_DATE)
    assert etl_report.cleaning == transform.CleaningReport(
        rows_kept=3, rows_removed=1, nulls_filled=1
    )
    assert list(etl_report.rows_loaded.items()) == list(ROWS_LOADED.items())
    assert etl_report.elapsed_seconds > 0
    loaded_df = workspace.spark.table(
        workspace.warehouse.full_name(transform.DAILY_TABLE)
    )
    assert ("DATE", "string") in loaded_df.dtypes


def test_etl_stops_on_extract_failure(extraction, workspace):
    with pytest.raises(PhaseFailed, match="extract"):
        run_etl(replace(extraction, max_failed_stations=0), workspace, RUN_DATE)
    assert not workspace.warehouse.has(transform.DAILY_TABLE)


def test_etl_stops_on_load_failure(extraction, workspace):
    warehouse = workspace.warehouse
    warehouse.create_table(transform.MONTHLY_TABLE, StructType.fromDDL("other int"))
    with pytest.raises(PhaseFailed, match="load"):
        run_etl(extraction, workspace, RUN_DATE)
    assert [warehouse.read(name).count() for name in ROWS_LOADED] == [3, 0, 0]


def test_restarted_refresh_matches_uninterrupted_run(extraction, workspace):
    def snapshot_tables():
        names = [
            *ROWS_LOADED,
            *models.MODELS.values(),
            models.CHECK_RESULTS,
            models.CHECK_VERDICT,
        ]
        return {
            name: Counter(workspace.warehouse.read(name).collect()) for name in names
        }

    assert run_restart_drill(extraction, workspace, RUN_DATE)
    assert {
        name
        for name in list_journal_entries(workspace)
        if name.startswith(("extract", "transform"))
    } == {
        "extract.1.started",
        "extract.1.succeeded",
        "transform_and_load.1.started",
        "transform_and_load.2.started",
        "transform_and_load.2.succeeded",
    }
    after_restart = snapshot_tables()
    assert after_restart[models.MONTHLY_MART] == Counter(MONTHLY_MART)

    assert daily.refresh(extraction, workspace, RUN_DATE)
    assert "extract.1.succeeded" in list_journal_entries(workspace, run=2)
    assert snapshot_tables() == after_restart


def test_refresh_resumes_after_catalog_loss(spark, extraction, workspace, monkeypatch):
    def simulate_crash(warehouse):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(daily, "check_models", simulate_crash)
        daily.refresh(extraction, workspace, RUN_DATE)
    new_workspace = Workspace.at(spark, workspace.root, storage.unique_name("reopened"))
    assert daily.refresh(replace(extraction, source=None), new_workspace, RUN_DATE)
    assert_rows(new_workspace.warehouse.read(models.MONTHLY_MART), MONTHLY_MART)


def test_refresh_aborts_after_second_failed_attempt(extraction, workspace):
    with pytest.raises(PhaseFailed, match="extract") as exc_info:
        daily.refresh(replace(extraction, max_failed_stations=0), workspace, RUN_DATE)
    assert isinstance(exc_info.value.__cause__, ExtractError)
    attempt_entries = {
        f"extract.{n}.{status}" for n in (1, 2) for status in ("started", "failed")
    }
    assert list_journal_entries(workspace) == attempt_entries | {"ended"}


def test_models_stay_published_when_checks_fail(spark, workspace):
    warehouse = workspace.warehouse
    warehouse.publish_table(
        transform.DAILY_TABLE, raw_table(spark, [reading(1, day(0))] * 2)
    )
    assert models.build_models(warehouse) == {
        models.MONTHLY_MART: 1,
        models.SEASONAL_MART: 1,
    }
    assert not models.check_models(warehouse)
    assert_rows(warehouse.read(models.CHECK_VERDICT), [(19, 7, False)])
    catalog_entries = [
        spark.catalog.getTable(warehouse.full_name(m)) for m in models.MODELS.values()
    ]
    assert [entry.tableType for entry in catalog_entries] == [
        "VIEW",
        "VIEW",
        "EXTERNAL",
        "EXTERNAL",
    ]


def test_build_models_raises_on_missing_source_column(spark, workspace):
    workspace.warehouse.publish_table(
        transform.DAILY_TABLE, raw_table(spark, []).drop("date")
    )
    with pytest.raises(models.SourceSchemaError, match="date"):
        models.build_models(workspace.warehouse)


def test_ingest_quarantines_entire_rejected_file(spark, workspace):
    # The last line of the second file is deliberately truncated.
    contents = [csv_text(DAYS), csv_text(DAYS) + "2024-01-09,1"]
    files_df = table(
        spark, CSV_FILES, [(n, instant(0), text) for n, text in enumerate(contents)]
    )
    assert ingest.ingest_files(files_df, workspace.warehouse) == len(DAYS)
    quarantined_df = workspace.warehouse.read(ingest.QUARANTINED_FILES)
    assert_rows(quarantined_df, [(1, "ragged_line", contents[1])])


def test_every_row_is_either_accepted_or_quarantined(spark, workspace):
    valid_rows = [reading(1, day(0), 60.0, -90.0, rain=2000.0), reading(1, day(1))]
    raw_df = raw_table(spark, [*valid_rows, reading(1, None, 1.0, 2.0, sun=25.0)])
    row_counts = ingest.quarantine_implausible_days(raw_df, workspace.warehouse)
    assert row_counts == {ingest.ACCEPTED_DAYS: 2, ingest.QUARANTINED_DAYS: 1}
    assert_rows(workspace.warehouse.read(ingest.ACCEPTED_DAYS), valid_rows)
    reasons = workspace.warehouse.read(ingest.QUARANTINED_DAYS).first().reasons
    assert reasons == "no_date,min_above_max,sunshine"


def test_chart_tables_are_written_in_plot_order(spark, workspace):
    raw_df = raw_table(
        spark, [reading(1, day(n), mean=n / 10, rain=1.0) for n in range(360, 0, -20)]
    )
    transform.transform_to_files(raw_df, workspace)
    assert [df.count() for df in transform.read_processed(workspace)] == [18, 12, 4]
    tables = report.write_chart_tables(workspace)
    assert [row.date for row in tables["daily_series"].collect()] == [
        *map(day, range(20, 361, 20))
    ]
    assert [row.season_order for row in tables["season_boxes"].collect()] == [
        1,
        2,
        3,
        4,
    ]
    assert [row.month for row in tables["latest_months"].collect()] == [
        7,
        8,
        9,
        10,
        11,
        12,
    ]


@pytest.mark.parametrize("hot_key_rows", ["100", "1000"])
def test_chart_tables_are_globally_sorted_with_and_without_hot_keys(
    spark, tmp_path, hot_key_rows
):
    day_offsets = {
        station_id: range(0, 360, 30 if station_id else 1) for station_id in range(40)
    }
    raw_df = raw_table(
        spark,
        [
            reading(s, day(n), mean=float(n))
            for s in day_offsets
            for n in day_offsets[s]
        ],
    )
    workspace = Workspace.at(spark, str(tmp_path))
    with override_conf(spark, HOT_KEY_SETTINGS | {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        transform.transform_to_files(raw_df, workspace)
        report.write_chart_tables(workspace)

    def read_chart_rows(name, column):
        files = sorted(tmp_path.glob(f"{report.CHARTS}/{name}/*.parquet"))
        assert len(files) > 1
        parts = (pq.read_table(file).select(["station_id", column]) for file in files)
        return [row for part in parts for row in collect_rows(part)]

    assert read_chart_rows("season_boxes", "season_order") == [
        (s, n) for s in day_offsets for n in (1, 2, 3, 4)
    ]
    assert read_chart_rows("daily_series", "date") == [
        (s, day(n)) for s in day_offsets for n in day_offsets[s]
    ]
