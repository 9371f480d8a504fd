"""Tests for incremental and streaming updates: out-of-order data, idempotency and failure recovery."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from skyledger.operators.revisions import split_by_arrival_time
from skyledger.plans.incremental import (
    IncrementalMart,
    RevisionMerger,
    StationHistoryTable,
)
from skyledger.queries import streams, updates
from skyledger.schemas import RESPONSES, REVISIONS, TEMP_MAX
from skyledger.session import override_conf
from skyledger.sources.tables import read_table
from skyledger.streaming import revisions
from skyledger.streaming.archive import ArchiveIngest
from skyledger.streaming.feed import read_parquet_stream
from skyledger.streaming.monitors import FeedOutageMonitor, FeedQualityMonitor
from tests.payloads import document, response, revision
from tests.support import (
    HOT_KEY_SETTINGS,
    assert_matches_sql,
    assert_rows,
    day,
    inject_task_failure,
    instant,
    raw_table,
    reading,
    stations_table,
    table,
)


def revisions_table(spark, *rows):
    return table(spark, REVISIONS, rows)


def test_split_by_arrival_time_returns_each_row_once_in_order(spark):
    revisions_df = revisions_table(
        spark, *(revision(n, 1, day(0), issued=0, received=n) for n in range(10))
    )
    batches = split_by_arrival_time(revisions_df, "received_at", 3)
    ids_by_batch = [
        sorted(row.revision_id for row in batch.collect()) for batch in batches
    ]
    assert ids_by_batch == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]


def test_merge_keeps_latest_revision_regardless_of_arrival_order(spark, tmp_path):
    merger = RevisionMerger(spark, str(tmp_path))
    dates = (day(0), day(0), day(1), None)
    merger.days.create(raw_table(spark, [reading(1, date, 1.0) for date in dates]))
    newer_df = revisions_table(
        spark,
        revision(1, 1, day(0), issued=9, high=9.0),
        revision(3, 1, None, issued=0),
    )
    older_df = revisions_table(spark, revision(2, 1, day(0), issued=5, high=5.0))

    def assert_current_state():
        current_df = merger.days.read().select("date", TEMP_MAX, "revision_id")
        assert_rows(
            current_df, [(day(0), 9.0, 1), (day(1), 1.0, None), (None, 1.0, None)]
        )

    for batch in (newer_df, older_df, newer_df):
        merger.apply(batch)
        assert_current_state()
        merger.days.compact()
        assert_current_state()
    with pytest.raises(PySparkException, match="on purpose"):
        merger.apply(
            inject_task_failure(
                revisions_table(spark, revision(4, 1, day(1), issued=20)), TEMP_MAX
            )
        )
    assert_current_state()
    assert_rows(merger.read_quarantine().select("revision_id"), [(3,)])


def test_mart_update_is_idempotent(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "daily_weather")
    mart = IncrementalMart(spark, str(tmp_path))
    mart.publish(raw_df)
    for _ in range(2):
        mart.update(raw_df, read_table(spark, awkward_dir, "daily_revisions"))
    assert_matches_sql(mart.read(), updates.INCREMENTAL_MONTHLY_MART_SQL, awkward_dir)


def test_station_reload_is_idempotent(spark, awkward_dir, tmp_path):
    responses_df = read_table(spark, awkward_dir, "archive_responses")
    history_table = StationHistoryTable(spark, str(tmp_path), buckets=3)
    history_table.create(read_table(spark, awkward_dir, "daily_weather"))
    for batch in (
        responses_df,
        responses_df,
        responses_df.filter("http_status <> 200"),
    ):
        history_table.reload(batch)
    assert_matches_sql(
        history_table.read(), updates.RELOAD_REFETCHED_STATIONS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (ArchiveIngest, streams.STREAM_ARCHIVE_INGEST_SQL),
        (revisions.EnrichedRevisions, streams.STREAM_ENRICH_REVISIONS_SQL),
        (revisions.LatestDays, streams.STREAM_LATEST_DAILY_SQL),
        (revisions.LiveMonthlyMart, streams.STREAM_MONTHLY_MART_SQL),
        (revisions.HeavyRainAlerts, streams.STREAM_HEAVY_RAIN_ALERTS_SQL),
        (FeedQualityMonitor, streams.STREAM_FEED_QUALITY_SQL),
        (FeedOutageMonitor, streams.STREAM_FEED_OUTAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_handles_out_of_order_batches_and_crash_after_write(
    spark, awkward_dir, tmp_path, job_class, statement
):
    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped on purpose")

    source_table = (
        "archive_responses" if job_class is ArchiveIngest else "daily_revisions"
    )
    needs_stations = job_class is revisions.HeavyRainAlerts
    static_inputs = (
        [read_table(spark, awkward_dir, "stations")] if needs_stations else []
    )
    job, crashing_job = (
        cls(spark, str(tmp_path / "job"), *static_inputs)
        for cls in (job_class, CrashingJob)
    )
    earlier_df, later_df = split_by_arrival_time(
        read_table(spark, awkward_dir, source_table), job.arrival_column, 2
    )
    input_dir = str(tmp_path / "inbox")

    later_df.write.parquet(input_dir)
    job.start(read_parquet_stream(spark, input_dir, job.schema)).awaitTermination()
    earlier_df.write.parquet(input_dir, mode="append")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        crashing_job.start(
            read_parquet_stream(spark, input_dir, job.schema)
        ).awaitTermination()
    job.start(read_parquet_stream(spark, input_dir, job.schema)).awaitTermination()
    assert_matches_sql(job.read(), statement, awkward_dir)


def count_rows_written(output_dir, action):
    existing_files = set(output_dir.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(output_dir.rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize("history", [10, 100])
@pytest.mark.parametrize(
    ("job_class", "tables"),
    [
        (revisions.LiveMonthlyMart, 2),
        (revisions.HeavyRainAlerts, 2),
        (FeedOutageMonitor, 1),
    ],
)
def test_rows_written_per_batch_do_not_grow_with_history(
    spark, tmp_path, job_class, tables, history
):
    def make_batch(revision_ids):
        rows = (
            revision(n, s, day(3 * n), 72 * n, rain=40.0)
            for n in revision_ids
            for s in range(20)
        )
        return revisions_table(spark, *rows)

    static_inputs = (
        [stations_table(spark, [])] if job_class is revisions.HeavyRainAlerts else []
    )
    job = job_class(spark, str(tmp_path), *static_inputs)
    job.apply(make_batch(range(history)), 0)
    assert (
        count_rows_written(tmp_path, lambda: job.apply(make_batch([history]), 1))
        == 20 * tables
    )


@pytest.mark.parametrize("history", [10, 100])
def test_station_reload_writes_only_new_rows(
    spark, tmp_path, history, without_broadcasts
):
    history_table = StationHistoryTable(spark, str(tmp_path))
    history_table.create(
        raw_table(spark, [reading(s, day(n)) for s in (1, 2) for n in range(history)])
    )
    with override_conf(spark, HOT_KEY_SETTINGS):
        for num_rows in (7, 5):
            body = document([(day(0), *[1] * 6)] * num_rows)
            responses_df = table(spark, RESPONSES, [response(1, 1, body)])
            assert (
                count_rows_written(
                    tmp_path, partial(history_table.reload, responses_df)
                )
                == num_rows
            )
        counts_df = history_table.read().groupBy("station_id", "reloaded").count()
        assert_rows(counts_df, [(1, True, 5), (2, False, history)])


def test_late_row_splits_shortens_or_removes_outage(spark, tmp_path):
    job = FeedOutageMonitor(spark, str(tmp_path))

    def apply_and_read(*events):
        job.apply(
            revisions_table(
                spark,
                *(revision(0, station_id, None, hour) for station_id, hour in events)
            ),
            0,
        )
        return job.read()

    def make_outage(station_id, start_hour, end_hour):
        return (
            station_id,
            instant(start_hour),
            instant(end_hour),
            (end_hour - start_hour) * 3600,
        )

    ongoing_outage = (2, instant(10), None, 90 * 3600)
    assert_rows(
        apply_and_read((1, 0), (1, 100), (2, 10)),
        [make_outage(1, 0, 100), ongoing_outage],
    )
    assert_rows(
        apply_and_read((1, 50), (2, 46), (2, 64)),
        [make_outage(1, 0, 50), make_outage(1, 50, 100)],
    )
    assert_rows(apply_and_read((1, 36), (1, 60)), [make_outage(1, 60, 100)])


def test_latest_days_compacts_at_configured_batch_interval(spark, tmp_path):
    job = revisions.LatestDays(spark, str(tmp_path), batches_per_compaction=2)
    for batch_id, (date, issued_hour) in enumerate(
        [(day(0), 5), (day(40), 5), (day(0), 4)]
    ):
        job.apply(
            revisions_table(spark, revision(batch_id, 1, date, issued_hour)), batch_id
        )
    assert_rows(job.days.read_compacted().select("revision_id"), [(0,), (1,)])
    assert_rows(job.read().select("revision_id"), [(0,), (1,)])
    assert_rows(job.days.read([202402]).select("revision_id"), [(1,)])


def test_monthly_extremes_exclude_superseded_values(spark, tmp_path):
    job = revisions.LiveMonthlyMart(spark, str(tmp_path))
    job.apply(
        revisions_table(
            spark, revision(1, 1, day(0), 0, high=99.0), revision(2, 1, day(1), 0)
        ),
        0,
    )
    job.apply(revisions_table(spark, revision(3, 1, day(0), 1, high=15.0)), 1)
    assert_rows(job.read().select("temp_max", "day_count"), [(20.0, 2)])


def test_invalid_responses_are_quarantined_with_body(spark, tmp_path):
    responses_df = table(
        spark, RESPONSES, [response(1, 1, document([])), response(2, 1, "{}", hour=1)]
    )
    job = ArchiveIngest(spark, str(tmp_path))
    assert job.replay(responses_df, deliveries=2).count() == 0
    quarantine_df = job.read_quarantine().select("response_id", "body", "reason")
    assert_rows(quarantine_df, [(2, "{}", "no_daily")])
