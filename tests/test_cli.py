"""End-to-end CLI tests covering arguments, output files and exit codes."""

import json
import shutil

from skyledger import cli, schemas
from skyledger.plans import transform
from skyledger.queries.jobs import EXTRACT_TRANSFORM_LOAD_RUN_SQL
from skyledger.sources.tables import table_path
from skyledger.storage import unique_name
from skyledger.streaming.monitors import FeedOutageMonitor
from tests.payloads import csv_text
from tests.support import assert_matches_sql, day, table


def run(command, root, *args):
    """Run a command with a unique database prefix to simulate a new application's empty catalog."""
    workspace_args = ("--root", root, "--database-prefix", unique_name("cli"))
    return cli.main([command, *map(str, workspace_args + args)])


def test_batch_commands_read_upstream_outputs(spark, awkward_dir, tmp_path, capsys):
    assert run("etl", tmp_path, "--data", awkward_dir, "--run-date", "2026-03-15") == 0
    assert run("transform", tmp_path) == run("report", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "charts" / "season_boxes")).count() > 0
    # One station reports only nulls, so it has no median to impute.
    assert run("models", tmp_path) == cli.CHECKS_FAILED
    assert run("superseded", tmp_path) == 0
    assert (
        f"file:{tmp_path}/warehouse/raw/daily_weather/000000"
        in capsys.readouterr().out.split()
    )


def test_etl_loads_external_target(spark, awkward_dir, tmp_path):
    # The Parquet connector stands in for a database here.
    prefix = f"{tmp_path}/database/"
    target = {
        "connector": "parquet",
        "options": {},
        "table_option": "path",
        "table_prefix": prefix,
    }
    (tmp_path / "target.json").write_text(json.dumps(target))
    for name, schema in (
        (transform.DAILY_TABLE, schemas.ENRICHED_DAYS),
        (transform.MONTHLY_TABLE, schemas.MONTHLY_SUMMARY),
        (transform.SEASONAL_TABLE, schemas.SEASONAL_SUMMARY),
    ):
        table(spark, schema, []).write.parquet(prefix + name)

    assert (
        run(
            "etl", tmp_path, "--data", awkward_dir, "--target", tmp_path / "target.json"
        )
        == 0
    )
    monthly_df = spark.read.parquet(prefix + transform.MONTHLY_TABLE)
    assert_matches_sql(monthly_df, EXTRACT_TRANSFORM_LOAD_RUN_SQL, awkward_dir)
    assert not (tmp_path / "warehouse").exists()


def test_failed_job_returns_job_failed_exit_code(spark, awkward_dir, tmp_path):
    strict_args = ("--data", awkward_dir, "--max-failed", 0)
    assert run("extract", tmp_path, *strict_args) == cli.JOB_FAILED
    assert run("refresh", tmp_path, *strict_args, "--retry-delay", 0) == cli.JOB_FAILED


def test_stream_and_ingest_read_files_from_inbox(spark, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(table_path(awkward_dir, "daily_revisions"), inbox)
    assert (
        run("stream", tmp_path, "outages", "--inbox", inbox, "--files-per-batch", 1)
        == 0
    )
    assert (
        FeedOutageMonitor(spark, str(tmp_path / "streams" / "outages")).read().count()
        > 0
    )

    (inbox / "5.csv").write_text(csv_text([(day(0), 1, 1, 1, 1, 1, 1)]))
    assert run("ingest", tmp_path, "--inbox", inbox) == 0
    assert (
        spark.read.parquet(str(tmp_path / "warehouse/raw/ingested_days/000001")).count()
        == 1
    )


def test_query_writes_results_to_parquet(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "urls")
    args = [
        "query",
        "archive_request_urls",
        "--data",
        awkward_dir,
        "--output",
        output_path,
    ]
    assert cli.main(args) == 0
    assert spark.read.parquet(output_path).count() == 15
