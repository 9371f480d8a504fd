"""Run Skyledger's batch jobs, streaming jobs and queries from the command line.

The exit status is 0 on success, 1 if a job failed, and 3 if it ran but a data check failed.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.plans import models, report, transform
from skyledger.plans.etl import PhaseFailed, run_etl
from skyledger.plans.extract import ExtractError, Extraction, read_raw_csv
from skyledger.plans.ingest import ingest_files
from skyledger.plans.refresh import refresh
from skyledger.plans.workspace import Workspace
from skyledger.queries.catalogue import QUERIES
from skyledger.session import build_session
from skyledger.sinks.external import ExternalWarehouse
from skyledger.sources.archive import HttpArchive, RecordedArchive
from skyledger.sources.csv_files import read_landed_files
from skyledger.sources.tables import read_table
from skyledger.streaming import archive, monitors, revisions
from skyledger.streaming.feed import read_parquet_stream

log = logging.getLogger(__name__)

JOB_FAILED = 1
CHECKS_FAILED = 3

Options = argparse.Namespace

_STREAMS = {
    "archive": archive.ArchiveIngest,
    "enriched": revisions.EnrichedRevisions,
    "latest": revisions.LatestDays,
    "mart": revisions.LiveMonthlyMart,
    "alerts": revisions.HeavyRainAlerts,
    "quality": monitors.FeedQualityMonitor,
    "outages": monitors.FeedOutageMonitor,
}


def _build_workspace(spark: SparkSession, options: Options) -> Workspace:
    return Workspace.at(spark, options.root, options.database_prefix)


def _build_extraction(spark: SparkSession, options: Options) -> Extraction:
    if options.archive_url:
        source = HttpArchive(options.archive_url, options.connections)
    else:
        source = RecordedArchive(read_table(spark, options.data, "archive_responses"))
    return Extraction(
        read_table(spark, options.data, "stations"), source, options.max_failed
    )


def _build_target_warehouse(
    spark: SparkSession, options: Options
) -> ExternalWarehouse | None:
    return options.target and ExternalWarehouse(
        spark, **json.loads(options.target.read_text())
    )


def _refresh(spark: SparkSession, options: Options) -> int:
    """Run or resume the daily job: extract, transform and load, build the models, check them."""
    extraction = _build_extraction(spark, options)
    workspace = _build_workspace(spark, options)
    target = _build_target_warehouse(spark, options)
    checks_passed = refresh(
        extraction, workspace, options.run_date, options.retry_delay, target
    )
    return 0 if checks_passed else CHECKS_FAILED


def _etl(spark: SparkSession, options: Options) -> None:
    """Extract, transform and load, stopping at the first phase that fails."""
    extraction = _build_extraction(spark, options)
    workspace = _build_workspace(spark, options)
    run_etl(
        extraction, workspace, options.run_date, _build_target_warehouse(spark, options)
    )


def _extract(spark: SparkSession, options: Options) -> None:
    """Fetch every station's history and land it as raw CSV."""
    _build_extraction(spark, options).run(
        _build_workspace(spark, options), options.run_date
    )


def _transform(spark: SparkSession, options: Options) -> None:
    """Transform the raw CSV into daily, monthly and seasonal processed CSV."""
    workspace = _build_workspace(spark, options)
    transform.transform_to_files(read_raw_csv(workspace), workspace)


def _report(spark: SparkSession, options: Options) -> None:
    """Write the chart tables from the processed CSV."""
    report.write_chart_tables(_build_workspace(spark, options))


def _models(spark: SparkSession, options: Options) -> int:
    """Build the views and marts over the loaded daily table, and check them."""
    warehouse = _build_workspace(spark, options).warehouse
    transform.create_tables(warehouse)
    models.build_models(warehouse)
    return 0 if models.check_models(warehouse) else CHECKS_FAILED


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load the CSV files in an inbox, each named after its station, into one typed raw table."""
    ingest_files(
        read_landed_files(spark, options.inbox),
        _build_workspace(spark, options).warehouse,
    )


def _superseded(spark: SparkSession, options: Options) -> None:
    """Print the folders of the warehouse's earlier and failed loads, which may be deleted."""
    for folder in _build_workspace(spark, options).warehouse.superseded_loads():
        print(folder)


def _stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job on the Parquet files that land in an inbox."""
    static_dfs = (
        [read_table(spark, options.data, "stations")] if options.job == "alerts" else []
    )
    job_dir = _build_workspace(spark, options).folder(f"streams/{options.job}")
    job = _STREAMS[options.job](spark, job_dir, *static_dfs)
    stream_df = read_parquet_stream(
        spark, options.inbox, job.schema, options.files_per_batch
    )
    job.start(stream_df, options.interval).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query, and show its first rows or write the full result."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    data, root, inbox, fetch, load = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    root.add_argument("--root", required=True, help="folder for all files and tables")
    root.add_argument(
        "--database-prefix", default="", help="put before every database's name"
    )
    inbox.add_argument("--inbox", required=True, help="folder in which files land")
    fetch.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="history is fetched up to the day before (default: today in UTC)",
    )
    fetch.add_argument(
        "--archive-url", help="the service to call (default: use recorded answers)"
    )
    fetch.add_argument(
        "--connections", type=int, default=8, help="calls to make at a time"
    )
    fetch.add_argument(
        "--max-failed", type=int, help="fail if more stations have no valid answer"
    )
    load.add_argument(
        "--target", type=Path, help="JSON file that describes a database to load"
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, data, root, fetch, load).add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed task is retried",
    )
    add_command("etl", _etl, data, root, fetch, load)
    add_command("extract", _extract, data, root, fetch)
    add_command("transform", _transform, root)
    add_command("report", _report, root)
    add_command("models", _models, root)
    add_command("ingest", _ingest, inbox, root)
    add_command("superseded", _superseded, root)

    stream = add_command("stream", _stream, inbox, root)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--data", help="folder of the input tables; 'alerts' needs the stations"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes' (default: end when caught up)"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="limit on the files of one batch"
    )

    query = add_command("query", _query, data)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new folder to write the result to, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _stream and options.job == "alerts" and not options.data:
        parser.error("the alerts job needs --data")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.cores), options) or 0
    except (PhaseFailed, ExtractError):
        log.exception("the job failed")
        return JOB_FAILED
