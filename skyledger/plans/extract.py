"""The extract job: fetch daily data for a list of stations and write it as raw CSV."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from skyledger import storage
from skyledger.plans.workspace import Workspace
from skyledger.schemas import RAW_DAYS
from skyledger.sinks.files import write_csv, write_parquet
from skyledger.sources.answers import get_latest_responses, get_station_verdicts
from skyledger.sources.archive import ArchiveSource, build_archive_requests
from skyledger.sources.documents import unpack_days
from skyledger.sources.tables import read_csv

log = logging.getLogger(__name__)

RAW_CSV = "raw/daily_weather"
FAILED_STATIONS = "reports/failed_stations"


class ExtractError(Exception):
    """Raised instead of overwriting the raw files when too many stations lack a valid response."""


@dataclass(frozen=True)
class ExtractReport:
    """Output statistics of an extract, including the number of stations with no valid response."""

    row_count: int
    columns: list[str]
    failed_stations: int
    most_station_rows: int


@dataclass(frozen=True)
class Extraction:
    """An extract job, defined by the stations to fetch and their source.

    The job fails and leaves the existing raw files unchanged if more than `max_failed_stations`
    have no valid response. Regardless of that limit, it also fails if every station fails, as in a
    service outage, and existing raw data would be lost.
    """

    stations: DataFrame
    source: ArchiveSource
    max_failed_stations: int | None = None

    def run(self, workspace: Workspace, run_date: date) -> ExtractReport:
        """Overwrite the raw CSV with each station's latest valid response, and report failures."""
        requests_df = build_archive_requests(
            self.stations, run_date, self.source.base_url
        )
        responses_df = get_latest_responses(self.source.fetch(requests_df), requests_df)
        failed_count = write_parquet(
            _get_failed_stations(requests_df, responses_df),
            workspace.folder(FAILED_STATIONS),
        )
        if (
            self.max_failed_stations is not None
            and failed_count > self.max_failed_stations
        ):
            raise ExtractError(f"{failed_count} stations have no valid answer")
        if (
            failed_count
            and _has_raw_days(workspace)
            and failed_count == requests_df.count()
        ):
            raise ExtractError(
                f"none of the {failed_count} stations has a valid answer"
            )

        observation = Observation()
        max_station_rows = zeroifnull(F.max("position") + 1).alias("most_station_rows")
        days_df = (
            unpack_days(responses_df)
            .observe(observation, max_station_rows)
            .select(*RAW_DAYS.names)
        )
        row_count = write_csv(days_df, workspace.folder(RAW_CSV))
        report = ExtractReport(
            row_count, days_df.columns, failed_count, **observation.get
        )
        log.info("extract for %s: %s", run_date, report)
        return report


def _get_failed_stations(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return stations with no valid response, with their last error or why no request was sent."""
    reason = coalesce("verdict", "problem", lit("not_called")).alias("reason")
    outcomes_df = requests_df.join(
        get_station_verdicts(responses_df), "station_id", "left"
    )
    return outcomes_df.select("station_id", reason).filter(col("reason") != "ok")


def _has_raw_days(workspace: Workspace) -> bool:
    path_exists = storage.exists(workspace.spark, workspace.folder(RAW_CSV))
    return path_exists and not read_raw_csv(workspace).isEmpty()


def read_raw_csv(workspace: Workspace) -> DataFrame:
    """Read the raw daily rows written by the last extract."""
    return read_csv(workspace.spark, workspace.folder(RAW_CSV), RAW_DAYS)
