"""Build archive API requests, fetch the responses and summarise call outcomes."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    timestamp_seconds,
    when,
)

from skyledger.functions.calendar import utc_date
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.text import format_degrees
from skyledger.schemas import ARCHIVE_VARIABLES, RESPONSES
from skyledger.storage import materialize

ARCHIVE_URL = "https://archive.example/v1/archive"
DEFAULT_START = date(2020, 1, 1)
DEFAULT_TIMEZONE = "Europe/Madrid"
TIMEOUT_SECONDS = 30
HTTP_OK = 200

# Sort key that orders a station's calls chronologically.
CALL_ORDER = ("fetched_at", "response_id")


def build_archive_requests(
    stations: DataFrame, run_date: date, base_url: str = ARCHIVE_URL
) -> DataFrame:
    """Build one request per station for its full history up to the day before `run_date`.

    Invalid requests have a null `url` and the reason in `problem`.
    """
    date_range = {
        "start_date": coalesce("start_date", lit(DEFAULT_START)),
        "end_date": lit(run_date - timedelta(days=1)),
    }
    requests = with_request_url(stations.withColumns(date_range), base_url)
    return requests.select("station_id", *date_range, "url", "problem")


def with_request_url(ranges: DataFrame, base_url: str = ARCHIVE_URL) -> DataFrame:
    """Add `url` and `problem` columns to station rows that have `start_date` and `end_date`."""
    start = col("start_date")
    end = col("end_date")
    error = when(~has_valid_coordinates(), "bad_position").when(
        start > end, "empty_range"
    )
    query_params = {
        "latitude": format_degrees(col("latitude")),
        "longitude": format_degrees(col("longitude")),
        "start_date": start.cast("string"),
        "end_date": end.cast("string"),
        # The API expects a single parameter with literal commas, so nothing is percent-encoded.
        "daily": lit(",".join(ARCHIVE_VARIABLES)),
        "timezone": coalesce("timezone", lit(DEFAULT_TIMEZONE)),
    }
    pairs = (concat(lit(f"{name}="), value) for name, value in query_params.items())
    url = concat(lit(f"{base_url}?"), concat_ws("&", *pairs))
    return ranges.withColumns({"url": when(error.isNull(), url), "problem": error})


class ArchiveSource(Protocol):
    """A source that returns `schemas.RESPONSES` rows for the output of `build_archive_requests`."""

    base_url: str

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return the responses to `requests`, including failures. May include other responses."""


@dataclass(frozen=True)
class RecordedArchive:
    """Replays recorded responses for offline reprocessing."""

    responses: DataFrame
    base_url: str = ARCHIVE_URL

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return all recorded responses. Filtering by station would needlessly shuffle the bodies."""
        return self.responses


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, or (None, None) on a timeout or network error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.reason
    except (OSError, UnicodeError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpArchive:
    """Calls the archive API from the executors, with at most `connections` concurrent requests.

    Failed calls are retried, up to `attempts` attempts in total. Failures are returned as rows
    rather than raised, so that one station cannot fail the whole job.
    """

    base_url: str = ARCHIVE_URL
    connections: int = 8
    attempts: int = 2
    transport: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch eagerly and materialize the responses, so downstream actions never repeat a call."""
        responses = (
            requests.where(col("url").isNotNull())
            .select("station_id", "url")
            .repartition(self.connections, "station_id")
            .mapInPandas(self._call_each, _CALL_SCHEMA)
            .withColumn("response_id", monotonically_increasing_id())
            .withColumn("fetched_at", timestamp_seconds("started"))
        )
        return materialize(responses.select(*RESPONSES.names))

    def _call_each(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for station_id, url in batch.itertuples(index=False):
                yield pd.DataFrame(
                    (station_id, *attempt) for attempt in self._call_until_ok(url)
                )

    def _call_until_ok(self, url: str) -> Iterator[tuple]:
        for _ in range(self.attempts):
            start_time = time.time()
            status, body = self.transport(url, TIMEOUT_SECONDS)
            yield start_time, round((time.time() - start_time) * 1000), status, body
            if status == HTTP_OK:
                return


_CALL_SCHEMA = (
    "station_id long, started double, elapsed_ms int, http_status int, body string"
)


def summarise_call_outcomes(responses: DataFrame) -> DataFrame:
    """Count calls by outcome per station and UTC day, and flag recovery after an initial failure."""
    status = col("http_status")
    outcome = (
        when(status == HTTP_OK, "ok")
        .when(status.isNotNull(), "http_error")
        .when(col("elapsed_ms") >= TIMEOUT_SECONDS * 1000, "timeout")
        .otherwise("network_error")
    )
    recovered = (col("first_outcome") != "ok") & (col("last_outcome") == "ok")
    return (
        responses.groupBy("station_id", utc_date("fetched_at").alias("run_date"))
        .agg(
            count("*").alias("calls"),
            count_if(outcome == "timeout").alias("timeouts"),
            count_if(outcome == "network_error").alias("network_errors"),
            count_if(outcome == "http_error").alias("http_errors"),
            min_by(outcome, struct(*CALL_ORDER)).alias("first_outcome"),
            max_by(outcome, struct(*CALL_ORDER)).alias("last_outcome"),
        )
        .withColumn("recovered", recovered)
    )
