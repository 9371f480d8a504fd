"""Tests for archive request building and the HTTP client. No test opens a network connection."""

import io
import urllib.error
import urllib.request
import urllib.response
from datetime import date

import pytest

from skyledger.schemas import RESPONSES
from skyledger.sources.archive import HttpArchive, build_archive_requests, http_get
from tests.support import assert_rows, stations_table

RUN_DATE = date(2024, 3, 1)


def test_request_covers_history_through_day_before_run_date(spark):
    request = build_archive_requests(
        stations_table(spark, [(1, 40.0, -0.0005)]), RUN_DATE
    ).first()
    assert request.url == (
        "https://archive.example/v1/archive?latitude=40.0&longitude=-0.0005"
        "&start_date=2020-01-01&end_date=2024-02-29&daily=temperature_2m_max,temperature_2m_min,"
        "temperature_2m_mean,precipitation_sum,wind_speed_10m_max,sunshine_duration"
        "&timezone=Europe/Madrid"
    )


def test_failed_requests_are_retried_once_and_responses_are_not_recomputed(
    spark, tmp_path
):
    def fake_transport(url, timeout):
        """Succeed for station 1, succeed only on retry for station 2, and always fail for 3."""
        station_id = url.split("latitude=")[1][0]
        attempt = len(list(tmp_path.glob(f"{station_id}-*")))
        (tmp_path / f"{station_id}-{attempt}").touch()
        if station_id == "3":
            return None, None
        return (429, "slow down") if station_id == "2" and attempt == 0 else (200, "{}")

    stations = stations_table(
        spark, [(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 0.0), (4, None, 0.0)]
    )
    responses = HttpArchive(connections=2, transport=fake_transport).fetch(
        build_archive_requests(stations, RUN_DATE)
    )
    assert responses.schema == RESPONSES
    assert responses.select("response_id").distinct().count() == 5
    assert_rows(
        responses.select("station_id", "http_status", "body"),
        [
            (1, 200, "{}"),
            (2, 429, "slow down"),
            (2, 200, "{}"),
            (3, None, None),
            (3, None, None),
        ],
    )
    assert len(list(tmp_path.iterdir())) == 5


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (
            urllib.response.addinfourl(io.BytesIO("°C".encode()), {}, "", 200),
            (200, "°C"),
        ),
        (
            urllib.error.HTTPError("", 503, "Unavailable", {}, None),
            (503, "Unavailable"),
        ),
        (urllib.error.URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(
    monkeypatch, outcome, expected
):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://archive.example", 1) == expected
