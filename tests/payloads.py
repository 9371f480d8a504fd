"""Builders for archive responses, CSV files and revisions. All content is synthetic test data."""

import json
from collections.abc import Sequence

from skyledger.schemas import ARCHIVE_VARIABLES, MEASURES
from tests.support import instant

HEADER = ",".join(("date", *MEASURES))


def daily_arrays(rows: Sequence[Sequence]) -> dict[str, list]:
    """Transpose rows of a date and six measures into the archive's seven parallel arrays."""
    arrays = {"time": [row[0] and str(row[0]) for row in rows]}
    return arrays | {
        name: [row[i] for row in rows] for i, name in enumerate(ARCHIVE_VARIABLES, 1)
    }


def document(rows: Sequence[Sequence], **array_overrides) -> str:
    """Build the JSON body of an archive response."""
    return json.dumps(
        {"timezone": "UTC", "daily": daily_arrays(rows) | array_overrides}
    )


def response(response_id, station_id, body, hour=0.0, status=200, elapsed=50) -> tuple:
    """Build a row for one recorded HTTP response."""
    return response_id, station_id, instant(hour), elapsed, status, body


def csv_text(
    rows: Sequence[Sequence], header: str = HEADER, line_end: str = "\n"
) -> str:
    """Build the contents of a CSV file."""
    lines = (
        ",".join("" if cell is None else str(cell) for cell in row) for row in rows
    )
    return line_end.join([header, *lines]) + line_end


def revision(
    revision_id,
    station_id,
    obs_date,
    issued,
    received=None,
    high=20.0,
    low=10.0,
    rain=0.0,
) -> tuple:
    """Build a revision row. `issued` and `received` are hour offsets passed to `instant`."""
    timestamps = instant(issued), instant(issued if received is None else received)
    return (
        revision_id,
        station_id,
        obs_date,
        high,
        low,
        15.0,
        rain,
        5.0,
        8.0,
        *timestamps,
    )
