"""Test JSON response validation. All response bodies, including malformed ones, are synthetic."""

import json
import random
import re
from datetime import date

from skyledger.schemas import ARCHIVE_VARIABLES, RESPONSES
from skyledger.sources.documents import validate_responses
from tests.payloads import document, response
from tests.support import day, table

DAYS = [
    (day(0), 15.5, 5, None, 0, 1e1, 450),
    (None, -0.25, 1e-3, 2, 3, 4, 12345678901234567890),
]
VALID_BODY = document(DAYS)
DAILY = json.dumps(json.loads(VALID_BODY)["daily"])

EXPECTED_STATUSES = {
    VALID_BODY: "ok",
    f" \n{VALID_BODY}\t": "ok",
    document([]): "ok",
    document(DAYS, sky=["clear"], misfit=[{"a": 1}]): "ok",
    f'{{"daily": 1, "daily": {DAILY}}}': "ok",
    VALID_BODY.replace('"time"', '"precipitation_sum": ["trace"], "time"'): "ok",
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    f"[{VALID_BODY}]": "bad_json",
    VALID_BODY[:-1]: "bad_json",
    VALID_BODY + "]}": "bad_json",
    VALID_BODY + " trailing": "bad_json",
    VALID_BODY + ",{}]}": "bad_json",
    VALID_BODY + ",{}]} <html>junk": "bad_json",
    '{}],"items":[' + VALID_BODY: "bad_json",
    f"{VALID_BODY},{VALID_BODY}": "bad_json",
    VALID_BODY.replace('"', "'"): "bad_json",
    VALID_BODY.replace("15.5", "NaN"): "bad_json",
    VALID_BODY.replace("15.5", "015.5"): "bad_json",
    "{}": "no_daily",
    VALID_BODY.replace("daily", "Daily"): "no_daily",
    json.dumps({"daily": DAILY}): "no_daily",
    f'{{"daily": {DAILY}, "daily": 1}}': "no_daily",
    f'{{"daily": {DAILY}, "daily": null}}': "no_daily",
    '{"daily": {}}': "missing_array",
    document(DAYS, time="[]"): "missing_array",
    document(DAYS, time=None, precipitation_sum=["x"]): "missing_array",
    document(DAYS, precipitation_sum={"a": 1}): "missing_array",
    document(DAYS, precipitation_sum=["x"]): "unequal_arrays",
    document(DAYS, time=[20240101, None], precipitation_sum=["x", 1]): "bad_date",
    document(DAYS, time=[["2024-01-01"], None]): "bad_date",
    document(DAYS, time=["2024-01-01T00:00", None]): "bad_date",
    VALID_BODY.replace("15.5", '{"a":1,"a":2}'): "bad_value",
    VALID_BODY.replace('"2024-01-01"', '{"a":1,"a":2}'): "bad_date",
    document(DAYS, precipitation_sum="<1,2]").replace("<", "\\u005B"): "missing_array",
    f'{{"daily": {DAILY}, "daily": "{{}}"}}': "no_daily",
    **{
        document(DAYS, sunshine_duration=[1, invalid_value]): "bad_value"
        for invalid_value in ("1.5", "NaN", "", True, [], [1], {})
    },
}


def judge(spark, bodies):
    """Map each response body to its validation status and parsed daily records."""
    responses_df = table(
        spark, RESPONSES, [response(n, 1, body) for n, body in enumerate(bodies)]
    )
    return {
        bodies[row.response_id]: (
            row.verdict,
            row.days and [tuple(record) for record in row.days],
        )
        for row in validate_responses(responses_df).collect()
    }


def validate_in_python(body):
    try:
        parsed = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json", None
    if not isinstance(parsed, dict):
        return "bad_json", None
    if not isinstance(parsed.get("daily"), dict):
        return "no_daily", None
    times, *series = arrays = [
        parsed["daily"].get(name) for name in ("time", *ARCHIVE_VARIABLES)
    ]
    if not all(isinstance(array, list) for array in arrays):
        return "missing_array", None
    if len(set(map(len, arrays))) > 1:
        return "unequal_arrays", None
    try:
        iso_dates = [
            None if t is None else re.fullmatch(r"\d{4}-\d\d-\d\d", t)[0] for t in times
        ]
        dates = [text and date.fromisoformat(text) for text in iso_dates]
    except (TypeError, ValueError):
        return "bad_date", None
    if any(
        type(value) not in (int, float, type(None))
        for array in series
        for value in array
    ):
        return "bad_value", None
    return "ok", list(
        zip(dates, *([v and float(v) for v in array] for array in series))
    )


def test_validate_responses_reports_expected_status(spark):
    results = judge(spark, list(EXPECTED_STATUSES))
    assert {body: status for body, (status, _) in results.items()} == EXPECTED_STATUSES
    assert results == {body: validate_in_python(body) for body in EXPECTED_STATUSES}


def test_validation_matches_python_reference_on_fuzzed_bodies(spark):
    rng = random.Random(4)
    fragments = [*'{}[]",:.-e0 \n\\', "", "null", "true", '"x"', "1,", "[1]", "{}"]
    bodies = set()
    for _ in range(3000):
        body = VALID_BODY
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randrange(3) :]
            )
        bodies.add(body)
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        "{}",
        "]}",
        ",{}",
        '"items":',
        '"daily":',
        VALID_BODY,
    ]
    for _ in range(3000):
        prefix, suffix = (
            "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2)
        )
        bodies |= {
            prefix + VALID_BODY,
            VALID_BODY + suffix,
            prefix + VALID_BODY + suffix,
        }
    results = judge(spark, sorted(bodies))
    assert [
        body for body, result in results.items() if result != validate_in_python(body)
    ] == []


def test_http_status_is_validated_before_body(spark):
    responses_df = table(
        spark,
        RESPONSES,
        [response(1, 1, VALID_BODY, status=s) for s in (None, 204, 500)],
    )
    results = (
        validate_responses(responses_df).select("verdict", "days", "rejected").collect()
    )
    assert (
        results
        == [("no_answer", None, VALID_BODY)] + [("http_error", None, VALID_BODY)] * 2
    )
