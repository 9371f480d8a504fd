"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.tables import TABLE_SCHEMAS, table_path
from tests.payloads import HEADER, csv_text, document, response, revision
from tests.support import INF, NAN, day, instant, station_row, reading

_EDGE_CASE_VALUES = (
    None,
    None,
    NAN,
    INF,
    -INF,
    -999.0,
    999.9,
    -0.0,
    60.0,
    -90.0,
    30.0,
    1.0,
    12.625,
)


def _stations() -> list[tuple]:
    nearby_stations = [
        station_row(station_id, 40 + station_id / 100, -3.0, "North")
        for station_id in range(1, 6)
    ]
    return nearby_stations + [
        station_row(6, 40.01, -3.0, "all", "Etc/UTC", day(30)),
        station_row(7, -17.0, 179.999, "unknown", start=date(2030, 1, 1)),
        station_row(8, -17.0, -180.0, None, start=date(2026, 2, 14)),
        station_row(9, -17.2, 180.0, " North"),
        station_row(10, 90.0, 10.0),
        station_row(11, 89.99, -170.0),
        station_row(12, NAN, 0.0),
        station_row(13, None, 0.0),
        station_row(14, 12.0, 181.0),
        station_row(15, -0.001, 0.0),
    ]


def _weather(rng: random.Random, day_offset: int) -> list:
    mean = (
        15
        - 9 * math.cos(day_offset / 58)
        + 3 * math.sin(day_offset / 2)
        + rng.uniform(-1, 1)
    )
    rain = 0 if day_offset % 40 < 14 else rng.choice([0, 0.4, 3, 14, 45]) * rng.random()
    values = [mean + 6, mean - 6, mean, rain, rng.uniform(0, 40), rng.uniform(0, 12)]
    return [
        rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.03 else round(v, 1)
        for v in values
    ]


def _daily_weather(rng: random.Random) -> list[tuple]:
    days_per_station = {
        1: 120,
        2: 800,
        3: 420,
        4: 100,
        5: 100,
        7: 60,
        8: 60,
        9: 60,
        12: 9,
        99: 40,
    }
    rows = [
        (
            station_id,
            None if rng.random() < 0.01 else day(day_offset),
            *_weather(rng, day_offset),
        )
        for station_id, num_days in days_per_station.items()
        for day_offset in range(num_days)
        for _ in range(8 if station_id == 1 else 1)
        if rng.random() < 0.97 and not 70 <= day_offset < 75 + station_id
    ]
    rows += rng.sample(rows, 80)
    rows += [reading(6, day(n), 9.0, 9.5, 9.0, None, 4.0) for n in range(12) if n != 6]
    rows += [
        reading(6, day(3), high=9.1),
        reading(10, day(0)),
        reading(11, None, mean=1.0),
    ]
    rows += [
        reading(98, day(n), mean=mean, rain=0.005)
        for n, mean in enumerate((-12.5, -12.75))
    ]
    rows += [
        reading(97, reading_date, 5.0, 1.0, 3.0, 31.0)
        for reading_date in (date(1969, 12, 31), day(900))
    ]
    rng.shuffle(rows)
    return rows


def _daily_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(1000), 400):
        issued_hour = rng.choice(
            [0, 1, 1.25, 37.25, 73.2501, 200, 236, rng.uniform(0, 600)]
        )
        rows.append(
            revision(
                revision_id,
                rng.choice([1, 1, 1, 2, 3, 8, 50, 51]),
                rng.choice([None, day(0), day(1), day(31), day(400), day(1000)]),
                issued_hour,
                issued_hour + rng.choice([0, 0.1, 24, 24.001, 300]),
                high=rng.choice([20.0, 20.0, 20.0, 20.125, None, NAN]),
                rain=rng.choice([0.0, 0.0, 0.0, 29.9, 30.0, 55.0, None, INF]),
            )
        )
    return rows + rng.sample(rows, 60)


def _payload_days(rng: random.Random, num_days: int) -> list[tuple]:
    days = []
    for day_offset in range(0, num_days * 9, 9):
        readings = _weather(rng, day_offset)[:5]
        values = [v if v is not None and math.isfinite(v) else None for v in readings]
        days.append(
            (day(day_offset), *values, rng.choice([450, 1962, 2070.0, 30000.5, None]))
        )
    return days + days[:2] + [(None, *days[0][1:]), (days[1][0], *days[0][1:])]


def _archive_responses(rng: random.Random) -> list[tuple]:
    valid_payloads = [
        document(_payload_days(rng, num_days)) for num_days in (30, 31, 32, 12, 5)
    ]
    one_day = [(day(0), 1, 1, 1, 1, 1, 1)]
    return [
        response(1, 1, valid_payloads[0], hour=1),
        response(2, 1, valid_payloads[1], hour=30),
        response(3, 1, valid_payloads[2], hour=30),
        response(4, 1, valid_payloads[2][:-20], hour=47.9),
        response(5, 2, valid_payloads[3], hour=23.9),
        response(6, 2, None, hour=23.8, status=None, elapsed=30000),
        response(7, 2, valid_payloads[4], hour=24, status=503),
        response(8, 3, valid_payloads[4], hour=1),
        response(9, 3, document([]), hour=2),
        response(10, 4, None, status=None, elapsed=29999),
        response(11, 4, "<html>closed</html>"),
        response(12, 4, '{"daily": []}'),
        response(13, 5, document(one_day, time=None)),
        response(14, 5, document(one_day, precipitation_sum=[])),
        response(15, 5, document(one_day, time=["2023-02-29"])),
        response(16, 5, document(one_day, sunshine_duration=["1.5"])),
        response(17, 12, valid_payloads[4]),
        response(18, 99, valid_payloads[3]),
        response(19, 6, document([(day(0), *[None] * 6)])),
    ]


def _raw_csv_files(rng: random.Random) -> list[tuple]:
    days = _payload_days(rng, 40)
    sunshine_hours_rows = [
        (*row[:-1], row[-1] and round(row[-1] / 3600, 2)) for row in days
    ]
    contents = [
        csv_text(sunshine_hours_rows),
        "\ufeff"
        + csv_text(days, HEADER.replace("_hours", " Duration"), "\r\n")
        + "\r\n",
        csv_text(
            [('"a, ""b"""', *row) for row in sunshine_hours_rows], "Note," + HEADER
        ).rstrip(),
        csv_text([(day(0), "NaN", "", "1e999", ".5", "+2.", '"3"')]),
        csv_text([]),
        None,
        "\n\n",
        csv_text(days, HEADER.replace("date", " date")),
        csv_text(days + [(day(0), 1)]),
        csv_text([("2024-1-1", 1, 1, 1, 1, 1, 1)]),
        csv_text([(day(0), 1, 1, '"1,5"', 1, 1, 1)]),
    ]
    return [
        (station_id, instant(0), content)
        for station_id, content in enumerate(contents, 1)
    ]


def _check_rules() -> list[tuple]:
    rules = [
        ("daily_weather", "precipitation_sum", "not_null", None, None),
        ("daily_weather", "station_id", "not_null", True, None),
        ("daily_weather", "date", "unique", True, None),
        ("daily_weather", "date", "unique", None, None),
        ("daily_weather", "precipitation_sum", "unique", False, None),
        ("stations", "station_id", "unique", True, None),
        ("stations", "district", "accepted_values", False, ["North", None, "North"]),
        ("stations", "district", "accepted_values", True, None),
        ("archive_responses", "http_status", "accepted_values", False, []),
        ("archive_responses", "http_status", "accepted_values", False, ["200", "503"]),
        ("stations", "latitude", "accepted_values", False, ["40.01"]),
        ("stations", "District", "not_null", False, None),
        ("stations", "district", "positive", False, None),
        ("check_rules", "rule_id", "not_null", False, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def write_tables(output_dir: str, empty: bool = False) -> None:
    """Write all six input tables to `output_dir` as Parquet, with no rows if `empty` is set."""
    rng = random.Random(7)
    tables = {
        "stations": _stations(),
        "daily_weather": _daily_weather(rng),
        "daily_revisions": _daily_revisions(rng),
        "archive_responses": _archive_responses(rng),
        "raw_csv_files": _raw_csv_files(rng),
        "check_rules": _check_rules(),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(output_dir, name)
        )
