"""Test CSV reading and writing. All test data, including malformed input, is synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger.operators.enrichment import convert_sunshine, enrich
from skyledger.schemas import CSV_FILES, ENRICHED_DAYS, MEASURES, RAW_DAYS
from skyledger.sinks.files import write_csv
from skyledger.sources.csv_files import (
    extract_valid_days,
    validate_files,
    parse_lines,
    read_landed_files,
)
from skyledger.sources.tables import read_csv
from tests.payloads import HEADER, csv_text
from tests.support import assert_rows, day, instant, raw_table, reading, table

ROW = (day(0), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)

EXPECTED_RESULTS = {
    csv_text([ROW, ROW]): ("ok", 2),
    HEADER: ("ok", 0),
    "\ufeff\n\r\n" + csv_text([ROW], line_end="\r\n\r\n"): ("ok", 1),
    csv_text([("NaN", *[None] * 6)]): ("ok", 1),
    csv_text([(*ROW, "not a date")], HEADER + ",DATE"): ("ok", 1),
    csv_text([(*ROW[:6], "n/a", 60)], HEADER + ",sunshine_duration"): ("ok", 1),
    csv_text([(*ROW, 'a 5" gauge')] * 2, HEADER + ",note"): ("ok", 2),
    None: ("empty", None),
    "\ufeff": ("empty", None),
    " ": ("missing_column", None),
    csv_text([ROW[:2]], HEADER.replace(",", ", ")): ("missing_column", None),
    csv_text([ROW, ("x", 1)]): ("ragged_line", None),
    csv_text([(*ROW, None)]): ("ragged_line", None),
    csv_text([ROW, (" ",)]): ("ragged_line", None),
    csv_text([(*ROW[:6], "x"), ("2024-02-30", *ROW[1:])]): ("bad_date", None),
    csv_text([(*ROW[:6], '"1,5"')]): ("bad_number", None),
    csv_text([(*ROW[:6], "nan")]): ("bad_number", None),
}


def parse_csv_contents(spark, contents):
    files = [
        (station_id, instant(0), content) for station_id, content in enumerate(contents)
    ]
    return parse_lines(table(spark, CSV_FILES, files))


def valid_days(lines_df):
    return convert_sunshine(
        extract_valid_days(lines_df, validate_files(lines_df).filter("verdict <> 'ok'"))
    )


def test_validate_files_reports_expected_status_and_row_count(spark):
    contents = list(EXPECTED_RESULTS)
    report = validate_files(parse_csv_contents(spark, contents)).collect()
    assert {
        contents[row.station_id]: (row.verdict, row.row_count) for row in report
    } == EXPECTED_RESULTS


def test_header_is_normalised_but_not_trimmed(spark):
    report_df = validate_files(
        parse_csv_contents(spark, ['Date, Wind Speed,"A,""B"""'])
    )
    assert report_df.first().header == 'date,_wind_speed,a,"b"'


def test_parses_random_output_of_python_csv_writer(spark):
    rng = random.Random(5)
    contents, expected = [], []
    for station_id in range(60):
        columns = [
            "date",
            *MEASURES,
            *(f"extra{n}" for n in range(rng.choice([0, 1, 70]))),
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(columns, len(columns)),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writerow(
            {c: rng.choice([c, c.upper().replace("_", " ")]) for c in columns}
        )
        for day_offset in range(rng.randrange(6)):
            values = [day(day_offset)]
            values += [rng.choice([None, rng.gauss(0, 1e-4)]) for _ in MEASURES]
            notes = [
                "".join(rng.choices('a,"\n ', k=rng.randrange(5))) for _ in columns
            ]
            writer.writerow(dict(zip(columns, values + notes)))
            expected.append((station_id, *values))
        contents.append(buffer.getvalue())
    assert_rows(valid_days(parse_csv_contents(spark, contents)), expected, tolerance=0)


def test_parses_very_long_quoted_field(spark):
    content = csv_text([(*ROW, '"' + 'a,""' * 100_000 + '"')], HEADER + ",note")
    assert validate_files(parse_csv_contents(spark, [content])).first().row_count == 1


def test_read_landed_files_derives_station_id_from_filename(spark, tmp_path):
    (tmp_path / "17.csv").write_text(csv_text([ROW]))
    (tmp_path / "notes.txt").write_text("not weather")
    assert_rows(
        valid_days(parse_lines(read_landed_files(spark, str(tmp_path)))), [(17, *ROW)]
    )


def test_write_csv_round_trips_and_overwrites_directory(spark, tmp_path):
    output_dir = str(tmp_path / "new" / "daily")
    daily_df = enrich(
        raw_table(spark, [(1, *ROW), reading(2, None), reading(3, day(9), 0.1 + 0.2)])
    )
    assert [write_csv(daily_df, output_dir) for _ in range(2)] == [3, 3]
    assert_rows(read_csv(spark, output_dir, ENRICHED_DAYS), daily_df, tolerance=0)
    assert write_csv(daily_df.limit(0), output_dir) == 0
    assert read_csv(spark, output_dir, ENRICHED_DAYS).count() == 0


@pytest.mark.parametrize(
    "content",
    [
        csv_text([(1, *ROW[:6], "trace")], "station_id," + HEADER),
        csv_text([(1, *ROW)], "station_id," + HEADER.replace("_hours", "_duration")),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), RAW_DAYS).collect()
