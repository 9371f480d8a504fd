"""DuckDB SQL fragments shared across queries. Relations are parenthesised for use as subqueries."""

from collections.abc import Iterable

from skyledger.schemas import ARCHIVE_VARIABLES, MEASURES

HALF_EVEN = "round_even"
HALF_AWAY = "round"


def format_each(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


MEASURE_LIST = format_each("{0}")
# Null out NaN before range filters: DuckDB skips filters satisfied by file stats, which omit NaN.
FINITE_MEASURES = format_each("if(isfinite({0}), {0}, NULL) AS {0}")
RAW_DAYS = f"(SELECT station_id, date, {FINITE_MEASURES} FROM daily_weather)"
DATED_DAYS = f"(FROM {RAW_DAYS} WHERE date IS NOT NULL)"

SEASONS = "['Invierno', 'Primavera', 'Verano', 'Otoño']"
SEASON = f"{SEASONS}[coalesce(month(date) % 12 // 3 + 1, 4)]"


def rain_category(rain: str) -> str:
    """Return SQL that buckets a rainfall amount into a rain category."""
    return f"""if({rain} = 0, 'Sin lluvia', if({rain} < 1, 'Inapreciable',
        if({rain} < 10, 'Lluvia débil', if({rain} < 30, 'Lluvia moderada', 'Lluvia intensa'))))"""


def seconds_to_hours(seconds: str) -> str:
    """Return SQL that converts seconds to hours, rounded half-even to two decimals."""
    return f"round_even({seconds} / 3600 * 100, 0) / 100"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def _to_thousandths(value: str) -> str:
    return f"round({value} * 1000)::HUGEINT"


def temp_range(rounding: str) -> str:
    """Return SQL for the daily maximum minus minimum temperature, rounded to two decimals."""
    difference = f"{_to_thousandths('temperature_2m_max')} - {_to_thousandths('temperature_2m_min')}"
    return f"{rounding}(({difference}) / 10, 0) / 100 + 0"


def clean_days_sql(relation: str, group: str = "PARTITION BY station_id") -> str:
    """Return SQL that drops exact duplicates and imputes null measures with the group median."""
    imputed_columns = format_each(
        "coalesce({0}, median({0}) OVER (" + group + ")) AS {0}"
    )
    return f"(SELECT * REPLACE ({imputed_columns}) FROM (SELECT DISTINCT * FROM {relation}))"


CLEANED_DAYS = clean_days_sql(RAW_DAYS)


def enrich_days_sql(relation: str) -> str:
    """Return SQL that adds the derived columns of the processed files to daily rows."""
    return f"""(
        SELECT station_id, date, {MEASURE_LIST},
               year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
               monthname(date) AS month_name, (isodow(date) - 1)::INT AS weekday,
               {SEASON} AS season, {temp_range(HALF_EVEN)} AS temp_range,
               {rain_category("precipitation_sum")} AS rain_category
        FROM {relation})"""


def _metric_sql(aggregate: str, measure: str, rounding: str) -> str:
    if aggregate == "avg":
        hundredths = f"sum({_to_thousandths(measure)}) / (10 * count({measure}))"
    else:
        hundredths = f"{aggregate}({_to_thousandths(measure)}) / 10"
    return f"{rounding}({hundredths}, 0) / 100 + 0"


def _summary_metrics_sql(rounding: str) -> str:
    return f"""
        {_metric_sql("avg", "temperature_2m_mean", rounding)} AS temp_media,
        {_metric_sql("max", "temperature_2m_max", rounding)} AS temp_max,
        {_metric_sql("min", "temperature_2m_min", rounding)} AS temp_min,
        coalesce({_metric_sql("sum", "precipitation_sum", rounding)}, 0) AS precipitacion_total,
        count(*) FILTER (precipitation_sum > 0) AS dias_con_lluvia"""


def monthly(
    relation: str, rounding: str, keys: str = "station_id,", further: str = ""
) -> str:
    """Return monthly summary (`HALF_EVEN`) or mart (`HALF_AWAY`) SQL, plus `further` aggregates."""
    month_format = "%B" if rounding == HALF_EVEN else "%b"
    return f"""(
        SELECT {keys} year(date)::INT AS year, month(date)::INT AS month,
               strftime(date, '{month_format}') AS month_name, {_summary_metrics_sql(rounding)},
               {_metric_sql("avg", "sunshine_hours", rounding)} AS horas_sol_media, {further}
        FROM {relation} WHERE date IS NOT NULL GROUP BY ALL)"""


def seasonal(relation: str, rounding: str) -> str:
    """Return seasonal summary (`HALF_EVEN`) or mart (`HALF_AWAY`) SQL."""
    return f"(SELECT station_id, {SEASON} AS season, {_summary_metrics_sql(rounding)} FROM {relation} GROUP BY ALL)"


STATION_DAYS = f"""(
    SELECT station_id, date,
           avg(DISTINCT temperature_2m_mean)
               FILTER (temperature_2m_mean BETWEEN -90 AND 60) AS temperature,
           max(temperature_2m_max) FILTER (temperature_2m_max BETWEEN -90 AND 60) AS high,
           min(temperature_2m_min) FILTER (temperature_2m_min BETWEEN -90 AND 60) AS low,
           max(precipitation_sum) FILTER (precipitation_sum BETWEEN 0 AND 2000) AS rain
    FROM {DATED_DAYS} GROUP BY ALL)"""


def consecutive_run_id(group: str = "station_id") -> str:
    """Return SQL for a gaps-and-islands key shared by rows with consecutive dates."""
    return f"date - (row_number() OVER (PARTITION BY {group} ORDER BY date))::INT"


REVISIONS = f"""(
    SELECT revision_id, station_id, date, {FINITE_MEASURES},
           {to_utc("issued_at")} AS issued_at, {to_utc("received_at")} AS received_at
    FROM daily_revisions)"""

LATEST_REVISIONS = f"""(
    SELECT station_id, date, revision_id, issued_at, {MEASURE_LIST}
    FROM {REVISIONS} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY issued_at DESC, revision_id DESC) = 1)"""


def _is_invalid_date(expr: str) -> str:
    return f"strftime(try_cast({expr} AS DATE), '%Y-%m-%d') IS DISTINCT FROM {expr}"


_ARRAYS = ("time", *ARCHIVE_VARIABLES)
_ARRAY_TYPES = format_each("json_type(document, '$.daily.{0}')", _ARRAYS)
_ARRAY_LENGTHS = format_each("json_array_length(document, '$.daily.{0}')", _ARRAYS)
_VALUE_TYPES = format_each("json_type(document, '$.daily.{0}[*]')", ARCHIVE_VARIABLES)
_UNNESTED_VALUES = format_each(
    "unnest(document ->> '$.daily.{0}[*]')::DOUBLE AS {0}", ARCHIVE_VARIABLES
)

VALIDATED_RESPONSES = f"""(
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(document, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN len([kind FOR kind IN [{_ARRAY_TYPES}] IF kind = 'ARRAY']) < 7 THEN 'missing_array'
        WHEN least({_ARRAY_LENGTHS}) < greatest({_ARRAY_LENGTHS}) THEN 'unequal_arrays'
        WHEN list_bool_or([{_is_invalid_date("t")} FOR t IN (document ->> '$.daily.time[*]')])
            THEN 'bad_date'
        WHEN list_has_any(flatten([{_VALUE_TYPES}]), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM archive_responses))"""

# Daily rows from all valid responses. `age` is 1 for a station's latest response.
RESPONSE_DAYS = f"""(
    SELECT *, {seconds_to_hours("sunshine_duration")} AS sunshine_hours FROM (
        SELECT response_id, station_id, age, {_UNNESTED_VALUES},
               unnest(document ->> '$.daily.time[*]')::DATE AS date,
               unnest(range(json_array_length(document, '$.daily.time')::INT))::INT AS position
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC) AS age
              FROM {VALIDATED_RESPONSES} WHERE verdict = 'ok')))"""

EXTRACTED_DAYS = f"""(
    SELECT station_id, date, {MEASURE_LIST} FROM {RESPONSE_DAYS}
    WHERE age = 1 AND station_id IN (SELECT station_id FROM stations))"""

_FILE_COLUMNS = format_each("'{0}'", ("date", *MEASURES[:-1]))
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

VALIDATED_FILES = f"""(
    WITH split AS (
        SELECT station_id, [
            [trim(cell, '"') FOR cell IN regexp_extract_all(line || ',', '(("[^"]*")+|[^,]*),', 1)]
            FOR line IN string_split_regex(ltrim(content, chr(65279)), '\\r?\\n') IF line <> ''
        ] AS lines
        FROM raw_csv_files
    ), named AS (
        SELECT station_id, lines[2:] AS data,
               [replace(lower(name), ' ', '_') FOR name IN lines[1]] AS names
        FROM split
    ), placed AS (
        SELECT *, list_contains(names, 'sunshine_duration') AS in_seconds, [
            list_position(names, name) FOR name IN [{_FILE_COLUMNS}, if(
                list_contains(names, 'sunshine_duration'), 'sunshine_duration', 'sunshine_hours')]
        ] AS places
        FROM named
    ), picked AS (
        SELECT *, [[nullif(nullif(line[i], ''), 'NaN') FOR i IN places] FOR line IN data] AS texts
        FROM placed
    )
    SELECT *, CASE
        WHEN names IS NULL THEN 'empty'
        WHEN list_count(places) < 7 THEN 'missing_column'
        WHEN list_bool_or([len(line) <> len(names) FOR line IN data]) THEN 'ragged_line'
        WHEN list_bool_or([{_is_invalid_date("line[1]")} FOR line IN texts]) THEN 'bad_date'
        WHEN list_bool_or([NOT regexp_full_match(cell, '{_NUMBER_PATTERN}')
                           FOR cell IN flatten([line[2:] FOR line IN texts])]) THEN 'bad_number'
        ELSE 'ok' END AS verdict
    FROM picked)"""

_FILE_VALUES = ", ".join(
    f"line[{i}]::DOUBLE AS {name}" for i, name in enumerate(MEASURES, 2)
)

# Daily rows from all valid files, with sunshine still in the source file's unit.
FILE_DAYS = f"""(
    SELECT station_id, in_seconds, date, {FINITE_MEASURES} FROM (
        SELECT station_id, in_seconds, line[1]::DATE AS date, {_FILE_VALUES}
        FROM (SELECT station_id, in_seconds, unnest(texts) AS line
              FROM {VALIDATED_FILES} WHERE verdict = 'ok')))"""


def with_sunshine_in_hours(relation: str) -> str:
    """Return SQL that converts sunshine to hours for rows whose source file uses seconds."""
    hours = f"if(in_seconds, {seconds_to_hours('sunshine_hours')}, sunshine_hours)"
    return f"(SELECT * EXCLUDE (in_seconds) REPLACE ({hours} AS sunshine_hours) FROM {relation})"


GEOLOCATED_STATIONS = """(
    FROM stations
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""

_PROBLEM = f"""CASE
    WHEN station_id NOT IN (SELECT station_id FROM {GEOLOCATED_STATIONS}) THEN 'bad_position'
    WHEN first_day > last_day THEN 'empty_range' END"""

# A station's request URL for `first_day` to `last_day`, or its validation error.
URL_AND_PROBLEM = f"""
    if({_PROBLEM} IS NULL,
       'https://archive.example/v1/archive?latitude=' || latitude || '&longitude=' || longitude
       || '&start_date=' || first_day || '&end_date=' || last_day
       || '&daily={",".join(ARCHIVE_VARIABLES)}&timezone=' || coalesce(timezone, 'Europe/Madrid'),
       NULL) AS url,
    {_PROBLEM} AS problem"""

DISTANCES = f"""(
    SELECT a.station_id, b.station_id AS neighbour_id, round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))))::BIGINT AS distance_m
    FROM {GEOLOCATED_STATIONS} a JOIN {GEOLOCATED_STATIONS} b ON a.station_id <> b.station_id)"""

NEIGHBOURS = f"""(
    SELECT station_id,
           (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INT
               AS position,
           neighbour_id, distance_m
    FROM {DISTANCES} WHERE distance_m <= 50000 QUALIFY position <= 5)"""
