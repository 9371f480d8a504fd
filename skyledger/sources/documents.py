"""Validate and flatten JSON responses from the archive API.

A valid response is an object whose `daily` field holds seven parallel arrays: `time` and the six
variables. Each body is parsed once against that schema. Only bodies that do not match are parsed
again, with fields read as strings, to classify the error.
"""

import secrets
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    json_array_length,
    least,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
)

from skyledger.functions.text import are_iso_dates
from skyledger.operators.enrichment import convert_sunshine
from skyledger.operators.frames import compute_once, top_n_per_group
from skyledger.schemas import ARCHIVE_VARIABLES, STATION_KEY, STATION_DAY_KEY
from skyledger.sources.archive import CALL_ORDER, HTTP_OK

_ARRAY_TYPES = {"time": "array<string>"} | dict.fromkeys(
    ARCHIVE_VARIABLES, "array<double>"
)
_TYPED_DAILY = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in _ARRAY_TYPES.items())
    + ">"
)
_UNTYPED_DAILY = "struct<" + ", ".join(f"{name}: string" for name in _ARRAY_TYPES) + ">"
_NUMBER_ARRAY_TYPE = r"^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Key for the wrapper object and the end-of-body sentinel. Random, so a body cannot spoof either.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"
# A quote followed by a literal or escaped `[` or `{`. In valid JSON, that bracket is inside a string.
_QUOTED_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate each response, adding a `verdict` and either a `days` array or the `rejected` body.

    The verdict is 'ok' or the first error found: 'no_answer', 'http_error', 'bad_json', 'no_daily',
    'missing_array', 'unequal_arrays', 'bad_date' or 'bad_value'. Each element of `days` is a struct
    of `date` and the raw values of the six variables.
    """
    steps, status, days = _build_validation_expressions()
    parsed = reduce(lambda df, step: df.withColumns(step), steps, responses)
    return compute_once(parsed, "verdict", status).select(
        *responses.drop("body").columns,
        "verdict",
        when(col("verdict") == "ok", days).alias("days"),
        when(col("verdict") != "ok", col("body")).alias("rejected"),
    )


@cache
def _build_validation_expressions() -> tuple[list[dict[str, Column]], Column, Column]:
    """Return the ordered `withColumns` steps and the `verdict` and `days` expressions that use them.

    Cached because building these large expressions takes longer than validating a small batch.
    """
    body = when(col("http_status") == HTTP_OK, col("body"))
    matches_schema = col("typed.misfit").isNull()
    # The fallback reads fields as text, so prefix strings that would look like arrays or objects.
    corrupt_body = regexp_replace(when(~matches_schema, body), _QUOTED_BRACKET, '"_')
    document = when(matches_schema, _build_typed_document(col("typed"))).otherwise(
        _build_fallback_document(col("outline"), col("untyped.daily"))
    )
    steps = [
        {"typed": _parse(body, _TYPED_DAILY)},
        {
            "outline": _parse(corrupt_body, "string"),
            "untyped": from_json(corrupt_body, f"daily {_UNTYPED_DAILY}", _STRICT_JSON),
        },
        {"document": document},
        {"dates": col("document.daily.time").try_cast("array<date>")},
    ]
    days = arrays_zip(
        col("dates").alias("date"),
        *(col("document.daily")[name].alias(name) for name in ARCHIVE_VARIABLES),
    )
    return steps, _validation_status(col("document"), col("dates")), days


def _parse(body: Column, daily_type: str) -> Column:
    """Parse a body wrapped in a two-element array, with a sentinel as the second element.

    `from_json` stops after the first value and ignores trailing content. Inside an array, trailing
    content either causes a syntax error or displaces the sentinel, so it can be detected.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), body, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    schema = f"{_SENTINEL_KEY} array<struct<daily: {daily_type}, {_SENTINEL_KEY}: boolean>>, misfit string"
    return from_json(wrapped, schema, _STRICT_JSON)


def _is_one_object(parsed: Column) -> Column:
    body, sentinel = (get(parsed[_SENTINEL_KEY], index) for index in (0, 1))
    return (
        parsed["misfit"].isNull()
        & body.isNotNull()
        & sentinel[_SENTINEL_KEY].isNotNull()
    )


def _document_struct(is_object: Column, daily: Column, all_numeric: Column) -> Column:
    return struct(
        is_object.alias("is_object"),
        daily.alias("daily"),
        all_numeric.alias("numbers_only"),
    )


def _build_typed_document(typed: Column) -> Column:
    return _document_struct(
        _is_one_object(typed), get(typed[_SENTINEL_KEY], 0)["daily"], lit(True)
    )


def _build_fallback_document(top_level: Column, fields: Column) -> Column:
    has_daily = fields.isNotNull() & get(top_level[_SENTINEL_KEY], 0)[
        "daily"
    ].startswith("{")
    json_arrays = {
        name: when(fields[name].startswith("["), fields[name]) for name in _ARRAY_TYPES
    }
    variants = {name: try_parse_json(text) for name, text in json_arrays.items()}

    def cast_array(name: str, dtype: str) -> Column:
        # Variant parsing fails only if an element has duplicate keys; then only the length matters.
        placeholder = array_repeat(lit("?"), json_array_length(json_arrays[name]))
        return coalesce(
            variants[name].try_cast(dtype), placeholder.try_cast(dtype)
        ).alias(name)

    arrays = (cast_array(name, dtype) for name, dtype in _ARRAY_TYPES.items())
    numeric_checks = (
        schema_of_variant(variants[name]).rlike(_NUMBER_ARRAY_TYPE).eqNullSafe(True)
        for name in ARCHIVE_VARIABLES
    )
    return _document_struct(
        _is_one_object(top_level),
        when(has_daily, struct(*arrays)),
        reduce(and_, numeric_checks),
    )


def classify_http_status() -> Column:
    """Return the error status implied by `http_status`, or null if the body needs validating."""
    status = col("http_status")
    return when(status.isNull(), "no_answer").when(status != HTTP_OK, "http_error")


def _validation_status(document: Column, dates: Column) -> Column:
    daily = document["daily"]
    arrays = [daily[name] for name in _ARRAY_TYPES]
    sizes = [size(array) for array in arrays]
    return (
        classify_http_status()
        .when(~document["is_object"], "bad_json")
        .when(daily.isNull(), "no_daily")
        .when(reduce(or_, map(isnull, arrays)), "missing_array")
        .when(least(*sizes) != greatest(*sizes), "unequal_arrays")
        .when(~are_iso_dates(daily["time"], dates), "bad_date")
        .when(~document["numbers_only"], "bad_value")
        .otherwise("ok")
    )


def response_report(validated: DataFrame) -> DataFrame:
    """Return each response's `verdict` and, for valid responses, the row count and date range."""
    return validated.select(
        "response_id",
        "station_id",
        "verdict",
        array_size("days").cast("long").alias("row_count"),
        array_min("days.date").alias("first_date"),
        array_max("days.date").alias("last_date"),
    )


def unpack_days(validated: DataFrame) -> DataFrame:
    """Explode valid responses into raw daily records with `response_id` and zero-based `position`."""
    days = validated.filter(col("verdict") == "ok").select(
        "response_id", "station_id", posexplode("days").alias("position", "day")
    )
    return convert_sunshine(
        days.select("response_id", "position", "station_id", "day.*")
    )


def diff_latest_responses(validated: DataFrame) -> DataFrame:
    """Return values added, corrected or removed between each station's two latest valid responses.

    If a response contains duplicate dates, the last occurrence is used.
    """
    valid = validated.filter(col("verdict") == "ok")
    days = (
        top_n_per_group(valid, STATION_KEY, [*map(desc, CALL_ORDER)], 2)
        .withColumn("responses", count("*").over(Window.partitionBy(*STATION_KEY)))
        .filter(col("responses") == 2)
        .select(*STATION_KEY, "position", posexplode("days").alias("index", "day"))
        .select(*STATION_KEY, (col("position") == 1).alias("is_new"), "index", "day.*")
        .filter(col("date").isNotNull())
    )
    is_new = col("is_new")
    old = col("old_value")
    new = col("new_value")
    value_pairs = [
        struct(
            lit(name).alias("variable"),
            max_by(name, when(~is_new, col("index"))).alias("old_value"),
            max_by(name, when(is_new, col("index"))).alias("new_value"),
        )
        for name in ARCHIVE_VARIABLES
    ]
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("corrected")
    )
    return (
        days.groupBy(*STATION_DAY_KEY)
        .agg(F.array(*value_pairs).alias("pairs"))
        .select(*STATION_DAY_KEY, inline("pairs"))
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
    )
