"""Select the latest valid response per station while parsing as few bodies as possible.

Responses are ranked on metadata columns alone, and only the selected bodies are parsed, in the scan
stage. The latest is almost always valid; older ones are parsed only for stations where it is not.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from skyledger.operators.frames import top_n_per_group
from skyledger.operators.skew import broadcast_if_small, join_lookup
from skyledger.schemas import STATION_KEY
from skyledger.sources.archive import CALL_ORDER, HTTP_OK
from skyledger.sources.documents import classify_http_status, validate_responses
from skyledger.storage import materialize, materialize_with_count


def get_latest_responses(
    responses: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Return each station's latest valid response, plus a subset of its failed calls.

    Rows have `station_id`, `CALL_ORDER`, `verdict` and, if valid, `days`. If a station has no valid
    response, its latest call is always included. Pass `stations` to filter to those stations.
    """
    calls = responses.select(*STATION_KEY, *CALL_ORDER, "http_status")
    candidates = calls
    is_http_ok = col("http_status") == HTTP_OK
    if stations is not None:
        candidates = join_lookup(
            calls, stations.select(*STATION_KEY), stations.count(), STATION_KEY, "semi"
        )

    latest = top_n_per_group(
        candidates.filter(is_http_ok), STATION_KEY, [*map(desc, CALL_ORDER)], 1
    )
    ids, station_count = materialize_with_count(latest.select("response_id"))
    validated = materialize(_validate_selected_responses(responses, ids, station_count))

    fallback_stations = validated.filter(col("verdict") != "ok").select(*STATION_KEY)
    fallback_calls = join_lookup(
        calls.filter(is_http_ok), fallback_stations, station_count, STATION_KEY, "semi"
    )
    ids, count = materialize_with_count(fallback_calls.select("response_id"))
    if count:
        validated = validated.union(
            materialize(
                _select_best_response(
                    _validate_selected_responses(responses, ids, count)
                )
            )
        )

    failed_calls = candidates.select(
        *STATION_KEY, *CALL_ORDER, classify_http_status().alias("verdict")
    ).dropna()
    return validated.unionByName(failed_calls, allowMissingColumns=True)


def get_station_verdicts(responses: DataFrame) -> DataFrame:
    """Reduce `get_latest_responses` output to one verdict per station: 'ok' or its latest error."""
    return _select_best_response(responses.drop("days")).select(*STATION_KEY, "verdict")


def _validate_selected_responses(
    responses: DataFrame, ids: DataFrame, id_count: int
) -> DataFrame:
    selected = responses.join(broadcast_if_small(ids, id_count), "response_id", "semi")
    return validate_responses(selected).select(
        *STATION_KEY, *CALL_ORDER, "verdict", "days"
    )


def _select_best_response(validated: DataFrame) -> DataFrame:
    order = [col("verdict") != "ok", *map(desc, CALL_ORDER)]
    return top_n_per_group(validated, STATION_KEY, order, 1).drop("position")
