"""Detect faulty readings: implausible values, stuck sensors and spatial outliers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat_ws,
    first,
    isnull,
    lag,
    lead,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.numeric import array_median, finite_or_null
from skyledger.functions.weather import finite_measures, is_plausible
from skyledger.operators.neighbours import (
    from_blocks,
    align_neighbour_blocks,
    to_blocks,
)
from skyledger.operators.station_days import (
    DailyAggregation,
    aggregate_consecutive_runs,
    aggregate_daily_values,
    station_date_window,
)
from skyledger.schemas import (
    RAIN,
    STATION_KEY,
    STATION_DAY_KEY,
    SUNSHINE,
    TEMP_MAX,
    TEMP_MIN,
    TEMPERATURES,
    WIND,
)

# Rain and sunshine are excluded because they are often zero for many consecutive days.
_VARYING_MEASURES = (*TEMPERATURES, WIND)
_TOLERANCE = 1e-9


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the plausibility rules a row fails (empty if none).

    NaN and infinities are replaced with null, and null measures do not violate any rule.
    """
    violations = {
        "no_date": isnull("date"),
        "temperature": reduce(
            or_, (~is_plausible(measure) for measure in TEMPERATURES)
        ),
        "min_above_max": col(TEMP_MIN) > col(TEMP_MAX),
        "precipitation": ~is_plausible(RAIN),
        "wind": ~is_plausible(WIND),
        "sunshine": ~is_plausible(SUNSHINE),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    return raw.withColumns(finite_measures()).withColumn("reasons", reasons)


def find_stuck_readings(raw: DataFrame, min_days: int = 5) -> DataFrame:
    """Find temperature and wind readings that are constant for at least `min_days` days in a row.

    A day with conflicting readings is treated as null and ends the run.
    """
    if min_days < 2:
        raise ValueError("a stuck run has at least two days")
    min_max_aggs = {}
    for measure in _VARYING_MEASURES:
        min_max_aggs[measure] = DailyAggregation(finite_or_null(measure), F.min)
        min_max_aggs[f"{measure}_most"] = DailyAggregation(
            finite_or_null(measure), F.max
        )
    daily_df = aggregate_daily_values(raw, min_max_aggs).withColumns(
        {m: when(col(m) == col(f"{m}_most"), col(m)) for m in _VARYING_MEASURES}
    )

    def repeated_or_null(measure: str) -> Column:
        adjacent_values = lag(measure).over(station_date_window()), lead(measure).over(
            station_date_window()
        )
        return when(col(measure).isin(*adjacent_values), col(measure))

    # Few values match an adjacent row, so filtering out the rest first keeps the sort small. Unlike
    # `unpivot`, `stack` preserves the partitioning by station.
    stack_args = ", ".join(f"'{measure}', {measure}" for measure in _VARYING_MEASURES)
    repeated_readings = (
        daily_df.withColumns(
            {measure: repeated_or_null(measure) for measure in _VARYING_MEASURES}
        )
        .selectExpr(
            *STATION_DAY_KEY,
            f"stack({len(_VARYING_MEASURES)}, {stack_args}) AS (measure, value)",
        )
        .dropna(subset="value")
    )
    runs = aggregate_consecutive_runs(
        repeated_readings, [*STATION_KEY, "measure", "value"]
    )
    return runs.filter(col("day_count") >= min_days).select(
        *STATION_KEY,
        "measure",
        col("first_day").alias("run_start"),
        col("last_day").alias("run_end"),
        "day_count",
        "value",
    )


def find_spatial_outliers(
    daily_df: DataFrame,
    neighbours: DataFrame,
    max_deviation: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return days whose temperature is over `max_deviation` degrees from the neighbours' median.

    Args:
        daily_df: One `temperature` per station-day.
        neighbours: The result of `proximity.nearest_neighbours`.
        min_neighbours: Days on which fewer neighbours report a temperature are skipped.
    """
    is_target_station = col("position") == 0
    blocks = (
        align_neighbour_blocks(to_blocks(daily_df, "temperature"), neighbours)
        .groupBy(*STATION_KEY, "block")
        .agg(
            first(when(is_target_station, col("values")), ignorenulls=True).alias(
                "values"
            ),
            collect_list(when(~is_target_station, col("values"))).alias("others"),
        )
        .filter(size("others") >= min_neighbours)
    )

    def pair_with_neighbours(temperature: Column, offset: Column) -> Column:
        neighbour_temps = array_compact(
            transform("others", lambda values: values[offset])
        )
        pair = struct(
            temperature.alias("temperature"),
            sort_array(neighbour_temps).alias("around"),
        )
        return when(temperature.isNotNull(), pair)

    deviations = (
        from_blocks(
            blocks.withColumn("values", transform("values", pair_with_neighbours)),
            "day",
        )
        .select(
            *STATION_DAY_KEY,
            "day.temperature",
            size("day.around").alias("neighbour_count"),
            array_median(col("day.around")).alias("neighbour_median"),
        )
        .withColumn("deviation", col("temperature") - col("neighbour_median"))
    )
    return deviations.filter(
        (col("neighbour_count") >= min_neighbours)
        & (F.abs("deviation") > max_deviation + _TOLERANCE)
    )
