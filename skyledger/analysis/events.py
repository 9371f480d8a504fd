"""Weather event detection: dry spells, heat waves, record-breaking days and multi-station storms.

`days` is the output of `aggregate_station_days`.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
)

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.weather import HEAVY_RAIN_MM
from skyledger.operators.components import with_components
from skyledger.operators.station_days import (
    aggregate_consecutive_runs,
    get_rainy_days,
    station_date_window,
)
from skyledger.schemas import STATION_KEY, STATION_DAY_KEY
from skyledger.storage import materialize

# Maps each record kind to its daily column and the sign that makes more extreme values larger.
_RECORD_KINDS = {"heat": ("high", 1), "cold": ("low", -1), "rain": ("rain", 1)}

# The storm grid has half-degree cells. A padding row beyond each pole prevents cell id collisions
# between consecutive days.
_CELLS_PER_DEGREE = 2
_GRID_COLUMNS = 360 * _CELLS_PER_DEGREE
_GRID_ROWS = 180 * _CELLS_PER_DEGREE + 3
# (day, row, column) offsets to adjacent cells. Edges are undirected, so one direction is enough.
_NEIGHBOUR_OFFSETS = [
    list(delta) for delta in product((-1, 0, 1), repeat=3) if delta > (0, 0, 0)
]


def find_dry_spells(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of consecutive days with `rain` exactly 0; `position` 1 is a station's longest."""
    duration_window = Window.partitionBy(*STATION_KEY).orderBy(
        desc("day_count"), "spell_start"
    )
    return (
        aggregate_consecutive_runs(days.filter(col("rain") == 0), STATION_KEY)
        .filter(col("day_count") >= min_days)
        .withColumnsRenamed({"first_day": "spell_start", "last_day": "spell_end"})
        .withColumn("position", row_number().over(duration_window))
    )


def find_heat_waves(
    days: DataFrame, percentile: int = 95, min_days: int = 3, min_history: int = 365
) -> DataFrame:
    """Find runs of consecutive days whose `high` exceeds the station's nearest-rank percentile.

    `days` must not contain null highs. Stations with fewer than `min_history` days are skipped.
    """
    rank_window = Window.partitionBy(*STATION_KEY).orderBy("high")
    station_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = when(
        col("rank") == ceil(col("history") * percentile / 100), col("high")
    )
    hot_days = (
        days.withColumns(
            {
                "rank": row_number().over(rank_window),
                "history": count("*").over(station_window),
            }
        )
        .withColumn("threshold", F.max(threshold).over(station_window))
        .filter((col("history") >= min_history) & (col("high") > col("threshold")))
    )
    waves = aggregate_consecutive_runs(
        hot_days,
        STATION_KEY,
        F.max("threshold").alias("threshold"),
        F.max("high").alias("peak"),
        min_by("date", struct(-col("high"), "date")).alias("peak_date"),
    )
    return waves.filter(col("day_count") >= min_days).withColumnsRenamed(
        {"first_day": "wave_start", "last_day": "wave_end"}
    )


def find_records(days: DataFrame, min_history: int = 365) -> DataFrame:
    """Find days that set a `high`, `low` or `rain` record after at least `min_history` values."""
    history_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    candidates = []
    for kind, (col_name, sign) in _RECORD_KINDS.items():
        score = sign * col(col_name)
        # Treat a station's first value as a record so the next one has a `previous_record`.
        is_record = coalesce(
            score > F.max(score).over(history_window), score.isNotNull()
        )
        record = struct(
            lit(kind).alias("kind"),
            col(col_name).alias("value"),
            count(col_name).over(history_window).alias("history"),
        )
        candidates.append(when(is_record, record))

    record_window = Window.partitionBy(*STATION_KEY, "kind").orderBy("date")
    return (
        days.select(*STATION_DAY_KEY, array(*candidates).alias("records"))
        .select(*STATION_DAY_KEY, inline("records"))
        .filter(col("kind").isNotNull())
        .withColumns(
            {
                "previous_record": lag("value").over(record_window),
                "previous_date": lag("date").over(record_window),
            }
        )
        .filter(col("history") >= min_history)
        .select(
            *STATION_KEY, "kind", "date", "value", "previous_record", "previous_date"
        )
    )


def find_storms(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Group the raw table's heavy-rain station-days into storms using connected components.

    Station-days are adjacent if they are at most one day and one half-degree cell apart. Graph
    vertices are occupied cells, so graph size does not depend on the number of stations per cell.
    """
    station_cells = stations.filter(has_valid_coordinates()).select(
        "station_id",
        floor(col("latitude") * _CELLS_PER_DEGREE).alias("row"),
        floor(col("longitude") * _CELLS_PER_DEGREE).alias("column"),
    )
    heavy_rain_days = materialize(
        get_rainy_days(raw, at_least=HEAVY_RAIN_MM)
        .join(station_cells, "station_id")
        .withColumn("cell", _cell_id(lit([0, 0, 0])))
    )
    cells = heavy_rain_days.select("cell", "date", "row", "column").distinct()
    edges = (
        cells.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
        .select(col("cell").alias("origin"), _cell_id(col("step")).alias("cell"))
        .join(cells, "cell", "left_semi")
    )
    return (
        with_components(heavy_rain_days, "cell", edges)
        .groupBy("component", "station_id")
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            count("*").alias("days"),
            F.max("rain").alias("rain"),
        )
        .groupBy("component")
        .agg(
            F.min("first").alias("start_date"),
            F.min(struct("first", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("last").alias("end_date"),
            count("*").alias("station_count"),
            F.sum("days").alias("station_days"),
            F.max("rain").alias("peak_rain"),
        )
        .drop("component")
    )


def _cell_id(offset: Column) -> Column:
    """Return the id of the cell at `offset` from a row's `date`, `row` and `column`."""
    day = unix_date("date").cast("long") + offset[0]
    column = pmod(col("column") + offset[2], lit(_GRID_COLUMNS))
    return (day * _GRID_ROWS + col("row") + offset[1]) * _GRID_COLUMNS + column
