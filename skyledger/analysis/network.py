"""Cross-station analyses: district aggregates and detection of sites registered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    try_divide,
    when,
    year,
)

from skyledger.functions.geo import AXES
from skyledger.operators.components import with_components
from skyledger.operators.frames import top_n_per_group
from skyledger.operators.proximity import build_cell_graph
from skyledger.operators.skew import materialise_and_join_lookup
from skyledger.schemas import STATION_KEY

_UNKNOWN_DISTRICT = "unknown"
# A cell's three coordinates are packed into one long. They fit for any radius >= _MIN_RADIUS_M.
_CELL_BITS = 21
_MIN_RADIUS_M = 11


def _with_district(df: DataFrame, stations: DataFrame) -> DataFrame:
    station_lookup = stations.select("station_id", "station_name", "district")
    return df.join(station_lookup, "station_id", "left").fillna(
        {"district": _UNKNOWN_DISTRICT}
    )


def district_rollup(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Average `temperature` and `rain` by district and year, by district, and over the network.

    Days are pre-aggregated by station and year so that only the totals are joined and rolled up.
    """
    station_years = (
        days.dropna(how="all", subset=["temperature", "rain"])
        .groupBy(*STATION_KEY, year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            count_if(col("rain") > 0).alias("rainy_days"),
            *(F.sum(name).alias(f"{name}_sum") for name in ("temperature", "rain")),
            *(count(name).alias(f"{name}_days") for name in ("temperature", "rain")),
        )
    )

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_days")).alias(
            f"mean_{name}"
        )

    totals = (
        _with_district(station_years, stations)
        .rollup("district", col("year").cast("string").alias("period"))
        .agg(
            count_distinct("station_id").alias("station_count"),
            F.sum("days").alias("station_days"),
            mean("temperature"),
            mean("rain"),
            F.sum("rainy_days").alias("rainy_days"),
        )
    )
    level = when(isnull("district"), "network").when(isnull("period"), "district")
    return totals.select(level.otherwise("year").alias("level"), "*").fillna("all")


def wettest_days(days: DataFrame, stations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` station-days by `rain` for each district and year."""
    sort_order = [desc("rain"), "date", "station_id"]
    rainy_days = days.filter(col("rain") > 0).withColumn("year", year("date"))
    # A district's top N is a subset of its stations' top N, so only those rows need to be joined.
    candidates = top_n_per_group(rainy_days, [*STATION_KEY, "year"], sort_order, limit)
    ranked = top_n_per_group(
        _with_district(candidates, stations), ["district", "year"], sort_order, limit
    )
    return ranked.select(
        "district", "year", "position", "station_id", "station_name", "date", "rain"
    )


def group_colocated_stations(stations: DataFrame, radius_m: int = 2000) -> DataFrame:
    """Group stations into connected components, linking those at most `radius_m` apart.

    Every station gets `group_id`, the smallest id in its group, and `group_size`. A station without
    valid coordinates forms a singleton group.
    """
    if radius_m < _MIN_RADIUS_M:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_M} metres")
    cells, edges = build_cell_graph(stations, radius_m)
    members = with_components(
        cells.select("station_id", _pack_cell_id("cell")),
        "cell",
        edges.select(_pack_cell_id("home"), _pack_cell_id("target")),
    )
    groups = members.groupBy("component").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    station_groups = materialise_and_join_lookup(
        members, groups, ["component"], "inner"
    )
    return stations.join(station_groups, "station_id", "left").select(
        "station_id",
        coalesce("group_id", "station_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _pack_cell_id(col_name: str) -> Column:
    shifted_coords = (
        col(col_name)[axis] * 2 ** (i * _CELL_BITS) for i, axis in enumerate(AXES)
    )
    return sum(shifted_coords).alias(col_name)
