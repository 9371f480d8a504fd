"""Exact nearest-neighbour search over stations, avoiding all-pairs comparisons in dense areas.

Space is divided into a grid of cubic cells. Each station probes the cells within the search radius,
and each cell returns only its lowest few station ids as candidates. For most cells that covers
every station. The remaining stations of a dense cell move to a finer grid, and a probe descends
only into subcells that could improve its current results. This repeats until no probes remain, so
cost is linear rather than quadratic in the station count, even if a third share one location.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence, struct

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    has_valid_coordinates,
    cartesian_coordinates,
    great_circle_metres,
    vector_length,
)
from skyledger.operators.frames import top_n_per_group
from skyledger.operators.skew import materialise_lookup, broadcast_if_small
from skyledger.storage import materialize, materialize_with_count

_MAX_CANDIDATES_PER_CELL = 32
_GRID_REFINEMENT_FACTOR = 4
_MIN_CELL_SIZE_M = 1e-6


def nearest_neighbours(
    stations_df: DataFrame, count: int = 5, radius_m: int = 50_000
) -> DataFrame:
    """Return each station's `count` nearest neighbours within `radius_m`.

    The columns are `station_id`, `position` (1-based), `neighbour_id` and `distance_m`. Ties are
    broken by the smaller id. Stations without valid coordinates are excluded.
    """
    cell_size = radius_m + 1
    points_df = _assign_grid_cells(stations_df, cell_size)
    search = _KnnSearch(owner=["probe_id"], count=count, radius_m=radius_m)
    return search.run(
        points_df, _build_cell_probes(points_df, cell_size, radius_m), cell_size
    ).select(
        col("probe_id").alias("station_id"),
        "position",
        col("station_id").alias("neighbour_id"),
        "distance_m",
    )


def build_cell_graph(
    stations_df: DataFrame, radius_m: int
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph of stations at most `radius_m` apart into a graph of grid cells.

    Cells are small enough that all stations in a cell are linked. Returns the `cell` of each
    station with valid coordinates, and the (`home`, `target`) cell pairs with at least one edge.
    """
    cell_size = radius_m / 1.75  # A cube's diagonal is 1.733 times its side.
    points_df = _assign_grid_cells(stations_df, cell_size)
    probes_df = _build_cell_probes(points_df, cell_size, radius_m).filter(
        col("home") < col("cell")
    )
    search = _KnnSearch(
        owner=["home", "target"], count=1, radius_m=radius_m, near_enough_m=radius_m
    )
    edges_df = search.run(
        points_df, probes_df.withColumn("target", col("cell")), cell_size
    )
    return points_df.select("station_id", "cell"), edges_df.select("home", "target")


def _cell(cell_size: float) -> Column:
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in AXES))


def _assign_grid_cells(stations_df: DataFrame, cell_size: float) -> DataFrame:
    points_df = stations_df.filter(has_valid_coordinates()).withColumns(
        cartesian_coordinates()
    )
    return points_df.select("station_id", *AXES, _cell(cell_size).alias("cell"))


def _distance_to_interval(value: Column, low: Column, high: Column) -> Column:
    """Return the distance from `value` to the interval [low, high], or 0 if it is inside."""
    return greatest(low - value, value - high, lit(0.0))


def _build_cell_probes(
    points_df: DataFrame, cell_size: float, radius_m: int
) -> DataFrame:
    """Return one row per point and `cell` that is in range and intersects the Earth's surface."""
    search_radius = radius_m + 1
    probes_df = points_df
    for axis in AXES:
        first_cell, last_cell = (
            floor((col(axis) + offset) / cell_size)
            for offset in (-search_radius, search_radius)
        )
        probes_df = probes_df.withColumn(
            f"cell_{axis}", explode(sequence(first_cell, last_cell))
        )

    min_corner = {axis: col(f"cell_{axis}") * cell_size for axis in AXES}
    cell_distance = vector_length(
        _distance_to_interval(col(axis), low, low + cell_size)
        for axis, low in min_corner.items()
    )
    altitude = (
        vector_length(low + cell_size / 2 for low in min_corner.values())
        - EARTH_RADIUS_M
    )
    half_diagonal = cell_size * math.sqrt(3) / 2
    return probes_df.filter(
        (cell_distance <= search_radius) & (F.abs(altitude) <= half_diagonal + 1)
    ).select(
        col("station_id").alias("probe_id"),
        struct(*AXES).alias("origin"),
        col("cell").alias("home"),
        struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES)).alias("cell"),
    )


@dataclass(frozen=True)
class _KnnSearch:
    """Finds the `count` nearest stations for each group of probes, keyed by the `owner` columns.

    Ties are broken by the smaller id. Distances are clamped to a minimum of `near_enough_m`, which
    lets the search terminate early.
    """

    owner: Sequence[str]
    count: int
    radius_m: int
    near_enough_m: int = 0

    def run(
        self, points_df: DataFrame, probes_df: DataFrame, cell_size: float
    ) -> DataFrame:
        nearest_df = None
        while True:
            # Keep one extra row per cell to detect cells that exceed the candidate limit.
            ranked_df, row_count = materialize_with_count(
                top_n_per_group(
                    points_df, ["cell"], ["station_id"], _MAX_CANDIDATES_PER_CELL + 1
                )
            )
            is_candidate = col("position") <= _MAX_CANDIDATES_PER_CELL
            candidates_df = broadcast_if_small(
                ranked_df.filter(is_candidate), row_count
            )
            nearest_df = self._improve(
                nearest_df, probes_df.join(candidates_df, "cell")
            )

            dense_cells_df = ranked_df.filter(~is_candidate).select(
                "cell", col("station_id").alias("next_id")
            )
            if dense_cells_df.isEmpty():
                return nearest_df
            cell_size = max(cell_size / _GRID_REFINEMENT_FACTOR, _MIN_CELL_SIZE_M)
            points_df = materialize(
                points_df.join(
                    broadcast_if_small(
                        dense_cells_df, row_count // _MAX_CANDIDATES_PER_CELL
                    ),
                    "cell",
                )
                .filter(col("station_id") >= col("next_id"))
                .select("station_id", *AXES, col("cell").alias("parent"))
                .withColumn("cell", _cell(cell_size))
            )
            probes_df, probe_count = materialize_with_count(
                self._follow(probes_df, points_df, nearest_df)
            )
            if not probe_count:
                return nearest_df

    def _distance(self, offsets: Sequence[Column]) -> Column:
        return greatest(great_circle_metres(offsets), lit(self.near_enough_m))

    def _improve(
        self, nearest_df: DataFrame | None, candidates_df: DataFrame
    ) -> DataFrame:
        distance = self._distance([col(axis) - col("origin")[axis] for axis in AXES])
        matches_df = (
            candidates_df.filter(col("station_id") != col("probe_id"))
            .select(*self.owner, distance.alias("distance_m"), "station_id")
            .filter(col("distance_m") <= self.radius_m)
        )
        if nearest_df is not None:
            matches_df = matches_df.unionByName(nearest_df.drop("position"))
        order_by = ["distance_m", "station_id"]
        return materialize(
            top_n_per_group(matches_df, self.owner, order_by, self.count)
        )

    def _follow(
        self, probes_df: DataFrame, points_df: DataFrame, nearest_df: DataFrame
    ) -> DataFrame:
        """Expand probes into subcells, pruning those that can't beat the current k-th neighbour."""
        bounding_boxes_df = points_df.groupBy("parent", "cell").agg(
            F.min("station_id").alias("station_id"),
            struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        )
        kth_nearest_df = nearest_df.filter(col("position") == self.count).select(
            *self.owner, struct("distance_m", "station_id").alias("to_beat")
        )
        origin, low, high, threshold = map(col, ("origin", "low", "high", "to_beat"))
        min_distance = self._distance(
            [
                _distance_to_interval(origin[axis], low[axis], high[axis])
                for axis in AXES
            ]
        )
        lower_bound = struct(min_distance.alias("distance_m"), "station_id")
        return (
            probes_df.withColumnRenamed("cell", "parent")
            .join(kth_nearest_df, list(self.owner), "left")
            .join(materialise_lookup(bounding_boxes_df), "parent")
            .filter(
                (min_distance <= self.radius_m)
                & (threshold.isNull() | (lower_bound < threshold))
            )
            .select(*probes_df.columns)
        )
