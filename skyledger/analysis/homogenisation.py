"""Detect and correct level shifts in station temperatures, such as those caused by a relocation.

Nearby stations have similar weather, so their daily difference is a constant plus an annual cycle
unless one of them has changed. Each pair's difference series is searched for changepoints. A
changepoint in one pair could come from either station, so it is attributed to a station only if a
majority of its pairs, and at least two, show it at about the same time.

The pairwise comparison follows Menne and Williams, "Homogenization of Temperature Series via
Pairwise Comparisons", Journal of Climate 22 (2009).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.calendar import DAYS_PER_YEAR
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.numeric import array_sum
from skyledger.operators.neighbours import (
    BLOCK_DAYS,
    from_blocks,
    align_neighbour_blocks,
    to_blocks,
)
from skyledger.operators.proximity import nearest_neighbours
from skyledger.operators.skew import repartition_by_row_count
from skyledger.schemas import STATION_KEY, STATION_DAY_KEY
from skyledger.storage import materialize

_MIN_SUPPORTING_NEIGHBOURS = 2
# Clip differences to within this distance of their fitted values to limit the effect of outliers.
_CLIP_DEGREES = 3.0
_SHIFT_TYPE = pa.struct(
    {"shift_date": pa.date32(), "shift": pa.float64(), "witnesses": pa.int32()}
)
_RESULT_SCHEMA = pa.schema(
    {"station_id": pa.int64(), "pairs": pa.int32(), "shifts": pa.list_(_SHIFT_TYPE)}
)


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Parameters for level shift detection.

    Attributes:
        neighbours: Number of nearest neighbours to pair each station with.
        min_shared_days: Overlapping days a pair needs to distinguish a step from its annual cycle.
        min_days: Overlapping days a pair needs on each side of a step.
        min_degrees: Minimum step size in degrees.
        min_score: Minimum step size in standard errors.
        tolerance_days: Maximum difference between two pairs' dates for the same step.
    """

    neighbours: int = 7
    min_shared_days: int = 365
    min_days: int = 30
    min_degrees: float = 0.6
    min_score: float = 6.0
    tolerance_days: int = 14

    def find(
        self, days: np.ndarray, differences: np.ndarray
    ) -> list[tuple[int, float, int]]:
        """Return each shift's first day, size and number of supporting pairs.

        `days` holds ascending day numbers. `differences` has one row per day and one column per
        neighbour, containing the station's temperature minus the neighbour's, or NaN.
        """
        testable_ranges, steps = [], []
        for pair_diffs in differences.T:
            is_shared = np.isfinite(pair_diffs)
            if is_shared.sum() >= self.min_shared_days:
                testable_ranges.append(days[is_shared][[self.min_days, -self.min_days]])
                steps += self._steps_of_pair(days[is_shared], pair_diffs[is_shared])

        shifts = []
        while steps:
            cluster = max(
                ([s for s in steps if self._alike(s, step)] for step in steps), key=len
            )
            steps = [step for step in steps if step not in cluster]
            day, size = np.median(cluster, axis=0)
            eligible_pair_count = sum(
                first <= day <= last for first, last in testable_ranges
            )
            if len(cluster) >= max(
                eligible_pair_count // 2 + 1, _MIN_SUPPORTING_NEIGHBOURS
            ):
                shifts.append((int(day), float(size), len(cluster)))
        return sorted(shifts)

    def _alike(self, a: tuple[int, float], b: tuple[int, float]) -> bool:
        return abs(a[0] - b[0]) <= self.tolerance_days and (a[1] > 0) == (b[1] > 0)

    def _steps_of_pair(
        self, days: np.ndarray, differences: np.ndarray
    ) -> list[tuple[int, float]]:
        """Fit an intercept and annual cycle, then greedily add the best-fitting step terms."""
        angles = np.outer(days, [1, 2]) * (2 * np.pi / DAYS_PER_YEAR)
        design = np.c_[np.ones(len(days)), np.cos(angles), np.sin(angles)]
        indices = np.arange(len(days))
        is_candidate = (indices >= self.min_days) & (
            indices <= len(days) - self.min_days
        )
        starts = []
        while True:
            basis, r_factor = np.linalg.qr(design)
            fitted = basis @ (basis.T @ differences)
            clipped = differences.clip(fitted - _CLIP_DEGREES, fitted + _CLIP_DEGREES)
            start = self._best_step(
                basis, clipped - basis @ (basis.T @ clipped), is_candidate
            )
            if start is None:
                break
            starts.append(start)
            design = np.c_[design, indices >= start]
            is_candidate &= np.abs(indices - start) >= self.min_days
        sizes = np.linalg.lstsq(r_factor, basis.T @ clipped)[0][
            design.shape[1] - len(starts) :
        ]
        return [
            step
            for step in zip(days[starts], sizes)
            if abs(step[1]) >= self.min_degrees
        ]

    def _best_step(
        self, basis: np.ndarray, residuals: np.ndarray, is_candidate: np.ndarray
    ) -> int | None:
        """Return the index of the best candidate step, or None if it is below the thresholds.

        Scoring is vectorised over all rows and controls for the terms already fitted. Only half of
        `min_degrees` is required here, because a step looks smaller until the others are fitted.
        """
        suffix_sums = np.c_[residuals, np.ones(len(basis)), basis][::-1].cumsum(axis=0)[
            ::-1
        ]
        weights = np.maximum(
            suffix_sums[:, 1] - (suffix_sums[:, 2:] ** 2).sum(axis=1), 1
        )
        sizes = np.abs(suffix_sums[:, 0]) / weights
        scores = np.where(is_candidate, sizes * np.sqrt(weights), 0)
        best_index = int(scores.argmax())
        is_significant = scores[best_index] > self.min_score * residuals.std()
        return (
            best_index
            if is_significant and sizes[best_index] >= self.min_degrees / 2
            else None
        )


def find_shifts(
    days: DataFrame,
    stations: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Return each shift's `shift_date` (the first day at the new level), `shift` and `witnesses`.

    `witnesses` is the number of supporting pairs. `days` must have one non-null `temperature` per
    station-day.
    """
    station_shifts = _detect_station_shifts(
        to_blocks(days, "temperature"), stations, config
    )
    return station_shifts.select(*STATION_KEY, inline("shifts"))


def homogenise(
    days: DataFrame,
    stations: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Adjust each station's historical temperatures to its current level.

    Every day is returned, with `adjustment` (the sum of the later shifts), `adjusted_temperature`,
    and `next_shift_date`, which is null on and after a station's last shift.

    `status` is 'shifted' or 'clean' for a station that was tested against `pairs_tested`
    neighbours. Other stations are left unadjusted, and `status` gives the reason: 'unlisted' (not
    in `stations`), 'no_position' (no valid coordinates), 'too_short' (insufficient history) or
    'isolated' (fewer than two usable pairs).
    """
    blocks = to_blocks(days, "temperature")
    station_shifts = _detect_station_shifts(blocks, stations, config)
    joined = repartition_by_row_count(blocks, STATION_KEY, blocks.count()).join(
        station_shifts, "station_id", "left"
    )
    adjustment = zeroifnull(array_sum(col("later.shift")))
    return (
        from_blocks(joined, "temperature")
        .withColumn(
            "later", F.filter("shifts", lambda shift: shift["shift_date"] > col("date"))
        )
        .select(
            *STATION_DAY_KEY,
            "temperature",
            adjustment.alias("adjustment"),
            (col("temperature") + adjustment).alias("adjusted_temperature"),
            get("later.shift_date", 0).alias("next_shift_date"),
            "status",
            "pairs_tested",
        )
    )


def _detect_station_shifts(
    blocks: DataFrame, stations: DataFrame, config: ShiftDetectionConfig
) -> DataFrame:
    """Return `status`, `pairs_tested` and date-ordered `shifts` for each station with data."""

    def detect_shifts(group: pa.Table) -> pa.Table:
        """Detect one station's shifts. The group holds a few series, bounded by the date range."""
        days, values = _as_matrix(group)
        differences = values[:, :1] - values[:, 1:]
        result = {
            "station_id": group["station_id"][0].as_py(),
            "pairs": int(
                (np.isfinite(differences).sum(axis=0) >= config.min_shared_days).sum()
            ),
            "shifts": config.find(days, differences),
        }
        return pa.Table.from_pylist([result], _RESULT_SCHEMA)

    skip_reason = (
        when(isnull("listed"), "unlisted")
        .when(~has_valid_coordinates(), "no_position")
        .when(col("day_count") < config.min_shared_days, "too_short")
    )
    station_summary = materialize(
        blocks.groupBy(*STATION_KEY)
        .agg(F.sum("day_count").alias("day_count"))
        .join(stations.withColumn("listed", lit(True)), "station_id", "left")
        .withColumn("obstacle", skip_reason)
    )
    neighbours = nearest_neighbours(
        station_summary.where(isnull("obstacle")), config.neighbours
    )
    grouped_blocks = align_neighbour_blocks(blocks, neighbours).groupBy(*STATION_KEY)
    results = grouped_blocks.applyInArrow(
        detect_shifts, from_arrow_schema(_RESULT_SCHEMA)
    )

    pair_count = zeroifnull("pairs")
    detection_status = when(pair_count < _MIN_SUPPORTING_NEIGHBOURS, "isolated").when(
        F.size("shifts") > 0, "shifted"
    )
    status = coalesce("obstacle", detection_status, lit("clean"))
    return station_summary.join(results, "station_id", "left").select(
        *STATION_KEY, status.alias("status"), pair_count.alias("pairs_tested"), "shifts"
    )


def _as_matrix(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a station's sorted day numbers and a value matrix with one row per day.

    Column 0 holds the station's own values and the remaining columns hold its neighbours'.
    """
    block_starts, block_indices = np.unique(
        blocks["block"].to_numpy(), return_inverse=True
    )
    positions = blocks["position"].to_numpy()
    flat_values = (
        blocks["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    values = np.full((len(block_starts), BLOCK_DAYS, positions.max() + 1), np.nan)
    values[block_indices, :, positions] = flat_values.reshape(-1, BLOCK_DAYS)
    is_present = np.isfinite(values[:, :, 0])
    return (block_starts[:, None] + np.arange(BLOCK_DAYS))[is_present], values[
        is_present
    ]
