"""Monthly and seasonal summaries of daily rows, using file or warehouse conventions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.functions.conventions import (
    FILE_CONVENTIONS,
    WAREHOUSE_CONVENTIONS,
    Conventions,
)
from skyledger.functions.numeric import thousandths_sql
from skyledger.schemas import RAIN, STATION_KEY, SUNSHINE, TEMP_MAX, TEMP_MEAN, TEMP_MIN


@dataclass(frozen=True)
class Summariser:
    """Aggregates daily rows, reading their measures from the configured columns.

    The metrics are `temp_media` (mean of the daily means), `temp_max`, `temp_min`,
    `precipitacion_total` (0 if all null), `dias_con_lluvia` (rows with any rain) and, by month,
    `horas_sol_media` (mean sunshine). They ignore nulls and are rounded to two decimals. Each row
    is weighted by `weight`, which is a column name or a numeric literal.
    """

    conventions: Conventions
    mean: str
    high: str
    low: str
    rain: str
    weight: str = "1L"

    def by_month(
        self,
        days_df: DataFrame,
        keys: Sequence[str] = STATION_KEY,
        with_row_count: bool = False,
    ) -> DataFrame:
        """Aggregate by `keys`, year and month, excluding rows with a null date."""
        group_cols = [*keys, "year", "month"]
        return self._totals(
            days_df.filter(col("date").isNotNull()), group_cols
        ).selectExpr(
            *group_cols,
            f"{self.conventions.month_name_sql('month')} AS month_name",
            *self._shared_figures(),
            f"{self.conventions.two_decimals_sql('sun_sum', 'sun_count')} AS horas_sol_media",
            *(["row_count"] if with_row_count else []),
        )

    def by_season(
        self, days_df: DataFrame, keys: Sequence[str] = STATION_KEY
    ) -> DataFrame:
        """Aggregate by `keys` and season across all years."""
        group_cols = [*keys, "season"]
        return self._totals(days_df, group_cols).selectExpr(
            *group_cols, *self._shared_figures()
        )

    def _totals(self, days_df: DataFrame, group_cols: list[str]) -> DataFrame:
        def weighted_sum(column: str) -> Column:
            return expr(f"sum({thousandths_sql(column)} * {self.weight})")

        def weighted_count(condition: str) -> Column:
            return expr(f"sum(IF({condition}, {self.weight}, 0L))")

        return days_df.groupBy(*group_cols).agg(
            weighted_count("true").alias("row_count"),
            weighted_sum(self.mean).alias("mean_sum"),
            weighted_count(f"{self.mean} IS NOT NULL").alias("mean_count"),
            F.max(self.high).alias("highest"),
            F.min(self.low).alias("lowest"),
            weighted_sum(self.rain).alias("rain_sum"),
            weighted_count(f"{self.rain} > 0").alias("rainy_count"),
            weighted_sum(SUNSHINE).alias("sun_sum"),
            weighted_count(f"{SUNSHINE} IS NOT NULL").alias("sun_count"),
        )

    def _shared_figures(self) -> list[str]:
        two_decimals = self.conventions.two_decimals_sql
        return [
            f"{two_decimals('mean_sum', 'mean_count')} AS temp_media",
            f"{two_decimals(thousandths_sql('highest'))} AS temp_max",
            f"{two_decimals(thousandths_sql('lowest'))} AS temp_min",
            f"{two_decimals('coalesce(rain_sum, 0D)')} AS precipitacion_total",
            "rainy_count AS dias_con_lluvia",
        ]


# For the output of `enrichment.enrich`.
FILE_SUMMARISER = Summariser(
    FILE_CONVENTIONS, mean=TEMP_MEAN, high=TEMP_MAX, low=TEMP_MIN, rain=RAIN
)
# For the rows of `models.INTERMEDIATE`.
MART_SUMMARISER = Summariser(
    WAREHOUSE_CONVENTIONS,
    mean="temp_mean",
    high="temp_max",
    low="temp_min",
    rain="precipitation_clean",
)
