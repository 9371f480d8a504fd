"""The warehouse's staging and intermediate daily models, between the raw table and the marts.

Neither deduplicates nor imputes, so that downstream checks can detect data quality issues.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.conventions import WAREHOUSE_CONVENTIONS
from skyledger.functions.numeric import finite_or_null_sql
from skyledger.operators.summaries import MART_SUMMARISER
from skyledger.schemas import (
    RAIN,
    STATION_KEY,
    SUNSHINE,
    TEMP_MAX,
    TEMP_MEAN,
    TEMP_MIN,
    WIND,
)


@dataclass(frozen=True)
class DailyModel:
    """A SQL filter and projection that can define a view or be applied to a DataFrame."""

    columns: Mapping[str, str]
    condition: str = "true"

    def apply(
        self, source_df: DataFrame, keys: Sequence[str] = STATION_KEY
    ) -> DataFrame:
        """Apply the model to `source_df`, passing the `keys` columns through."""
        return source_df.filter(self.condition).selectExpr(*self._select_list(keys))

    def view_sql(self, source: str, keys: Sequence[str] = STATION_KEY) -> str:
        """Return the model as a query over the table or view `source`."""
        return f"SELECT {', '.join(self._select_list(keys))} FROM {source} WHERE {self.condition}"

    def _select_list(self, keys: Sequence[str]) -> list[str]:
        columns = {key: key for key in keys} | dict(self.columns)
        return [f"{expression} AS {name}" for name, expression in columns.items()]


# Maps each raw measure to its warehouse column name.
SHORT_NAMES = {
    TEMP_MAX: "temp_max",
    TEMP_MIN: "temp_min",
    TEMP_MEAN: "temp_mean",
    RAIN: RAIN,
    WIND: "wind_speed_max",
    SUNSHINE: SUNSHINE,
}

STAGING = DailyModel(
    {
        # The raw table is loaded with dates as strings.
        "date": "CAST(date AS DATE)",
        **{
            alias: finite_or_null_sql(measure) for measure, alias in SHORT_NAMES.items()
        },
        "temp_mean_clean": f"coalesce({finite_or_null_sql(TEMP_MEAN)}, 0D)",
        "precipitation_clean": f"coalesce({finite_or_null_sql(RAIN)}, 0D)",
    },
    condition="date IS NOT NULL",
)

_ATTRIBUTES = WAREHOUSE_CONVENTIONS.day_attributes_sql(
    "date", "temp_max", "temp_min", "precipitation_clean"
)
# Output column order of the intermediate model: staging columns, then derived attributes.
_INTERMEDIATE_COLUMNS = (
    *("date", "temp_max", "temp_min", "temp_mean", RAIN, "precipitation_clean"),
    *("wind_speed_max", SUNSHINE),
    *(
        "year",
        "month",
        "day",
        "weekday",
        "month_name",
        "season",
        "temp_range",
        "rain_category",
    ),
)
INTERMEDIATE = DailyModel(
    {name: _ATTRIBUTES.get(name, name) for name in _INTERMEDIATE_COLUMNS}
)


def apply_daily_models(
    raw_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Apply the staging and intermediate models to raw daily records without publishing them."""
    return INTERMEDIATE.apply(STAGING.apply(raw_df, keys), keys)


def monthly_mart(raw_df: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute the monthly mart rows from raw daily records."""
    return MART_SUMMARISER.by_month(apply_daily_models(raw_df, keys), keys)
