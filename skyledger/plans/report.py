"""Analysis job: build the source tables for the five charts from the processed files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.analysis import charts
from skyledger.operators.frames import cached, run_concurrently, union_all
from skyledger.operators.skew import HotKeys
from skyledger.plans.transform import read_processed
from skyledger.plans.workspace import Workspace
from skyledger.schemas import STATION_KEY
from skyledger.sinks.files import write_parquet

CHARTS = "charts"

# Maps each overview series to its (chart table, label column, value column).
_OVERVIEW = {
    "month_mean": ("months", "month", "mean_temperature"),
    "year_rain": ("years", "year", "precipitation_total"),
    "rain_days": ("rain_classes", "rain_category", "day_count"),
    "season_q1": ("season_boxes", "season", "q1"),
    "season_median": ("season_boxes", "season", "q2"),
    "season_q3": ("season_boxes", "season", "q3"),
}


def write_chart_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Write each chart table under `charts/` and return the written tables by name.

    Reading a table's files in filename order yields rows sorted by station, then by plot order.
    """
    processed = read_processed(workspace)
    hot_keys = HotKeys.find(processed.daily, STATION_KEY)
    with cached(
        charts.with_season_quartiles(processed.daily, hot_keys=hot_keys)
    ) as daily_df:
        table_specs = {
            "daily_series": (
                charts.temperature_series(daily_df, hot_keys=hot_keys),
                "position",
            ),
            "months": (charts.climatology(daily_df), "month"),
            "years": (charts.rainfall_by_year(daily_df), "year"),
            "rain_classes": (charts.rain_class_counts(daily_df), "position"),
            "season_boxes": (charts.season_boxes(daily_df), "season_order"),
            "season_outliers": (charts.season_outliers(daily_df), "date"),
            "latest_months": (charts.latest_months(processed.monthly), "position"),
            "seasons": (processed.seasonal, "season"),
        }
        write_tasks = [
            partial(_write_table, workspace, name, *spec)
            for name, spec in table_specs.items()
        ]
        return dict(zip(table_specs, run_concurrently(workspace.spark, write_tasks)))


def _write_table(
    workspace: Workspace, name: str, rows: DataFrame, order: str
) -> DataFrame:
    folder = workspace.folder(f"{CHARTS}/{name}")
    tiebreakers = [
        column for column in rows.columns if column not in (*STATION_KEY, order)
    ]
    write_parquet(rows.orderBy(*STATION_KEY, order, *tiebreakers), folder)
    return workspace.spark.read.schema(rows.schema).parquet(folder)


def build_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the bar chart and quartile series in long format: station, `chart`, `label`, `value`."""
    return union_all(
        tables[table_name].select(
            *STATION_KEY,
            lit(chart).alias("chart"),
            col(label_col).cast("string").alias("label"),
            col(value_col).cast("double").alias("value"),
        )
        for chart, (table_name, label_col, value_col) in _OVERVIEW.items()
    )
