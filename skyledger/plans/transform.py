"""Transform job: clean, enrich and aggregate raw daily records for CSV or warehouse output."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, StructField, StructType

from skyledger.functions.weather import finite_measures
from skyledger.operators.cleaning import clean, normalise_names
from skyledger.operators.enrichment import enrich
from skyledger.operators.frames import cached, run_concurrently, sort_summary
from skyledger.operators.skew import HotKeys
from skyledger.operators.summaries import FILE_SUMMARISER
from skyledger.plans.workspace import Workspace
from skyledger.schemas import (
    ENRICHED_DAYS,
    MONTHLY_SUMMARY,
    SEASONAL_SUMMARY,
    STATION_KEY,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)
from skyledger.sinks.files import write_csv
from skyledger.sinks.warehouse import LoadTarget, Warehouse
from skyledger.sources.tables import read_csv

log = logging.getLogger(__name__)

DAILY_TABLE = "raw.daily_weather"
MONTHLY_TABLE = "analytics.monthly_summary"
SEASONAL_TABLE = "analytics.seasonal_summary"


class TransformOutputs(NamedTuple):
    """The three outputs of the transform."""

    daily: DataFrame
    monthly: DataFrame
    seasonal: DataFrame


# Destinations and schema of each output, in `TransformOutputs` field order.
_FOLDERS = ("processed/daily", "processed/monthly", "processed/seasonal")
_TABLES = (DAILY_TABLE, MONTHLY_TABLE, SEASONAL_TABLE)
_SCHEMAS = (ENRICHED_DAYS, MONTHLY_SUMMARY, SEASONAL_SUMMARY)


@dataclass(frozen=True)
class CleaningReport:
    """Counts of rows kept, exact duplicates removed and nulls imputed with medians."""

    rows_kept: int
    rows_removed: int
    nulls_filled: int


@contextmanager
def cached_transform(
    raw: DataFrame, most_station_rows: int | None = None
) -> Iterator[tuple[TransformOutputs, CleaningReport]]:
    """Eagerly clean and enrich raw records, then yield the outputs and a cleaning report.

    The daily DataFrame is cached until the context exits, so cleaning runs once for all three
    outputs. Passing `most_station_rows`, the largest station's row count, saves a scan of `raw`.
    """
    observation = Observation()
    hot_keys = HotKeys.find(normalise_names(raw), STATION_KEY, most_station_rows)
    cleaned_df = clean(raw, hot_keys=hot_keys, observation=observation)
    with cached(enrich(cleaned_df).select(*ENRICHED_DAYS.names)) as daily_df:
        report = CleaningReport(daily_df.count(), **observation.get)
        log.info("transform: %s", report)
        yield TransformOutputs(
            daily_df,
            FILE_SUMMARISER.by_month(daily_df),
            FILE_SUMMARISER.by_season(daily_df),
        ), report


def transform_to_files(raw: DataFrame, workspace: Workspace) -> CleaningReport:
    """Transform raw daily records and overwrite the processed CSV files."""
    with cached_transform(raw) as (outputs, report):
        write_processed(outputs, workspace)
    return report


def write_processed(outputs: TransformOutputs, workspace: Workspace) -> None:
    """Overwrite the daily, monthly and seasonal processed CSV files."""
    sorted_dfs = (
        outputs.daily.sortWithinPartitions(*STATION_DAY_KEY),
        sort_summary(outputs.monthly, *STATION_MONTH_KEY),
        sort_summary(outputs.seasonal, *STATION_KEY, "season"),
    )
    folders = map(workspace.folder, _FOLDERS)
    run_concurrently(
        workspace.spark,
        [partial(write_csv, *args) for args in zip(sorted_dfs, folders)],
    )


def read_processed(workspace: Workspace) -> TransformOutputs:
    """Read the three processed CSV folders with their declared schemas."""
    folders = map(workspace.folder, _FOLDERS)
    return TransformOutputs(
        *(read_csv(workspace.spark, *source) for source in zip(folders, _SCHEMAS))
    )


def create_tables(warehouse: Warehouse) -> None:
    """Create the three target tables if missing, with upper-case column names and string dates."""
    for table, schema in zip(_TABLES, _SCHEMAS):
        data_types = (
            StringType() if f.dataType == DateType() else f.dataType for f in schema
        )
        fields = [
            StructField(name.upper(), data_type)
            for name, data_type in zip(schema.names, data_types)
        ]
        warehouse.create_table(table, StructType(fields))


def load_daily(daily_df: DataFrame, target: LoadTarget) -> int:
    """Overwrite the daily table, casting dates to strings and nulling non-finite measures."""
    date_cast = {"date": col("date").cast("string")}
    return target.load(DAILY_TABLE, daily_df.withColumns(finite_measures() | date_cast))


def load_tables(outputs: TransformOutputs, target: LoadTarget) -> dict[str, int]:
    """Overwrite the daily, monthly and seasonal tables, in that order.

    Returns the number of rows loaded per table. If a load fails, the error propagates and that
    table and all later ones keep their existing rows.
    """
    return {
        DAILY_TABLE: load_daily(outputs.daily, target),
        MONTHLY_TABLE: target.load(MONTHLY_TABLE, outputs.monthly),
        SEASONAL_TABLE: target.load(SEASONAL_TABLE, outputs.seasonal),
    }


def transform_and_load(
    raw: DataFrame, *targets: LoadTarget, most_station_rows: int | None = None
) -> list[dict[str, int]]:
    """Transform raw records once, load every target and return each one's row counts by table."""
    with cached_transform(raw, most_station_rows) as (outputs, _):
        return [load_tables(outputs, target) for target in targets]
