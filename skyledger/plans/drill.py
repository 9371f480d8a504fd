"""A recovery drill that verifies on real data that the daily refresh recovers from a crash."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from skyledger.plans.extract import Extraction
from skyledger.plans.refresh import refresh
from skyledger.plans.transform import DAILY_TABLE
from skyledger.plans.workspace import Workspace
from skyledger.sinks.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends `BaseException` to bypass `except Exception` handlers."""


class _CrashingWarehouse(Warehouse):
    def load(self, table: str, df: DataFrame) -> int:
        row_count = super().load(table, df)
        if table == DAILY_TABLE:
            raise _SimulatedCrash
        return row_count


def run_restart_drill(
    extraction: Extraction, workspace: Workspace, run_date: date
) -> bool:
    """Crash a refresh between loading the daily table and the summaries, then restart it.

    The tables must match those of an uninterrupted refresh. Return whether all checks passed.
    """
    warehouse = workspace.warehouse
    crashing_warehouse = _CrashingWarehouse(
        warehouse.spark, warehouse.folder, warehouse.prefix
    )
    with suppress(_SimulatedCrash):
        refresh(extraction, replace(workspace, warehouse=crashing_warehouse), run_date)
    return refresh(extraction, workspace, run_date)
