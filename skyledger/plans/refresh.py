"""Daily refresh pipeline: extract, transform and load, build models, run data quality checks.

Each run is a full refresh. This picks up the archive's corrections to historical data, and accounts
for new data shifting the medians used to impute older missing values.
"""

import logging
import time
import traceback
from collections.abc import Callable
from datetime import date

from skyledger.plans.etl import PhaseFailed
from skyledger.plans.extract import Extraction, ExtractReport, read_raw_csv
from skyledger.plans.journal import FAILED, STARTED, SUCCEEDED, RunJournal
from skyledger.plans.models import (
    register_existing_models,
    build_models,
    check_models,
    last_checks_passed,
)
from skyledger.plans.transform import create_tables, transform_and_load
from skyledger.plans.workspace import Workspace
from skyledger.sinks.warehouse import LoadTarget

log = logging.getLogger(__name__)

JOURNAL = "journal"
_ATTEMPTS = 2


def refresh(
    extraction: Extraction,
    workspace: Workspace,
    run_date: date,
    retry_delay_seconds: float = 0,
    target: LoadTarget | None = None,
) -> bool:
    """Run the four tasks in order and return whether all checks passed.

    An interrupted run for the same date is resumed, skipping completed tasks. A failed or
    interrupted task is retried once. If given, `target` is loaded in addition to the workspace
    warehouse, where the models are built.

    Raises:
        PhaseFailed: If a task also fails on retry, which aborts the run.
    """
    warehouse = workspace.warehouse
    targets = [warehouse, target] if target else [warehouse]
    max_station_rows = None

    def extract() -> ExtractReport:
        nonlocal max_station_rows
        report = extraction.run(workspace, run_date)
        max_station_rows = report.most_station_rows
        return report

    def load() -> list[dict[str, int]]:
        raw = read_raw_csv(workspace)
        return transform_and_load(raw, *targets, most_station_rows=max_station_rows)

    def run_checks() -> None:
        register_existing_models(warehouse)
        check_models(warehouse)

    tasks = {
        "extract": extract,
        "transform_and_load": load,
        "build_models": lambda: build_models(warehouse),
        "check_models": run_checks,
    }
    journal = RunJournal(workspace.spark, workspace.folder(JOURNAL), run_date)
    create_tables(warehouse)
    for name, task in tasks.items():
        _run_task_with_retries(journal, name, task, retry_delay_seconds)
    journal.end(SUCCEEDED)
    return last_checks_passed(warehouse)


def _run_task_with_retries(
    journal: RunJournal, name: str, task: Callable[[], object], delay_seconds: float
) -> None:
    if journal.count(name, SUCCEEDED):
        log.info("task '%s' was finished before the restart", name)
        return
    last_error = None
    for attempt in range(journal.count(name, STARTED) + 1, _ATTEMPTS + 1):
        if last_error:
            time.sleep(delay_seconds)
        journal.record(name, attempt, STARTED)
        try:
            result = task()
        except Exception as exc:
            last_error = exc
            log.warning("attempt %d at task '%s' failed: %s", attempt, name, exc)
            journal.record(name, attempt, FAILED, traceback.format_exc())
        else:
            journal.record(name, attempt, SUCCEEDED, str(result or ""))
            return
    journal.end(FAILED)
    raise PhaseFailed(name) from last_error
