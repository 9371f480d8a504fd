"""Extract, transform and load in one run."""

import logging
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from skyledger.plans.extract import Extraction, ExtractReport, read_raw_csv
from skyledger.plans.transform import (
    CleaningReport,
    create_tables,
    load_tables,
    cached_transform,
)
from skyledger.plans.workspace import Workspace
from skyledger.sinks.warehouse import LoadTarget

log = logging.getLogger(__name__)


class PhaseFailed(Exception):
    """Raised when a run fails in `phase`. The original error is chained as the cause."""

    def __init__(self, phase: str):
        super().__init__(f"the run stopped in phase '{phase}'")
        self.phase = phase


@dataclass(frozen=True)
class EtlReport:
    """Per-phase results and elapsed time of an ETL run."""

    extract: ExtractReport
    cleaning: CleaningReport
    rows_loaded: dict[str, int]
    elapsed_seconds: float


def run_etl(
    extraction: Extraction,
    workspace: Workspace,
    run_date: date,
    target: LoadTarget | None = None,
) -> EtlReport:
    """Fetch all history up to the day before `run_date` and refresh the three output tables.

    Loads into `target`, where the tables must already exist, or by default the workspace's warehouse.

    Raises:
        PhaseFailed: For the first phase that fails. Later phases do not start.
    """
    start_time = time.monotonic()
    with _phase("extract"):
        extract_report = extraction.run(workspace, run_date)
    with ExitStack() as stack:
        with _phase("transform"):
            transform = cached_transform(
                read_raw_csv(workspace), extract_report.most_station_rows
            )
            outputs, cleaning_report = stack.enter_context(transform)
        with _phase("load"):
            if target is None:
                create_tables(workspace.warehouse)
            rows_loaded = load_tables(outputs, target or workspace.warehouse)
    report = EtlReport(
        extract_report, cleaning_report, rows_loaded, time.monotonic() - start_time
    )
    log.info("loaded %s in %.1f s", report.rows_loaded, report.elapsed_seconds)
    return report


@contextmanager
def _phase(name: str) -> Iterator[None]:
    log.info("phase '%s' starts", name)
    try:
        yield
    except Exception as error:
        raise PhaseFailed(name) from error
