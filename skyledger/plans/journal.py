"""A durable log of a run's task attempts and their outcomes."""

from datetime import date

from pyspark.sql import SparkSession

from skyledger import storage

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
_END = "ended"


class RunJournal:
    """A journal that resumes the open run for `run_date`, or starts a new run if none is open.

    Each entry is a separate file named `<run date>/<run>/<task>.<attempt>.<outcome>`. The journal
    is append-only, so it remains readable after a crash at any point.
    """

    def __init__(self, spark: SparkSession, folder: str, run_date: date):
        self._spark = spark
        runs_folder = f"{folder}/{run_date.isoformat()}"
        run_number = max(
            map(int, filter(str.isdigit, storage.list_names(spark, runs_folder))),
            default=1,
        )
        if storage.exists(spark, f"{runs_folder}/{run_number}/{_END}"):
            run_number += 1
        self._folder = f"{runs_folder}/{run_number}"

    def count(self, task: str, outcome: str) -> int:
        """Count a task's attempts with the given outcome. `STARTED` counts every attempt."""
        entries = (
            name.split(".") for name in storage.list_names(self._spark, self._folder)
        )
        return sum(entry[0] == task and entry[-1] == outcome for entry in entries)

    def record(self, task: str, attempt: int, outcome: str, detail: str = "") -> None:
        """Add an entry. Fails if it already exists, for example when two runs overlap."""
        storage.write_text_file(
            self._spark, f"{self._folder}/{task}.{attempt}.{outcome}", detail
        )

    def end(self, outcome: str) -> None:
        """Close the run, so that the next one for this date starts from the beginning."""
        storage.write_text_file(self._spark, f"{self._folder}/{_END}", outcome)
