"""Ingestion jobs that accept valid input and quarantine the rest with a rejection reason."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.operators.enrichment import convert_sunshine
from skyledger.operators.frames import cached, run_concurrently
from skyledger.operators.skew import materialise_lookup
from skyledger.plans.transform import TransformOutputs, cached_transform
from skyledger.quality.screening import with_rejection_reasons
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.csv_files import extract_valid_days, validate_files, parse_lines

log = logging.getLogger(__name__)

INGESTED_DAYS = "raw.ingested_days"
ACCEPTED_DAYS = "raw.accepted_days"
QUARANTINED_FILES = "quarantine.csv_files"
QUARANTINED_DAYS = "quarantine.days"


@contextmanager
def cached_valid_days(files: DataFrame, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Quarantine invalid CSV files in full and yield the daily rows of the valid files.

    The files are parsed once and cached until the context exits.
    """
    with cached(parse_lines(files)) as lines_df:
        validation_df = validate_files(lines_df).select(
            "station_id", col("verdict").alias("reason")
        )
        failures_df = materialise_lookup(validation_df.filter(col("reason") != "ok"))
        rejected_df = failures_df.join(
            files.select("station_id", "content"), "station_id"
        )
        log.info(
            "quarantined %d files",
            warehouse.publish_table(QUARANTINED_FILES, rejected_df),
        )
        yield extract_valid_days(lines_df, warehouse.read(QUARANTINED_FILES))


@contextmanager
def transformed_files(
    files: DataFrame, warehouse: Warehouse
) -> Iterator[TransformOutputs]:
    """Quarantine invalid CSV files and yield the transform outputs for the valid files.

    The parsed files are unpersisted as soon as the cleaned daily rows are cached.
    """
    with ExitStack() as stack:
        with cached_valid_days(files, warehouse) as raw_df:
            outputs, _ = stack.enter_context(cached_transform(raw_df))
        yield outputs


def ingest_files(files: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the typed raw table with rows from the valid CSV files. Return the row count."""
    with cached_valid_days(files, warehouse) as days_df:
        return warehouse.publish_table(INGESTED_DAYS, convert_sunshine(days_df))


def quarantine_implausible_days(
    raw_df: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Write each raw row to the accepted or the quarantine table. Return their row counts."""
    validated_df = with_rejection_reasons(raw_df)
    is_valid = col("reasons") == ""
    outputs = {
        ACCEPTED_DAYS: validated_df.filter(is_valid).drop("reasons"),
        QUARANTINED_DAYS: validated_df.filter(~is_valid),
    }
    writes = [
        partial(warehouse.publish_table, table, df) for table, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(warehouse.spark, writes)))
