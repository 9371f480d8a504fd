"""Jobs that build and validate the warehouse's layered models over the raw daily table."""

import logging
from functools import partial

from pyspark.sql.types import StructType

from skyledger.operators.frames import literal_table, run_concurrently
from skyledger.operators.models import INTERMEDIATE, STAGING
from skyledger.operators.summaries import MART_SUMMARISER
from skyledger.plans.transform import DAILY_TABLE
from skyledger.quality.model_checks import build_check_report
from skyledger.schemas import RAW_DAYS
from skyledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "staging.daily_weather"
INTERMEDIATE_VIEW = "intermediate.daily_weather"
MONTHLY_MART = "analytics.monthly_mart"
SEASONAL_MART = "analytics.seasonal_mart"
CHECK_RESULTS = "quality.check_results"
CHECK_VERDICT = "quality.verdict"

MODELS = {
    "staging": STAGING_VIEW,
    "intermediate": INTERMEDIATE_VIEW,
    "monthly_mart": MONTHLY_MART,
    "seasonal_mart": SEASONAL_MART,
}
_MART_SUMMARIES = {
    MONTHLY_MART: MART_SUMMARISER.by_month,
    SEASONAL_MART: MART_SUMMARISER.by_season,
}
_VERDICT_SCHEMA = (
    StructType()
    .add("checks", "long")
    .add("failed_checks", "long")
    .add("passed", "boolean")
)


class SourceSchemaError(Exception):
    """Raised when the raw daily table is missing columns required by the models."""


def publish_views(warehouse: Warehouse) -> None:
    """Publish the staging view over the raw daily table, and the intermediate view over staging."""
    source_columns = warehouse.read(DAILY_TABLE).columns
    if missing_columns := [
        name for name in RAW_DAYS.names if name not in source_columns
    ]:
        raise SourceSchemaError(
            f"table {DAILY_TABLE} lacks the columns {missing_columns}"
        )
    full_name = warehouse.full_name
    warehouse.publish_view(STAGING_VIEW, STAGING.view_sql(full_name(DAILY_TABLE)))
    warehouse.publish_view(
        INTERMEDIATE_VIEW, INTERMEDIATE.view_sql(full_name(STAGING_VIEW))
    )


def rebuild_mart(warehouse: Warehouse, mart: str) -> int:
    """Rebuild one mart table from the intermediate view. Return its row count."""
    return warehouse.publish_table(
        mart, _MART_SUMMARIES[mart](warehouse.read(INTERMEDIATE_VIEW))
    )


def build_models(warehouse: Warehouse) -> dict[str, int]:
    """Publish both views and rebuild both marts. Return the row count per mart."""
    publish_views(warehouse)
    rebuilds = [partial(rebuild_mart, warehouse, mart) for mart in _MART_SUMMARIES]
    return dict(zip(_MART_SUMMARIES, run_concurrently(warehouse.spark, rebuilds)))


def register_existing_models(warehouse: Warehouse) -> None:
    """Register models built by an earlier application if they are missing from the catalog."""
    if all(map(warehouse.has, MODELS.values())):
        return
    publish_views(warehouse)
    for mart, summarise in _MART_SUMMARIES.items():
        warehouse.create_table(
            mart, summarise(warehouse.read(INTERMEDIATE_VIEW)).schema
        )


def check_models(warehouse: Warehouse) -> bool:
    """Run all data quality checks, store the results and summary, and return whether all passed.

    The models stay published even if checks fail.
    """
    models = {model: warehouse.read(table) for model, table in MODELS.items()}
    warehouse.publish_table(CHECK_RESULTS, build_check_report(warehouse.spark, models))
    results = warehouse.read(CHECK_RESULTS).collect()
    failed_checks = [result for result in results if not result.passed]
    for model, column, check_type, failure_count, _ in failed_checks:
        log.warning(
            "check %s on %s.%s has %s failures",
            check_type,
            model,
            column,
            failure_count,
        )
    summary_df = literal_table(
        warehouse.spark,
        [(len(results), len(failed_checks), not failed_checks)],
        _VERDICT_SCHEMA,
    )
    warehouse.publish_table(CHECK_VERDICT, summary_df)
    return not failed_checks


def last_checks_passed(warehouse: Warehouse) -> bool:
    """Return whether all checks passed on their last run, in this application or an earlier one."""
    warehouse.create_table(CHECK_VERDICT, _VERDICT_SCHEMA)
    return not warehouse.read(CHECK_VERDICT).filter("passed").isEmpty()
