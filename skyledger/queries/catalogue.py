"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    charts,
    climate,
    ingestion,
    jobs,
    learning,
    models,
    network,
    quality,
    streams,
    summaries,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_ETL_MODULES = (jobs, ingestion, summaries, models, quality, updates, streams)
_ANALYTICS_MODULES = (charts, climate, network, learning)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_ETL_MODULES, *_ANALYTICS_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def duckdb_statement(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
