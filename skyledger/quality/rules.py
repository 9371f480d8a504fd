"""Evaluate data quality rules, given as rows of `schemas.CHECK_RULES`, against named tables.

There are three rule types, and each counts failures differently:

- 'not_null': rows where the column is null. NaN and infinities count as null.
- 'unique': values that occur more than once, within a station if `per_station` is true.
- 'accepted_values': distinct values that are not in `accepted`.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from skyledger.functions.numeric import finite_or_null, quote_identifier
from skyledger.operators.frames import union_all
from skyledger.schemas import STATION_KEY

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

# Types with a canonical string form, so their values can be matched against an accepted list.
_ACCEPTED_VALUE_TYPES = (StringType, IntegralType)
# Rules with the same values in these columns share one computed metric.
_METRIC_KEYS = ["table_name", "column_name", "check_kind", "per_station"]

Tables = Mapping[str, DataFrame]


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that fail a 'not_null' rule."""
    return df.filter(_normalise_column(df, column).isNull())


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null `value` of a column with its `row_count`, grouped by `group_cols`."""
    values = df.select(
        *group_cols, _normalise_column(df, column).alias("value")
    ).dropna(subset="value")
    return values.groupBy(*group_cols, "value").agg(count("*").alias("row_count"))


def find_duplicate_values(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the values that fail a 'unique' rule."""
    return value_counts(df, column, group_cols).filter(col("row_count") > 1)


def find_unaccepted_values(rules: DataFrame, tables: Tables) -> DataFrame:
    """Return `rule_id`, `value` as a string and `row_count` for each 'accepted_values' failure."""
    rules = _validate_rules(rules.filter(col("check_kind") == ACCEPTED_VALUES), tables)
    return _compute_findings(rules, tables).select("rule_id", "value", "row_count")


def run_rules(rules: DataFrame, tables: Tables) -> DataFrame:
    """Return each rule with its `failures` count and `status` ('pass', 'fail' or 'invalid').

    A rule that does not match the table schemas is marked invalid and does not block the others.
    All 'not_null' and 'accepted_values' rules on a table share one scan; a 'unique' rule reads only
    its own column.
    """
    rules = _validate_rules(rules, tables)
    failures_per_finding = when(col("check_kind") == ACCEPTED_VALUES, 1).otherwise(
        col("row_count")
    )
    failure_counts = (
        _compute_findings(rules, tables)
        .groupBy("rule_id")
        .agg(F.sum(failures_per_finding).alias("counted"))
    )

    failures = when(col("runnable"), zeroifnull("counted"))
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("invalid")
    return rules.join(failure_counts, "rule_id", "left").select(
        "rule_id", *_METRIC_KEYS, status.alias("status"), failures.alias("failures")
    )


def _normalise_column(df: DataFrame, column: str) -> Column:
    is_float = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return finite_or_null(column) if is_float else col(quote_identifier(column))


def _validate_rules(rules: DataFrame, tables: Tables) -> DataFrame:
    """Add a `runnable` flag and clear `per_station` on all but 'unique' rules."""
    check_kind = col("check_kind")
    column = col("column_name")
    per_station = (check_kind == UNIQUE) & col("per_station").eqNullSafe(True)

    def matches_table(table_name: str, df: DataFrame) -> Column:
        accepted_value_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _ACCEPTED_VALUE_TYPES)
        ]
        has_column = when(
            check_kind == ACCEPTED_VALUES, column.isin(accepted_value_cols)
        ).otherwise(check_kind.isin(NOT_NULL, UNIQUE) & column.isin(df.columns))
        has_group_cols = ~per_station | lit(set(STATION_KEY) <= set(df.columns))
        return (col("table_name") == table_name) & has_column & has_group_cols

    runnable = reduce(
        or_,
        (matches_table(table_name, df) for table_name, df in tables.items()),
        lit(False),
    )
    return rules.withColumns({"per_station": per_station, "runnable": runnable})


def _collect_required_metrics(validated_rules: DataFrame) -> list[Row]:
    """Collect the distinct metrics to compute: at most 4 per column, regardless of rule count."""
    return sorted(
        validated_rules.filter("runnable").select(*_METRIC_KEYS).distinct().collect()
    )


def _finding_struct(metric: Row, value: Column, row_count: Column) -> Column:
    key_cols = (
        lit(key_value).alias(name) for name, key_value in metric.asDict().items()
    )
    return struct(
        *key_cols, value.cast("string").alias("value"), row_count.alias("row_count")
    )


def _compute_findings(validated_rules: DataFrame, tables: Tables) -> DataFrame:
    """Join rules to their findings: a `row_count` and the unaccepted `value`, or null if none."""
    empty_df = validated_rules.selectExpr(
        *_METRIC_KEYS, "'' AS value", "0L AS row_count"
    ).limit(0)
    return (
        union_all(
            [empty_df, *_counts(tables, _collect_required_metrics(validated_rules))]
        )
        .join(validated_rules, _METRIC_KEYS)
        .filter(~array_contains("accepted", col("value")).eqNullSafe(True))
    )


def _counts(tables: Tables, metrics: list[Row]) -> Iterator[DataFrame]:
    for table_name, df in tables.items():
        table_metrics = [
            metric for metric in metrics if metric.table_name == table_name
        ]
        for metric in (
            metric for metric in table_metrics if metric.check_kind == UNIQUE
        ):
            duplicates = find_duplicate_values(
                df, metric.column_name, STATION_KEY if metric.per_station else ()
            )
            finding = _finding_struct(metric, lit(None), count("*"))
            yield duplicates.agg(finding.alias("finding")).select("finding.*")
        if shared_scan_metrics := [
            metric for metric in table_metrics if metric.check_kind != UNIQUE
        ]:
            yield _count_nulls_and_values(df, shared_scan_metrics)


def _count_nulls_and_values(df: DataFrame, metrics: list[Row]) -> DataFrame:
    """Pre-aggregate by all 'accepted_values' columns, then sum the counts per column."""
    group_cols, findings = [], []
    for metric in metrics:
        value = _normalise_column(df, metric.column_name)
        if metric.check_kind == ACCEPTED_VALUES:
            group_cols.append(value)
            findings.append(_finding_struct(metric, value, count(value)))
        else:
            findings.append(
                _finding_struct(metric, lit(None), count_if(value.isNull()))
            )
    return (
        df.groupBy(*group_cols)
        .agg(array(*findings).alias("_findings"))
        .select(inline("_findings"))
        .filter(col("row_count") > 0)
        .groupBy(*_METRIC_KEYS, "value")
        .agg(F.sum("row_count").alias("row_count"))
    )
