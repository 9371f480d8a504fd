"""Clean raw daily records: normalise column names, deduplicate, and impute nulls with medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from skyledger.functions.numeric import finite_or_null, quote_identifier
from skyledger.operators.quantiles import Quantiles
from skyledger.operators.skew import HotKeys
from skyledger.schemas import STATION_KEY
from skyledger.storage import materialize_with_count

_MEDIAN = 0.5
_DUPLICATE_COUNT_COL = "_row_copies"


def normalise_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def numeric_columns(df: DataFrame, keys: Sequence[str] = STATION_KEY) -> list[str]:
    """Return the names of the numeric columns, excluding `keys` and the station id."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*keys, *STATION_KEY)
    ]


def clean(
    raw_df: DataFrame,
    keys: Sequence[str] = STATION_KEY,
    *,
    accuracy: int | None = None,
    hot_keys: HotKeys | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Drop exact duplicates, then impute missing numeric values with the group median.

    NaN and infinities count as missing. Numeric columns are cast to double, since a median may be
    fractional. A column that is all null within a group stays null. Distinct rows that share a date
    are all kept.

    Args:
        keys: The columns that identify a series. If empty, medians cover the whole table.
        accuracy: If set, medians are approximate, with a rank error of at most 2 / accuracy.
        hot_keys: Precomputed hot keys of `raw_df`, if available.
        observation: Receives `rows_removed` and `nulls_filled` when the result is computed.
    """
    plan = _CleaningPlan(raw_df, keys, accuracy, hot_keys)
    df = plan.rows
    if observation is not None:
        imputed_counts = (count_if(plan.gets_filled(name)) for name in plan.measures)
        df = df.observe(
            observation,
            coalesce(F.sum(col(_DUPLICATE_COUNT_COL) - 1), lit(0)).alias(
                "rows_removed"
            ),
            sum(imputed_counts, lit(0)).alias("nulls_filled"),
        )
    imputed_cols = {
        name: coalesce(quote_identifier(name), plan.median(name))
        for name in plan.measures
    }
    return df.withColumns(imputed_cols).select(*plan.columns)


def pooled_value_counts(raw_df: DataFrame, group_col: Column) -> DataFrame:
    """Clean the table as a single series and return each measure's value counts by `group_col`.

    Each row has the group, a value for one measure, nulls for the others, and the value's count as
    `weight`. This is enough for summaries and far smaller to materialise than the cleaned records.
    """
    normalised_df = normalise_names(raw_df)
    measures = numeric_columns(normalised_df, keys=())
    deduped_df = normalised_df.withColumns(
        {name: finite_or_null(name) for name in measures}
    ).distinct()
    exploded_measures = posexplode(array(*map(quote_identifier, measures))).alias(
        "measure", "value"
    )
    values_df = deduped_df.select(group_col, exploded_measures)
    counts_df, row_count = materialize_with_count(
        values_df.groupBy(values_df.columns).count()
    )

    medians = Quantiles((), measures, [_MEDIAN]).of_counted_values(
        counts_df.select("measure", "value", "count"), row_count
    )
    imputed_cols = (
        when(
            col("measure") == index, coalesce("value", lit(quantiles and quantiles[0]))
        ).alias(name)
        for index, (name, quantiles) in enumerate(medians.items())
    )
    return counts_df.select(
        values_df.columns[0], *imputed_cols, col("count").alias("weight")
    )


def profile_cleaning(raw_df: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Profile `clean` per group and measure: duplicates removed, nulls found and values imputed."""
    plan = _CleaningPlan(raw_df, keys)
    measure_stats = [
        struct(
            lit(name).alias("measure"),
            F.sum(_DUPLICATE_COUNT_COL).alias("rows_in"),
            (F.sum(_DUPLICATE_COUNT_COL) - count("*")).alias("rows_removed"),
            count_if(isnull(quote_identifier(name))).alias("null_count"),
            F.max(plan.median(name)).alias("median_value"),
            count_if(plan.gets_filled(name)).alias("filled_count"),
        )
        for name in plan.measures
    ]
    profiles_df = plan.rows.groupBy(*keys).agg(array(*measure_stats).alias("profile"))
    return profiles_df.select(*keys, inline("profile"))


class _CleaningPlan:
    """The deduplicated `rows` of a raw table, with occurrence counts and group medians attached.

    Non-skewed groups are shuffled once by key and keep that partitioning for downstream steps.
    Hot groups are partitioned by all columns to spread the load.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        keys: Sequence[str],
        accuracy: int | None = None,
        hot_keys: HotKeys | None = None,
    ):
        normalised_df = normalise_names(raw_df)
        self.columns = [quote_identifier(name) for name in normalised_df.columns]
        self.measures = numeric_columns(normalised_df, keys)
        self._medians = Quantiles(keys, self.measures, [_MEDIAN], accuracy)
        hot_keys = hot_keys or HotKeys.find(normalised_df, keys)
        self.rows = hot_keys.route(
            normalised_df.withColumns(
                {name: finite_or_null(name) for name in self.measures}
            ),
            ordinary=lambda ordinary_df: self._medians.attach_to_small_groups(
                self._distinct(hot_keys.shuffle(ordinary_df))
            ),
            hot=lambda hot_df: self._medians.attach_to_large_groups(
                self._distinct(hot_df)
            ),
        )

    def median(self, measure: str) -> Column:
        return self._medians.of(measure, _MEDIAN)

    def gets_filled(self, measure: str) -> Column:
        return isnull(quote_identifier(measure)) & self.median(measure).isNotNull()

    def _distinct(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.columns).agg(count("*").alias(_DUPLICATE_COUNT_COL))
