"""Network-wide estimates from sketches, using a single scan and shuffling only the sketches.

With so few groups, a handful of tasks would have to merge the sketches of every input partition.
Rows are therefore salted by partition id, and sketches are merged in two stages: first within each
salt bucket (`lane`), then across buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from skyledger.functions.calendar import season, year_and_month
from skyledger.functions.weather import finite_measures
from skyledger.schemas import MEASURES, STATION_DAY_KEY

_PERCENTILES = (5, 25, 50, 75, 95)
# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
_SKETCH_SIZE = 8192
_SALT_BUCKETS = 256
# A theta sketch of the 2**14 smallest hashes estimates cardinality with a standard error of 0.8%.
_LG_NOMINAL_ENTRIES = 14


def _salt_dated_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(isnotnull("date")).withColumn(
        "lane", spark_partition_id() % _SALT_BUCKETS
    )


def seasonal_distribution(raw: DataFrame) -> DataFrame:
    """Estimate five percentiles of each measure by season, with a rank error within 0.1%."""
    sketch = col("sketch")
    estimates = (
        kll_sketch_get_quantile_double(sketch, lit(percentile / 100)).alias(
            f"p{percentile:02d}"
        )
        for percentile in _PERCENTILES
    )
    return (
        _salt_dated_rows(raw)
        .withColumns(finite_measures() | {"season": season()})
        .groupBy("season", "lane")
        .agg(
            *(
                kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in MEASURES
            )
        )
        .unpivot("season", MEASURES, "measure", "sketch")
        .groupBy("season", "measure")
        .agg(kll_merge_agg_double(sketch, _SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double(sketch))
        .filter(col("value_count") > 0)
        .select("season", "measure", "value_count", *estimates)
    )


def network_coverage(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-days by month, by year and overall.

    Sketches are built per month and merged for the longer periods. A merged sketch keeps exactly
    the smallest hashes, so it is unaffected by duplicate rows, row order or partitioning.
    """
    monthly_sketches = (
        _salt_dated_rows(raw.select(*STATION_DAY_KEY))
        .withColumns(year_and_month())
        .groupBy("year", "month", "lane")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("station_id", _LG_NOMINAL_ENTRIES).alias("station_count"),
            theta_sketch_agg(xxhash64(*STATION_DAY_KEY), _LG_NOMINAL_ENTRIES).alias(
                "station_days"
            ),
        )
    )
    sketch_cols = ("station_count", "station_days")
    period = (
        when(isnull("year"), "all")
        .when(isnull("month"), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _LG_NOMINAL_ENTRIES)).alias(name)
        for name in sketch_cols
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .select(period.alias("period"), "row_count", *sketch_cols)
    )
