"""Test that approximate queries stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_date,
    posexplode,
    rand,
    sequence,
)

from skyledger.analysis.sketches import network_coverage
from skyledger.queries import duckdb_sql as sql
from skyledger.queries import network, summaries
from skyledger.schemas import MEASURES, TEMP_MEAN
from skyledger.sources.tables import table_path
from tests.support import day, raw_table, reading, run_duckdb


def assert_near_rank(estimate, values, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values > estimate).mean() <= 1 - quantile + rank_error


def test_missing_values_are_imputed_with_one_approximate_median(
    spark, data_dir, either_plan
):
    before = run_duckdb(f"SELECT DISTINCT * FROM {sql.RAW_DAYS}", data_dir).to_pandas()
    after = summaries.approx_median_imputation(spark, data_dir).toArrow().to_pandas()
    assert len(after) == len(before)
    for station_id, rows in before.groupby("station_id"):
        imputed = after[after.station_id == station_id]
        for measure in MEASURES:
            observed = rows[measure].dropna()
            count_diff = (
                imputed[measure]
                .value_counts()
                .sub(observed.value_counts(), fill_value=0)
            )
            fill_counts = count_diff[count_diff != 0]
            missing_count = len(rows) - len(observed) if len(observed) else 0
            assert fill_counts.tolist() == ([missing_count] if missing_count else [])
            if missing_count:
                assert_near_rank(fill_counts.index[0], observed, 0.5, 0.001)


def test_median_rank_error_bound_holds_for_small_groups(spark, tmp_path):
    sizes = range(400, 2400, 67)
    rows = [reading(size, day(n), mean=float(n)) for size in sizes for n in range(size)]
    null_rows = [reading(size, None) for size in sizes]
    raw_table(spark, rows + null_rows).write.parquet(
        table_path(str(tmp_path), "daily_weather")
    )
    imputed_df = summaries.approx_median_imputation(spark, str(tmp_path)).where(
        "date IS NULL"
    )
    for size, fill_value in imputed_df.select("station_id", TEMP_MEAN).collect():
        assert_near_rank(fill_value, np.arange(size), 0.5, 0.001)


def test_seasonal_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"SELECT *, {sql.SEASON} AS season FROM {sql.DATED_DAYS}"
    days = run_duckdb(query, data_dir).to_pandas()
    result = network.approx_season_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * len(MEASURES)
    for season, measure, value_count, *estimates in result:
        values = days.loc[days.season == season, measure].dropna()
        assert value_count == len(values)
        assert np.diff(estimates).min() >= 0
        for estimate, quantile in zip(
            estimates, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_rank(estimate, values, quantile, 0.001)


def test_coverage_is_within_five_percent(spark, data_dir):
    exact = run_duckdb(
        """SELECT period, count(*), count(DISTINCT station_id), count(DISTINCT (station_id, date))
           FROM (SELECT *, unnest(['all', strftime(date, '%Y'), strftime(date, '%Y-%m')]) AS period
                 FROM daily_weather WHERE date IS NOT NULL)
           GROUP BY period ORDER BY period""",
        data_dir,
    )
    estimated = sorted(network.approx_reporting_stations(spark, data_dir).collect())
    for actual, expected in zip(
        estimated, exact.to_pandas().itertuples(index=False), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_coverage_estimates_are_invariant_to_duplicates_order_and_partitioning(spark):
    # Monthly cardinalities are below, near and above the size at which a sketch drops hashes.
    cardinalities = lit([5, 9_000, 16_384, 16_385, 20_000, 30_721, 90_000])
    df = (
        spark.range(1)
        .select(posexplode(cardinalities))
        .select(
            make_date(lit(2024), col("pos") + 1, lit(1)).alias("date"),
            explode(sequence(lit(1).cast("long"), "col")).alias("station_id"),
        )
    )
    expected = sorted(network_coverage(df).collect())
    assert expected[-1][2:] == pytest.approx((90_000, 182_495), rel=0.03)
    shuffled_df = df.union(df).orderBy(rand(1))
    for variant_df in (
        df.union(df),
        shuffled_df.coalesce(1),
        shuffled_df.repartition(16),
    ):
        assert sorted(network_coverage(variant_df).drop("row_count").collect()) == [
            (period, *estimates) for period, _, *estimates in expected
        ]
