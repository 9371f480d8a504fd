"""Align each station's daily values with those of its neighbours.

Series are joined in 32-day blocks. This shuffles little more than the values themselves, and having
the block in the join key limits skew when one station is a neighbour of many others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_from_unix_date,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    struct,
    unix_date,
)

from skyledger.operators.skew import repartition_by_row_count
from skyledger.schemas import STATION_KEY
from skyledger.storage import materialize

BLOCK_DAYS = 32


def to_blocks(daily_df: DataFrame, value_col: str) -> DataFrame:
    """Pack daily values into materialised blocks, each with its `day_count`.

    Expects one non-null `value_col` per station-day. `block` is the block's start date in days
    since the Unix epoch, and the `values` array has one element per day, null for missing days.
    """
    epoch_day = unix_date("date")
    offset = pmod(epoch_day, lit(BLOCK_DAYS))
    values_by_offset = map_from_entries(collect_list(struct(offset, value_col)))
    daily_values = (col("by_offset")[index] for index in range(BLOCK_DAYS))
    return materialize(
        daily_df.groupBy(*STATION_KEY, (epoch_day - offset).alias("block"))
        .agg(values_by_offset.alias("by_offset"), count("*").alias("day_count"))
        .select(
            *STATION_KEY, "block", "day_count", array(*daily_values).alias("values")
        )
    )


def from_blocks(blocks_df: DataFrame, value_col: str) -> DataFrame:
    """Explode blocks into one row per non-null daily value, with its `date` and `offset`."""
    return (
        blocks_df.select("*", posexplode("values").alias("offset", value_col))
        .filter(isnotnull(value_col))
        .withColumn("date", date_from_unix_date(col("block") + col("offset")))
    )


def align_neighbour_blocks(blocks_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Return each station's blocks and its neighbours' matching blocks, keyed by that station's id.

    `neighbours_df` is the output of `proximity.nearest_neighbours`. `position` is 0 for a station's
    own `values`, and otherwise the rank of the neighbour they come from. The result is partitioned
    by station.
    """
    series_per_station = 1 + (neighbours_df.agg(F.max("position")).first()[0] or 0)
    row_count = blocks_df.count() * series_per_station
    join_keys = ["neighbour_id", "block"]
    required_blocks_df = blocks_df.select(*STATION_KEY, "block").join(
        neighbours_df, "station_id"
    )
    lookup_df = blocks_df.select(
        col("station_id").alias("neighbour_id"), "block", "values"
    )
    neighbour_blocks_df = repartition_by_row_count(
        required_blocks_df, join_keys, row_count
    ).join(repartition_by_row_count(lookup_df, join_keys, row_count), join_keys)
    columns = [*STATION_KEY, "block", "position", "values"]
    station_blocks_df = blocks_df.withColumn("position", lit(0))
    return repartition_by_row_count(
        station_blocks_df.select(columns).union(neighbour_blocks_df.select(columns)),
        STATION_KEY,
        row_count,
    )
