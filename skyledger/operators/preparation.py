"""Run an analysis on cleaned and enriched daily records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean
from skyledger.operators.enrichment import enrich
from skyledger.operators.skew import HotKeys
from skyledger.schemas import STATION_KEY

# A per-station transformation that takes prepared daily records and their hot keys.
Analysis = Callable[[DataFrame, HotKeys], DataFrame]


def prepare_and_analyse(raw_df: DataFrame, analysis: Analysis) -> DataFrame:
    """Clean, enrich and analyse raw records, isolating hot stations once for all three steps."""
    return HotKeys.find(raw_df, STATION_KEY).on_each_side(
        raw_df,
        lambda df, hot_keys: analysis(enrich(clean(df, hot_keys=hot_keys)), hot_keys),
    )
