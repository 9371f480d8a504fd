"""Deterministic, size-bounded sampling for model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest hashes of `key`, or all rows if they fit."""
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    # Pre-filter so that each task does not emit `limit` candidate rows.
    fraction = (limit + 6 * math.sqrt(limit) + 6) / max(row_count, 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(limit)
