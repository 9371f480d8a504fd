"""A Bloom filter built from DataFrame operations, used to prefilter a large table before a shuffle.

The filter is a table of 64-bit cells, and each hash sets three bits in a single cell. The number of
cells is bounded, so it can always be broadcast. It stays selective up to about ten million hashes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from skyledger.storage import unique_name

_NUM_CELLS = 1 << 20
# With this many hashes in the filter, the false positive rate exceeds 50%.
SATURATED = 40 * _NUM_CELLS


class BloomFilter:
    """Bloom filter over the 64-bit hashes of `rows`. Probe by joining to `cells` on `may_hold`."""

    def __init__(self, rows: DataFrame, hash_col: Column):
        self._cell = unique_name("cell")
        self._bits = unique_name("bits")
        grouped = rows.groupBy(_cell(hash_col).alias(self._cell))
        self.cells = broadcast(
            grouped.agg(bit_or(_bit_mask(hash_col)).alias(self._bits))
        )

    def may_hold(self, hash_col: Column) -> Column:
        """Return a join condition matching one cell per known hash, with rare false positives."""
        has_bits = col(self._bits).bitwiseAND(_bit_mask(hash_col)) == _bit_mask(
            hash_col
        )
        return (_cell(hash_col) == col(self._cell)) & has_bits


def _cell(hash_col: Column) -> Column:
    return pmod(hash_col, lit(_NUM_CELLS))


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
