"""Split a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents that share a hash prefix. The root bucket covers the whole corpus, and
only oversized buckets are split on the next bit, so when the corpus grows, documents move only out
of shards that overflowed. A directory maps hash prefixes to buckets.

A bucket id is its hash prefix with a leading 1 bit: the root is 1, and n splits into 2n and 2n+1.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from skyledger.operators.frames import union_all
from skyledger.operators.ordering import SlicedGroups
from skyledger.operators.skew import materialise_lookup
from skyledger.storage import materialize, unique_name

_HASH_BITS = 62
# Number of prefix bits resolved in each pass over the document hashes and sizes.
_BITS_PER_PASS = 12


def stored_bytes() -> Column:
    """Return a document's uncompressed size: its UTF-8 text plus 8 bytes for the id."""
    return zeroifnull(octet_length("text")).cast("long") + 8


@dataclass(frozen=True)
class Sharder:
    """Assigns every document to a shard of at most `max_bytes`, as measured by `size`.

    The hash covers id and text, either of which may be null, so duplicates and large sources are
    distributed evenly. A shard name consists of the bucket's hash prefix and a page number, e.g.
    'h0110-0'. Rows with the same id and text have the same hash and cannot be split; if they exceed
    the limit, they spill into overflow pages of their bucket. A single document over the limit is
    never split and gets its own shard. An empty table has no shards.
    """

    max_bytes: int = 64 << 20
    size: Callable[[], Column] = stored_bytes
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_bytes < 1:
            raise ValueError("max_bytes must be positive")

    def buckets(self, docs: DataFrame) -> DataFrame:
        """Return `bucket`, `depth` and `n_bytes` for each non-empty leaf bucket."""
        return self._buckets(docs).select("bucket", "depth", "n_bytes")

    def assign(self, docs: DataFrame, shard_col: str = "shard") -> DataFrame:
        """Add each row's shard name as `shard_col`, replacing any existing column of that name."""
        assigned, _ = self._place(docs, shard_col)
        return assigned.withColumn(shard_col, col(shard_col)["name"])

    def write(
        self, docs: DataFrame, folder: str, shard_col: str = "shard"
    ) -> DataFrame:
        """Write one Parquet file per shard into a new folder, and return the written table.

        Rows are partitioned by directory slot to avoid task skew from hash partitioning collisions.
        """
        assigned, num_partitions = self._place(docs, shard_col)
        partition_id = pmod(col(shard_col)["position"], lit(num_partitions)).cast("int")
        sharded = assigned.repartitionById(num_partitions, partition_id).withColumn(
            shard_col, col(shard_col)["name"]
        )
        sharded.write.partitionBy(shard_col).parquet(folder)
        return docs.sparkSession.read.schema(sharded.schema).parquet(folder)

    def _place(self, docs: DataFrame, shard_col: str) -> tuple[DataFrame, int]:
        """Return the rows with their shard `name` and `position`, and the partition count."""
        overflows = (col("n_bytes") > self.max_bytes) & (
            col("n_bytes") > col("largest")
        )
        buckets = self._buckets(docs).withColumn("overflows", overflows)
        num_buckets, max_depth, has_overflow = buckets.agg(
            count("*"), zeroifnull(F.max("depth")), bool_or("overflows")
        ).first()

        # Cap the depth to keep the directory small; the few deeper buckets share a slot.
        depth = min(max_depth, num_buckets.bit_length() + 1)
        entry, path = col(shard_col), self._path()
        assigned = docs.drop(shard_col).join(
            materialise_lookup(
                _build_bucket_directory(buckets, depth).select(
                    struct("*").alias(shard_col)
                )
            ),
            (_hash_prefix(path, lit(depth)) == entry["slot"])
            & path.between(entry["first_path"], entry["last_path"]),
        )

        def with_shard(rows: DataFrame, page: Column) -> DataFrame:
            prefix_bits = substring(F.bin(entry["bucket"]), 2, _HASH_BITS)
            name = concat(lit("h"), prefix_bits, lit("-"), page.cast("string"))
            position = _hash_prefix(entry["first_path"], lit(depth)) + page
            return rows.withColumn(
                shard_col, struct(name.alias("name"), position.alias("position"))
            )

        single_page = with_shard(assigned.filter(~entry["overflows"]), lit(0))
        if not has_overflow:
            return single_page, 1 << depth
        rank_col = unique_name("rank")
        ranked = _ranked(assigned.filter(entry["overflows"]), entry["bucket"], rank_col)
        rows_per_page = greatest(floor(self.max_bytes / entry["largest"]), lit(1))
        multi_page = with_shard(
            ranked, floor((col(rank_col) - 1) / rows_per_page)
        ).drop(rank_col)
        return (
            single_page.union(multi_page),
            (1 << depth) + multi_page.select(shard_col).distinct().count(),
        )

    def _path(self) -> Column:
        """Return a document's hash path, i.e. its bucket id at the maximum depth."""
        doc_hash = xxhash64(lit(self.seed), "doc_id", "text")
        return shiftrightunsigned(doc_hash, 64 - _HASH_BITS) + (1 << _HASH_BITS)

    def _buckets(self, docs: DataFrame) -> DataFrame:
        size = greatest(self.size().cast("long"), lit(0))
        pending = materialize(
            docs.select(self._path().alias("path"), size.alias("n_bytes"))
        )
        is_terminal = (col("n_bytes") <= self.max_bytes) | (
            col("lowest") == col("highest")
        )
        leaf_dfs = []
        for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
            max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
            bucket_stats = materialize(
                _compute_bucket_stats(pending, min_depth, max_depth)
            )
            candidates = bucket_stats.filter(is_terminal)
            parents = candidates.select(col("bucket").alias("parent"))
            leaf_dfs.append(
                candidates.join(
                    parents, shiftright("bucket", 1) == col("parent"), "anti"
                )
            )
            oversized = bucket_stats.filter(
                ~is_terminal & (col("depth") == max_depth)
            ).select("bucket")
            if oversized.isEmpty():
                break
            in_bucket = _hash_prefix(col("path"), lit(max_depth)) == col("bucket")
            pending = materialize(
                pending.join(materialise_lookup(oversized), in_bucket, "semi")
            )
        return materialize(union_all(leaf_dfs).drop("lowest", "highest"))


def _hash_prefix(path: Column, depth: Column) -> Column:
    return call_function("shiftright", path, _HASH_BITS - depth)


def _ranked(rows: DataFrame, bucket: Column, rank: str) -> DataFrame:
    """Add a 1-based row number within each bucket. Scales to buckets of any size."""
    # Wrap each row in a struct to avoid name collisions with the helper columns.
    row_id = monotonically_increasing_id().alias("turn")
    wrapped = materialize(
        rows.select(struct("*").alias("row"), bucket.alias("bucket"), row_id)
    )
    bucket_groups = SlicedGroups(["bucket"], ["turn"])
    return bucket_groups.running_total(bucket_groups.cut(wrapped), rank, lit(1)).select(
        "row.*", rank
    )


def _compute_bucket_stats(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Aggregate sizes and hash ranges for each non-empty bucket at depths `first` to `last`."""
    deepest_stats = rows.groupBy(_hash_prefix(col("path"), lit(last))).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("path").alias("lowest"),
        F.max("path").alias("highest"),
    )
    return (
        deepest_stats.withColumn("depth", explode(sequence(lit(first), lit(last))))
        .groupBy(_hash_prefix(col("lowest"), col("depth")).alias("bucket"), "depth")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.max("largest").alias("largest"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _build_bucket_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Return each bucket and its hash path range, once per `depth`-bit `slot` it overlaps."""
    span = expr(f"shiftleft(1L, {_HASH_BITS} - depth)")
    first_path = col("bucket") * span
    bounds = {"first_path": first_path, "last_path": first_path + (span - 1)}
    slots = sequence(*(_hash_prefix(bound, lit(depth)) for bound in bounds.values()))
    return buckets.withColumns(bounds).withColumn("slot", explode(slots))
