"""Mix sources to target weights using Efraimidis-Spirakis sampling. Runs entirely in the JVM.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponentially distributed sampling key divided by its quality weight, and documents
are selected in key order until their cumulative size is closest to the remainder. The cumulative
sum is computed over range slices, so it scales to sources of any size. The result is one cutoff key
per source, which can be applied in a plain scan without sorting the texts. Documents from large
sources are not shuffled, even when there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    ln,
    nanvl,
    octet_length,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.documents import fingerprint, word_count
from skyledger.operators.ordering import SlicedGroups
from skyledger.operators.skew import join_lookup, materialise_and_join_lookup
from skyledger.storage import materialize, materialize_with_count, unique_name

_MIN_QUALITY = 1e-9


def symbol_free_ratio() -> Column:
    """Return a simple quality weight: 1 for plain prose, decreasing with symbol density."""
    symbol_count = regexp_count("text", lit(r"[!#$%&*+<=>@^_|~]+"))
    return 1 / (1 + 50 * symbol_count / (octet_length("text") + 1))


@dataclass(frozen=True)
class Mixer:
    """Allocates a word budget across `source` values and samples whole documents to fill it.

    `weights` is either a mapping from source to weight (missing sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The budget is `share` times
    the corpus size. Each source is capped at `max_epochs` epochs, and any excess allocation is
    redistributed to the others by weight. `quality` and `size` return per-document expressions.

    Null is treated as a separate source. Null or empty texts have size 0, and a source of size 0
    contributes nothing. Texts are never truncated. Documents with a null, NaN or non-positive
    quality are sampled last. Duplicate rows get the same sampling key, and tied rows are included
    or excluded together. Keys are hashed from `seed`, id and text, so results are deterministic
    even with null ids. Empty input gives empty output, and other columns may have any name.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    quality: Callable[[], Column] = symbol_free_ratio
    size: Callable[[], Column] = lambda: word_count("text")
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and share must not be negative, nor max_epochs below 1"
            )

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` per document."""
        keyed_docs = self._draw(docs)
        copies = _num_copies(col("key"), col("epochs"), col("cutoff"))
        return materialise_and_join_lookup(
            keyed_docs, self._plan(keyed_docs), ["source_id"], "inner"
        ).select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one copy of each row per time it is sampled, with all columns unchanged."""
        source_col, plan_col, repeat_col = map(
            unique_name, ("source", "plan", "repeat")
        )
        plans = self._plan(self._draw(docs)).select(
            "source_id", struct("epochs", "cutoff")
        )
        copies = _num_copies(
            self._key(), col(plan_col)["epochs"], col(plan_col)["cutoff"]
        )
        docs_with_join_key = docs.withColumn(source_col, _source_join_key())
        return (
            materialise_and_join_lookup(
                docs_with_join_key,
                plans.toDF(source_col, plan_col),
                [source_col],
                "inner",
            )
            .withColumn(repeat_col, explode(array_repeat(lit(0), copies.cast("int"))))
            .drop(source_col, plan_col, repeat_col)
        )

    def _key(self) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "text"), 12)
        quality = nanvl(self.quality().cast("double"), lit(0.0))
        return -ln((hash_bits + 0.5) / float(1 << 52)) / greatest(
            quality, lit(_MIN_QUALITY)
        )

    def _draw(self, docs: DataFrame) -> DataFrame:
        size = greatest(self.size().cast("long"), lit(0))
        keyed_docs = docs.select(
            "doc_id", "source", size.alias("size"), self._key().alias("key")
        )
        return materialize(keyed_docs).withColumn("source_id", _source_join_key())

    def _plan(self, keyed_docs: DataFrame) -> DataFrame:
        """Return `source_size`, `target`, full `epochs` and the `cutoff` key per `source_id`."""
        sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        sources = self._with_targets(self._with_weights(sizes)).withColumn(
            "epochs", epochs
        )
        sources, num_sources = materialize_with_count(
            sources.select(
                _source_join_key().alias("source_id"), "source_size", "target", "epochs"
            )
        )

        by_key = SlicedGroups(["source_id"], ["key"])
        key_sizes = by_key.cut(
            keyed_docs.groupBy("source_id", "key").agg(F.sum("size").alias("size"))
        )
        remainder = col("target") - col("epochs") * col("source_size")
        cumulative_sizes = by_key.running_total(key_sizes, "sum", col("size"))
        cutoffs = (
            join_lookup(cumulative_sizes, sources, num_sources, ["source_id"], "inner")
            .filter(col("sum") - col("size") / 2 < remainder)
            .groupBy("source_id")
            .agg(F.max("key").alias("cutoff"))
        )
        return sources.join(cutoffs, "source_id", "left")

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source = col("source")
            cases = (
                when(source.eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            )
            return materialize(sources.withColumn("weight", coalesce(*cases, lit(0.0))))
        by_source = SlicedGroups([], ["unnamed", "source"])
        sources = by_source.cut(sources.withColumn("unnamed", isnull("source")))
        weight_array = lit([float(weight) for weight in self.weights])
        weight_index = pmod(col("rank") - 1, lit(len(self.weights))).cast("int")
        ranked = by_source.running_total(sources, "rank", lit(1))
        return materialize(ranked.withColumn("weight", get(weight_array, weight_index)))

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the budget by weight, redistributing excess until no source exceeds its cap."""
        cap = self.max_epochs * col("source_size")
        weight = col("weight")
        is_capped, capped_total = lit(False), -1
        while True:
            totals = sources.agg(
                zeroifnull(F.sum("source_size")).alias("corpus"),
                zeroifnull(F.sum(when(is_capped, cap))).alias("given"),
                zeroifnull(F.sum(when(~is_capped & (cap > 0), weight))).alias("weight"),
            ).first()
            if totals.given <= capped_total:
                break
            capped_total = totals.given
            allocation = (
                (self.share * totals.corpus - capped_total)
                * weight
                / (totals.weight or 1)
            )
            is_capped = is_capped | (allocation > cap)
        return sources.withColumn("target", when(is_capped, cap).otherwise(allocation))


def _source_join_key() -> Column:
    """Return a fixed-size, non-null join key that distinguishes null and empty sources."""
    return fingerprint(concat(lit("="), col("source").cast("string")))


def _num_copies(key: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + when(key <= cutoff, 1).otherwise(0)
