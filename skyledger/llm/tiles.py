"""Pairwise comparison of bucket members in bounded-size tiles, without emitting the pairs.

A bucket that fits in one block is a single tile. A larger bucket is split into blocks, and each
block and each pair of blocks forms a tile, so every pair of members is compared exactly once and
the work is distributed across the cluster. A tile emits one row per linked member, containing its
link count and the root of its locally connected component.

A skewed bucket (one with many blocks) is almost always a single group of near-duplicates. A linear
first pass identifies members known to belong together, and comparisons between them are skipped.

Members have a `bucket` and are identified by `node`. The `blocks` table holds the block count per
`bucket` and may omit single-block buckets. Within a `tile`, members on `side` 0 are compared with
each other, and members on side -1 are compared with those on side 1.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.arrays import slice_by_weight, ranges
from skyledger.operators.components import component_labels, union_edges
from skyledger.operators.skew import (
    materialise_lookup,
    join_lookup,
    materialise_and_join_lookup,
)
from skyledger.storage import materialize, materialize_with_count

Pairs = tuple[np.ndarray, np.ndarray]
# Maps the output of `by_tile` to rows with the `FINDINGS` schema.
Comparison = Callable[[DataFrame], DataFrame]

FINDINGS = "node long, root long, links long"
_PAIRS_AT_ONCE = 1 << 17
# A bucket with more blocks than this is considered skewed.
_CROWD_BLOCKS = 8
# Number of sub-buckets per block in the first pass over a skewed bucket.
_HANDS_PER_BLOCK = 8


def find_components(
    members: DataFrame, blocks: DataFrame, compare: Comparison
) -> DataFrame:
    """Return `node` and its connected component `label` for every linked member.

    A skewed bucket is first salted into small sub-buckets using two different seeds, which is
    enough to connect its largest group.
    """
    members, has_skew = _with_blocks(members, blocks)
    if not has_skew:
        return component_labels(
            compare(by_tile(_tile_all_pairs(members))).drop("links")
        )

    def salt_bucket(seed: int) -> Column:
        salt = pmod(xxhash64("bucket", "node", lit(seed)), _blocks() * _HANDS_PER_BLOCK)
        return xxhash64("bucket", lit(seed), salt)

    buckets = when(
        _in_skewed_bucket(), array(salt_bucket(0), salt_bucket(1))
    ).otherwise(array("bucket"))
    salted = members.withColumn("bucket", explode(buckets))
    salted = salted.withColumn("blocks", when(~_in_skewed_bucket(), _blocks()))
    labels = component_labels(compare(by_tile(_tile_all_pairs(salted))).drop("links"))

    skewed = materialize(
        members.filter(_in_skewed_bucket()).join(labels, "node", "left")
    )
    remaining_tiles = _tile_except_largest_group_pairs(skewed, "label").drop("label")
    return component_labels(
        labels.union(compare(by_tile(remaining_tiles)).drop("links"))
    )


def count_all_links(
    members: DataFrame,
    blocks: DataFrame,
    compare: Comparison,
    compare_half_distance: Comparison,
) -> DataFrame:
    """Count all links as `FINDINGS`, for members with a single bucket and a `copies` count.

    `compare_half_distance` uses half the distance threshold of `compare`. By the triangle
    inequality, all members of a skewed bucket within that distance of its most duplicated member
    are linked to each other.
    """
    members, has_skew = _with_blocks(members, blocks)
    regular_tiles = _tile_all_pairs(members.filter(~_in_skewed_bucket()))
    if not has_skew:
        return compare(by_tile(regular_tiles))

    skewed = materialize(members.filter(_in_skewed_bucket()))
    centre = F.min(struct(-col("copies"), xxhash64("bucket", "node"), "node"))["node"]
    with_centre = skewed.join(
        materialise_lookup(skewed.groupBy("bucket").agg(centre.alias("centre"))),
        "bucket",
    )
    near_centre = compare_half_distance(
        by_tile(_tile_unresolved_pairs(with_centre, col("node") != col("centre")))
    )
    skewed = skewed.join(
        materialise_lookup(
            near_centre.select("node", lit(True).alias("close")).distinct()
        ),
        "node",
        "left",
    )
    clique_links = _count_intra_clique_links(
        skewed.filter("close").withColumnRenamed("bucket", "clique")
    )
    remaining_tiles = _tile_unresolved_pairs(skewed, col("close")).drop("close")
    return compare(by_tile(regular_tiles.unionByName(remaining_tiles))).union(
        clique_links
    )


def count_links_with_cliques(
    members: DataFrame,
    blocks: DataFrame,
    compare: Comparison,
    find_cliques: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count all links as `FINDINGS`, for members that may belong to multiple buckets.

    `find_cliques` receives the members of skewed buckets and returns `node`, `copies` and `clique`
    for disjoint, fully connected sets of nodes. Links within a clique are counted without any
    comparison, so `compare` must skip pairs with the same `clique`.
    """
    members, has_skew = _with_blocks(members, blocks)
    if not has_skew:
        return compare(
            by_tile(_tile_all_pairs(members)).withColumn("clique", col("node"))
        )

    clique_links = materialize(
        _count_intra_clique_links(
            materialize(find_cliques(members.filter(_in_skewed_bucket())))
        )
    )
    members = members.join(clique_links.drop("links"), "node", "left")
    members = members.withColumn("clique", coalesce("root", "node")).drop("root")
    regular_tiles = _tile_all_pairs(members.filter(~_in_skewed_bucket()))
    remaining_tiles = _tile_except_largest_group_pairs(
        materialize(members.filter(_in_skewed_bucket())), "clique"
    )
    return compare(by_tile(regular_tiles.unionByName(remaining_tiles))).union(
        clique_links
    )


def _count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Return `FINDINGS` for the links between each node and all other nodes in its `clique`."""
    aggregates = F.min("node").alias("root"), F.sum("copies").alias("total")
    cliques = cliques.select("clique", "node", "copies")
    with_totals = materialise_and_join_lookup(
        cliques, cliques.groupBy("clique").agg(*aggregates), ["clique"], "inner"
    )
    return with_totals.selectExpr("node", "root", "total - copies AS links")


def _with_blocks(members: DataFrame, blocks: DataFrame) -> tuple[DataFrame, bool]:
    """Return the members with a `blocks` column added, and whether any bucket is skewed."""
    blocks, count = materialize_with_count(blocks.filter("blocks > 1"))
    has_skew = count > 0 and not blocks.filter(_in_skewed_bucket()).isEmpty()
    return join_lookup(members, blocks, count, ["bucket"], "left"), has_skew


def _blocks() -> Column:
    return coalesce("blocks", lit(1))


def _in_skewed_bucket() -> Column:
    return _blocks() > _CROWD_BLOCKS


def _tile_all_pairs(members: DataFrame) -> DataFrame:
    return _pair_blocks(members, pmod(xxhash64("node"), _blocks()), _blocks())


def _tile_except_largest_group_pairs(members: DataFrame, group: str) -> DataFrame:
    """Assign tiles covering all pairs except those within each bucket's largest `group`."""
    group_sizes = members.dropna(subset=group).groupBy("bucket", group).count()
    largest = group_sizes.groupBy("bucket").agg(max_by(group, "count").alias("largest"))
    members = members.join(materialise_lookup(largest), "bucket", "left")
    return _tile_unresolved_pairs(members, col(group) == col("largest")).drop("largest")


def _tile_unresolved_pairs(members: DataFrame, is_resolved: Column) -> DataFrame:
    """Assign tiles covering all pairs except those where both members satisfy `is_resolved`."""
    is_resolved = is_resolved.eqNullSafe(True)
    block_counts = (
        ceil(F.max("blocks") * count_if(condition) / F.count("*"))
        for condition in (~is_resolved, is_resolved)
    )
    plan = (
        members.groupBy("bucket")
        .agg(*block_counts)
        .toDF("bucket", "rest_blocks", "settled_blocks")
    )
    with_plan = members.join(
        materialise_lookup(plan.filter("rest_blocks > 0")), "bucket"
    )

    unresolved_blocks = col("rest_blocks")
    resolved_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    block_id = when(
        is_resolved, unresolved_blocks + pmod(node_hash, resolved_blocks)
    ).otherwise(pmod(node_hash, unresolved_blocks))
    num_paired_blocks = when(is_resolved, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    return _pair_blocks(with_plan, block_id, num_paired_blocks).drop(
        "rest_blocks", "settled_blocks"
    )


def _pair_blocks(
    members: DataFrame, block_id: Column, num_paired_blocks: Column
) -> DataFrame:
    """Assign tiles pairing `block_id` with the first `num_paired_blocks` blocks of its bucket."""
    other_block = col("other_block")
    tile = xxhash64(
        "bucket", least(block_id, other_block), greatest(block_id, other_block)
    )
    return (
        members.withColumn(
            "other_block", explode(sequence(lit(0), num_paired_blocks - 1))
        )
        .withColumns(
            {"tile": tile, "side": signum(block_id - other_block).cast("byte")}
        )
        .drop("bucket", "blocks", "other_block")
    )


def by_tile(members: DataFrame) -> DataFrame:
    """Repartition by tile and sort partitions by tile and side, as the functions below require."""
    return members.repartition("tile").sortWithinPartitions("tile", "side")


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no tile is split across batches."""
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def iter_tiles(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the start offset and rows of each tile in the batch that has at least two members."""
    _, starts, counts = np.unique(
        rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
        yield start, rows.slice(start, count)


def iter_tile_pairs(rows: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield row indices of the candidate pairs in a batch of complete tiles, in bounded chunks."""
    tiles = rows["tile"].to_numpy()
    sides = rows["side"].to_numpy()
    tile_keys = 3 * np.cumsum(np.r_[False, tiles[1:] != tiles[:-1]])
    side_keys = tile_keys + sides
    opposite_keys = tile_keys - sides
    positions = np.arange(len(tiles))
    starts = np.maximum(np.searchsorted(side_keys, opposite_keys), positions + 1)
    counts = np.maximum(np.searchsorted(side_keys, opposite_keys, "right") - starts, 0)
    for chunk in slice_by_weight(counts, _PAIRS_AT_ONCE):
        yield np.repeat(positions[chunk], counts[chunk]), ranges(
            starts[chunk], counts[chunk]
        )


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, links: Iterable[Pairs]
) -> pa.RecordBatch:
    """Aggregate links between rows into `FINDINGS`, weighting each by the neighbour's `copies`."""
    node_ids, node_index = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    link_counts = np.zeros(len(node_ids), np.int64)
    for left, right in links:
        roots = union_edges(roots, node_index[left], node_index[right])
        np.add.at(link_counts, node_index[left], copies[right])
        np.add.at(link_counts, node_index[right], copies[left])
    has_links = link_counts > 0
    columns = {
        "node": node_ids[has_links],
        "root": node_ids[roots[has_links]],
        "links": link_counts[has_links],
    }
    return pa.record_batch(columns)


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Deduplicate by `fingerprint`, keeping the lowest `id`, its `node` and a `copies` count."""
    first = F.min(struct(isnull("id").alias("unnamed"), "id", "node"))
    deduplicated = items.groupBy("fingerprint").agg(
        first.alias("first"), F.count("*").alias("copies")
    )
    return deduplicated.select("fingerprint", "first.id", "first.node", "copies")


def components_with_link_counts(findings: DataFrame) -> DataFrame:
    """Aggregate `FINDINGS` into a component `label` and total `links` for each linked `node`."""
    findings = materialize(findings)
    link_counts = findings.groupBy("node").agg(F.sum("links").alias("links"))
    return component_labels(findings.drop("links")).join(link_counts, "node")


def with_duplicate_groups(
    items: DataFrame, deduplicated: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add `component_id`, `group_size` and `is_first` from each item's connected component.

    Exact duplicates are linked to each other, and an item with no match in `deduplicated` has no
    links. `component_id` is the smallest id in the item's group, and `is_first` is true for exactly
    one row, which has that id. If `labels` has a `links` column, `n_links` is also added.
    """
    labelled = materialize(
        deduplicated.join(materialise_lookup(labels), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("label", coalesce("label", "node"))
    )
    first = F.min(struct(isnull("id").alias("unnamed"), "id", "fingerprint", "node"))
    groups = labelled.groupBy("label").agg(
        first.alias("first"), F.sum("copies").alias("group_size")
    )
    group_lookup = materialise_and_join_lookup(
        labelled, groups, ["label"], "inner"
    ).drop("label", "id", "node")
    new_columns = {
        "component_id": coalesce("first.id", "id"),
        "group_size": coalesce("group_size", lit(1)),
        "is_first": coalesce("first.node", "node") == col("node"),
    }
    if "links" in labels.columns:
        new_columns["n_links"] = zeroifnull("links") + zeroifnull(col("copies") - 1)
    joined = materialise_and_join_lookup(items, group_lookup, ["fingerprint"], "left")
    return joined.withColumns(new_columns).select(*items.columns, *new_columns)
