"""Tests for the shuffle volume of tiled comparisons on a dense cluster of 1-D points."""

import pytest
from pyspark.sql.functions import expr

from skyledger.llm import tiles
from tests.support import assert_rows, table

CROWD, BLOCKS = 20_000, 100


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cluster_is_not_shuffled_once_per_block(spark, count_links):
    shuffled_row_counts = []

    def make_comparator(max_distance):
        def compare_batches(batches):
            for rows in tiles.rebatch_by_tile(batches):
                positions = rows["at"].to_numpy()
                links = (
                    (
                        a[abs(positions[a] - positions[b]) <= max_distance],
                        b[abs(positions[a] - positions[b]) <= max_distance],
                    )
                    for a, b in tiles.iter_tile_pairs(rows)
                )
                yield tiles.summarise_links(
                    rows["node"].to_numpy(), rows["copies"].to_numpy(), links
                )

        def compare_tiles(tiled):
            shuffled_row_counts.append(tiled.count())
            return tiled.mapInArrow(compare_batches, tiles.FINDINGS)

        return compare_tiles

    # The cluster is at position 0. Node -1 links to all of it, -2 only to -1, and -3 is isolated.
    position = expr("CASE id WHEN -1 THEN 2 WHEN -2 THEN 4 WHEN -3 THEN 9 ELSE 0 END")
    members = spark.range(-3, CROWD).withColumn("at", position)
    members = members.selectExpr("7L AS bucket", "id AS node", "1L AS copies", "at")
    block_counts = table(spark, "bucket long, blocks long", [(7, BLOCKS)])
    if count_links:
        labels = tiles.components_with_link_counts(
            tiles.count_all_links(
                members, block_counts, make_comparator(2), make_comparator(1)
            )
        )
        assert_rows(
            labels.groupBy("links").count(), [(CROWD, CROWD), (CROWD + 1, 1), (1, 1)]
        )
    else:
        labels = tiles.find_components(members, block_counts, make_comparator(2))
    assert_rows(labels.groupBy("label").count().drop("label"), [(CROWD + 2,)])
    assert sum(shuffled_row_counts) < 4 * CROWD
