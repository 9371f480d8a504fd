"""Test neighbour search, station grouping and storm detection against brute-force results."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from skyledger.analysis.events import find_storms
from skyledger.analysis.network import group_colocated_stations
from skyledger.operators.components import with_components
from skyledger.operators.proximity import nearest_neighbours
from skyledger.session import override_conf
from tests.support import assert_rows, day, raw_table, reading, stations_table, table


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (a, b)
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


def connected_components(nodes, edges):
    """Return the connected components as a set of frozensets of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


@pytest.fixture(scope="module")
def positions():
    """Return sparse points, clusters of varying density, and polar and antimeridian points."""
    rng = random.Random(6)

    def make_cluster(size, latitude, longitude, spread):
        return [
            (
                latitude - rng.uniform(0, spread),
                longitude + rng.uniform(-spread, spread),
            )
            for _ in range(size)
        ]

    points = [
        *make_cluster(60, 40.5, -3, 1.0),
        *make_cluster(250, 40, -3, 0),
        *make_cluster(100, 40.2, -3.1, 1e-7),
        *make_cluster(300, 40.1, -2.9, 0.1),
        *make_cluster(150, 10.0, 10, 0.0005),
        *make_cluster(150, 10.01847, 10, 0.0005),
        *make_cluster(150, 10.03700, 10, 0.0005),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in make_cluster(40, -17, 180, 0.05)
        ),
        *((90 - rng.uniform(0, 0.05), rng.uniform(-180, 180)) for _ in range(30)),
        *((0.0, 60 + step * 0.0179) for step in range(40)),
        (-60.0, 0.0),
    ]
    rng.shuffle(points)
    return dict(enumerate(points))


@pytest.fixture
def stations(spark, positions):
    return stations_table(
        spark, [(station_id, *position) for station_id, position in positions.items()]
    )


def test_nearest_neighbours_are_exact_in_dense_clusters(stations, positions):
    expected = []
    for station_id, origin in positions.items():
        candidates = sorted(
            (haversine_metres(origin, point), n)
            for n, point in positions.items()
            if n != station_id
        )
        nearest = [
            (n, distance) for distance, n in candidates[:5] if distance <= 50_000
        ]
        expected += [
            (station_id, rank, *neighbour)
            for rank, neighbour in enumerate(nearest, start=1)
        ]
    assert_rows(nearest_neighbours(stations), expected)


def test_colocated_groups_are_exact_in_dense_clusters(
    stations, positions, without_broadcasts
):
    pairs = combinations(positions, 2)
    edges = [
        (a, b) for a, b in pairs if haversine_metres(positions[a], positions[b]) <= 2000
    ]
    groups = connected_components(positions, edges)
    expected = [
        (station_id, min(group), len(group)) for group in groups for station_id in group
    ]
    assert_rows(group_colocated_stations(stations), expected)


def test_connected_components_of_path_and_star_graphs_spanning_many_tasks(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(-(10**15), 10**15), 3000)
    edges = [
        *pairwise(nodes[:1000]),
        *((nodes[1000], leaf) for leaf in nodes[1001:2000]),
    ]
    edges += [tuple(rng.choices(nodes[2000:], k=2)) for _ in range(600)]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with override_conf(spark, small_batch_conf):
        labelled_df = with_components(
            table(spark, "id long", [(node,) for node in nodes]),
            "id",
            table(spark, "a long, b long", edges),
        )
    actual = defaultdict(list)
    for node, component in labelled_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, connected_components(nodes, edges))
    )


def test_storms_span_consecutive_days_and_the_antimeridian(spark):
    locations = [
        (1, 0.1, 179.9),
        (2, -0.1, -179.9),
        (3, -0.6, -179.4),
        (4, 0.1, 178.9),
        (5, 99, 0),
    ]
    heavy_rain = [
        (2, 0, 30.0),
        (1, 0, 31.0),
        (3, 1, 70.0),
        (2, 2, 32.0),
        (2, 4, 33.0),
        (4, 0, 34.0),
    ]
    ignored = [(2, 3, 29.9), (2, 3, 2001.0), (5, 0, 50.0), (6, 0, 50.0)]
    rows = [
        reading(station_id, day(offset), rain=rain)
        for station_id, offset, rain in heavy_rain * 2 + ignored
    ]
    assert_rows(
        find_storms(raw_table(spark, rows), stations_table(spark, locations)),
        [
            (day(0), 1, day(2), 3, 4, 70.0),
            (day(0), 4, day(0), 1, 1, 34.0),
            (day(4), 2, day(4), 1, 1, 33.0),
        ],
    )
