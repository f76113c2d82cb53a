"""Compare spatial, graph and vector searches with brute-force reference implementations."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, current_date, explode, lit

from skyledger.climate.comparisons import similar_weather_cities
from skyledger.functions.geometry import chord_length, unit_vector
from skyledger.operators import neighbourhoods
from skyledger.operators.clusters import with_clusters
from skyledger.operators.components import connected_components
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.neighbourhoods import NeighbourhoodSearch, leave_one_out_median
from skyledger.operators.similarity import find_most_similar
from skyledger.spatial.rain import rain_systems
from tests.comparing import assert_rows, rows_of
from tests.samples import START, make_reading, table, write_tables


def haversine_distances_km(positions):
    lat, lon = np.radians(positions).T
    lon_term = (
        np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def create_places_df(spark, positions):
    rows = [{"id": i, "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(positions)]
    places_df = table(spark, "id BIGINT, lat DOUBLE, lon DOUBLE", rows)
    return places_df.withColumn("point", unit_vector(col("lat"), col("lon")))


def group_by_label(member_labels):
    groups = {}
    for member, label in member_labels:
        groups.setdefault(label, set()).add(member)
    return sorted(map(sorted, groups.values()))


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        old_label, new_label = labels[left], labels[right]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return group_by_label(labels.items())


@pytest.fixture(scope="module")
def positions():
    """Return coordinates covering dense and sparse regions, both poles, the antimeridian, duplicates and outliers."""
    rng = np.random.default_rng(5)
    antimeridian_points = rng.uniform([-0.7, 179.3], [0.7, 180.7], (40, 2))
    antimeridian_points[:, 1] = (antimeridian_points[:, 1] + 180) % 360 - 180
    return np.vstack(
        [
            rng.normal([48, 2], 0.02, (150, 2)).round(3),
            rng.uniform([44, -3], [51, 7], (250, 2)),
            rng.uniform([89, -180], [90, 180], (25, 2)),
            antimeridian_points,
            [[48.0, 2.0]] * 30 + [[-90, 10], [-90, -100], [0, 180], [0, -180]],
            rng.uniform([-80, -180], [80, 180], (30, 2)),
        ]
    )


@pytest.mark.parametrize(
    "chosen", [slice(None), slice(-2, None), slice(-1, None), slice(-5, None)]
)
def test_nearest_neighbours_match_brute_force(spark, positions, chosen):
    distances_km = haversine_distances_km(positions[chosen]).round(3)
    expected = []
    for place_id, row in enumerate(distances_km):
        neighbours = sorted(
            (float(d), other_id)
            for other_id, d in enumerate(row)
            if other_id != place_id
        )
        expected += [
            (place_id, rank, other_id, d)
            for rank, (d, other_id) in enumerate(neighbours[:3], start=1)
        ]
    assert_rows(
        find_nearest_neighbours(create_places_df(spark, positions[chosen]), 3), expected
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "batch_rows"), [(50, 8, 5), (400, 256, 10_000)]
)
def test_neighbourhood_aggregates_match_brute_force(
    spark, settings, positions, radius, tile_size, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    places_df = create_places_df(spark, positions).withColumns(
        {
            "date": lit(date(2023, 11, 1)),
            "weight": lit(1),
            "value": col("id") * 7 % 23 / 1,
        }
    )
    values = np.arange(len(positions)) * 7 % 23
    in_radius = haversine_distances_km(positions) <= radius
    is_neighbour = in_radius & ~np.eye(len(positions), dtype=bool)
    search = NeighbourhoodSearch(places_df, radius, tile_size)
    sites_df = places_df.select("point", "date", "weight").distinct()

    odd_ids_df = places_df.filter("id % 2 = 1").withColumn("weight", col("id"))
    means_df = (
        places_df.drop("value")
        .join(search.means(sites_df, odd_ids_df), "point")
        .select("id", "value")
    )
    weights = in_radius * np.arange(len(positions)) * (np.arange(len(positions)) % 2)
    expected = (
        np.average(values, weights=row) if row.any() else None for row in weights
    )
    assert_rows(means_df, enumerate(expected))

    middle_values_df = places_df.join(search.middles(sites_df, places_df), "point")
    assert_rows(
        middle_values_df.select("id", "size", leave_one_out_median(col("value"))),
        [
            (i, row.sum() + 1, np.median(values[row]) if row.any() else None)
            for i, row in enumerate(is_neighbour)
        ],
    )


def test_dense_region_aggregates_match_brute_force(spark):
    dense_positions = np.random.default_rng(9).uniform([0, 0], [0.8, 0.8], (2500, 2))
    values = np.arange(2500) * 7919 % 2503 / 1
    places_df = create_places_df(spark, dense_positions).withColumns(
        {"date": current_date(), "weight": lit(1), "value": col("id") * 7919 % 2503 / 1}
    )
    search = NeighbourhoodSearch(places_df, 50, tile_size=500)
    sites_df = places_df.drop("value")
    means_df = search.means(sites_df, places_df).select(
        "point", col("value").alias("mean")
    )
    result_df = places_df.join(search.middles(sites_df, places_df), "point").join(
        means_df, "point"
    )

    in_radius = haversine_distances_km(dense_positions) <= 50
    is_neighbour = in_radius & ~np.eye(2500, dtype=bool)
    expected = [
        (n, values[in_radius[n]].mean(), np.median(values[is_neighbour[n]]))
        for n in range(2500)
    ]
    assert_rows(
        result_df.select("id", "mean", leave_one_out_median(col("value"))), expected
    )


def test_doubling_density_less_than_triples_distance_comparisons(monkeypatch):
    comparison_counts = []
    original_in_range = neighbourhoods._in_range

    def in_range_spy(centres, points, radius):
        comparison_counts[-1] += len(centres) * len(points)
        return original_in_range(centres, points, radius)

    monkeypatch.setattr(neighbourhoods, "_in_range", in_range_spy)
    for size in (10_000, 20_000):
        points = np.random.default_rng(size).uniform(
            [1, 0, 0], [1, 0.01, 0.01], (size, 3)
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        comparison_counts.append(0)
        neighbourhoods.sum_within_radius(
            points, points, np.ones(size), chord_length(50)
        )
    assert comparison_counts[1] < 3 * comparison_counts[0] < 10_000**2


def test_nearby_dense_cells_merge_only_when_a_pair_is_within_radius(spark):
    # Two diagonal lines, just over 50 km apart. In one layer, an extra point is within 50 km of both.
    offsets = np.linspace(0, 0.1, 1500)
    line = np.column_stack([offsets, -offsets])
    points = np.vstack([line, line + 0.3185, [[0.051, -0.049]]])
    assert (
        haversine_distances_km(points)[:1500, 1500:3000].min()
        > 50
        > haversine_distances_km(points)[-1, 1500:3000].min()
    )
    layered_df = create_places_df(spark, points).withColumn(
        "layer", explode(lit([0, 1]))
    )
    clustered_df = with_clusters(layered_df.filter("id < 3000 OR layer = 1"), 50)
    assert rows_of(clustered_df.groupBy("layer").agg(count_distinct("cluster"))) == [
        (0, 2),
        (1, 1),
    ]


def test_clustering_is_transitive_and_partitioned_by_layer(spark, positions):
    layered_df = create_places_df(spark, positions).withColumn(
        "layer", col("id") % 5 == 0
    )
    nearby_pairs = np.argwhere(haversine_distances_km(positions) <= 50)
    edges = [(a, b) for a, b in nearby_pairs if (a % 5 == 0) == (b % 5 == 0)]
    actual = with_clusters(layered_df, 50).select("id", "cluster").collect()
    assert group_by_label(actual) == find_connected_components(
        range(len(positions)), edges
    )


def test_connected_components_of_chains_stars_and_sparse_graphs(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(500, node) for node in range(501, 560)]
    sparse = np.random.default_rng(6).choice(np.arange(1000, 1200), (110, 2)).tolist()
    edges = [(a, b) for a, b in chain + star + star + sparse if a != b]
    edges_df = table(spark, "a BIGINT, b BIGINT", [{"a": a, "b": b} for a, b in edges])
    actual = connected_components(edges_df).collect()
    assert group_by_label(actual) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(50_000).select("id", col("id") + 1)
    assert rows_of(
        connected_components(chain_df).groupBy("component").count(), "count"
    ) == [(50_001,)]


def create_vectors_df(spark, vectors):
    rows = [{"id": i, "vector": list(vector)} for i, vector in enumerate(vectors)]
    return table(spark, "id BIGINT, vector ARRAY<DOUBLE>", rows)


@pytest.mark.parametrize(("tolerance", "block_size"), [(1.0, 7), (1.2, 4096)])
def test_similarity_matches_are_within_tolerance(
    spark, settings, tolerance, block_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3 * block_size})
    rng = np.random.default_rng(7)
    centroids = rng.normal(0, 3, (12, 30))
    vectors = centroids[rng.integers(0, 12, 600)] + rng.normal(20, 1, (600, 30))
    vectors[:200] = vectors[0]
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(exact_distances, np.inf)

    matches = find_most_similar(
        create_vectors_df(spark, vectors), tolerance, block_size=block_size
    ).collect()

    assert sorted(row["id"] for row in matches) == list(range(600))
    for query_id, match_id, distance in matches:
        assert distance == pytest.approx(exact_distances[query_id, match_id])
        assert distance <= tolerance * exact_distances[query_id].min() * (1 + 1e-9)


def test_large_similarity_search_has_bounded_miss_rate(spark):
    vectors = np.random.default_rng(8).normal(0, 1, (12_000, 30))

    matches = find_most_similar(
        create_vectors_df(spark, vectors), tolerance=1.2, miss_rate=0.02
    ).collect()

    assert sorted(row["id"] for row in matches) == list(range(12_000))
    misses = 0
    for query_id, match_id, distance in sorted(matches)[:1500]:
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert match_id != query_id and distance == pytest.approx(
            exact_distances[match_id]
        )
        misses += distance > 1.2 * np.partition(exact_distances, 1)[1]
    assert misses <= 0.04 * 1500


def test_similar_weather_matches_only_cities_with_complete_series(spark, tmp_path):
    rng = np.random.default_rng(10)
    temps = rng.normal(15, 8, (200, 1)) + rng.normal(0, 2, (200, 30))
    rows = [
        make_reading(n, START + (day - 1) * 86400, temp)
        for (n, day), temp in np.ndenumerate(temps)
    ]
    data_dir = write_tables(tmp_path, raw_readings=[*rows, make_reading(200, START)])
    exact_distances = np.linalg.norm(temps[:, None] - temps, axis=2)
    np.fill_diagonal(exact_distances, np.inf)

    city_ids, match_ids, distances = zip(
        *rows_of(similar_weather_cities(spark, data_dir))
    )

    assert city_ids == tuple(range(200)) and distances == pytest.approx(
        exact_distances[city_ids, match_ids]
    )
    assert (distances <= 1.2 * exact_distances.min(axis=1)).mean() >= 0.98


def test_one_vector_has_no_match_and_two_match_each_other(spark):
    assert find_most_similar(create_vectors_df(spark, [[1.0, 1.0]])).isEmpty()
    pair_df = create_vectors_df(spark, [[0.0, 0.0], [3.0, 4.0]])
    assert_rows(find_most_similar(pair_df), [(0, 1, 5.0), (1, 0, 5.0)])


def test_rain_system_is_tracked_across_moves_splits_and_merges(spark):
    # City n lies on the equator, n times 0.3 degrees (33 km) east. Cities 90 and 91 are far away.
    rainy_cities_by_day = [[1, 90], [2], [3, 4, 5, 90], [2, 6], [3, 4, 5]]
    rows = [
        make_reading(city, START + day * 86400, lat=0.0, lon=0.3 * city, main="Rain")
        for day, cities in enumerate(rainy_cities_by_day)
        for city in cities
    ]
    rows += [
        rows[0],
        make_reading(91, START, lat=0.0, lon=27.3),
        make_reading(92, START, main="Rain"),
    ]
    systems_df = rain_systems(table(spark, "raw_readings", rows)).cache()

    assert rows_of(systems_df.select("system_id", "lifetime_days").distinct()) == [
        ("2023-11-01/1", 5),
        ("2023-11-01/90", 1),
        ("2023-11-03/90", 1),
    ]
    track_df = systems_df.filter(col("system_id") == "2023-11-01/1")
    assert_rows(
        track_df.select(
            F.day("date"), *"areas cities lon moved_km heading split merged".split()
        ),
        [
            (1, 1, 1, 0.3, None, None, False, False),
            (2, 1, 1, 0.6, 33.358, 90.0, False, False),
            (3, 1, 3, 1.2, 66.717, 90.0, False, False),
            (4, 2, 2, 1.2, 0.0, None, True, False),
            (5, 1, 3, 1.2, 0.0, None, False, True),
        ],
    )
    assert_rows(
        track_df.select("path_km", "mean_speed_kmh").distinct(),
        [(100.075, 100.075 / 96)],
    )
