from collections import Counter

import numpy as np
import pytest

from groundsill.operators import neighbours
from tests.support.costs import counted
from tests.support.model import great_circle_distance, group_by_key, groups_of
from tests.support.odd_tables import STEP_DEGREES, make_box
from tests.support.rows import assert_rows_equal, make_input_df, collect_rows

# 50 m in degrees of longitude at the equator.
LINK_DISTANCE_DEGREES = 50 / 111_319.4908


@pytest.fixture
def piles(monkeypatch) -> np.ndarray:
    """Return centres in dense clusters roughly 50 m apart, one of them across the antimeridian."""
    monkeypatch.setattr(neighbours, "CLUMP", 8)
    rng = np.random.default_rng(1)
    offsets, spreads = np.repeat(
        [(0, 0.01), (1, 0.01), (2.05, 0), (2.6, 0.5)], 40, axis=0
    ).T
    x = (offsets + spreads * rng.uniform(-1, 1, 160)) * LINK_DISTANCE_DEGREES
    y = spreads * rng.uniform(-1, 1, 160) * LINK_DISTANCE_DEGREES
    return np.column_stack(((x - LINK_DISTANCE_DEGREES / 2) % 360 - 180, y))


def find_neighbours_in_radius(centres) -> list[np.ndarray]:
    return [
        np.setdiff1d(
            np.flatnonzero(great_circle_distance(centre, centres.T) <= 50), idx
        )
        for idx, centre in enumerate(centres)
    ]


def test_neighbour_counts_are_exact_for_clusters_partly_within_radius(spark, piles):
    rows = [
        ("", idx, x, y, float(idx % 3)) for idx, (x, y) in enumerate(piles.tolist())
    ]
    centres_df = spark.createDataFrame(
        rows, "file string, idx bigint, x double, y double, height double"
    )
    expected = [
        (
            "",
            idx,
            idx % 3,
            len(neighbour_ids),
            (neighbour_ids % 3 < idx % 3).sum(),
            idx % 3 - (neighbour_ids % 3).mean(),
        )
        for idx, neighbour_ids in enumerate(find_neighbours_in_radius(piles))
    ]
    assert_rows_equal(
        neighbours.compare_with_neighbours(centres_df, "height", 50), expected, 2
    )


def test_clusters_merge_only_if_a_member_pair_is_within_link_distance(spark, piles):
    footprints = [
        ("", idx, [make_box(x - STEP_DEGREES / 2, y - STEP_DEGREES / 2)])
        for idx, (x, y) in enumerate(piles.tolist())
    ]
    groups = groups_of(
        range(len(piles)),
        [
            (a, b)
            for a, neighbour_ids in enumerate(find_neighbours_in_radius(piles))
            for b in neighbour_ids
        ],
    )
    result_df = neighbours.cluster_settlements(
        make_input_df(spark, "footprints", footprints), 50
    ).select("idx", "leader.idx", "n_members")
    assert len(groups) == 2
    assert_rows_equal(
        result_df.toDF("idx", "root", "n"),
        [(idx, group[0], len(group)) for group in groups for idx in group],
        1,
    )


def test_targets_are_replicated_only_to_levels_with_nearby_probes(spark):
    probe_rows = [
        (0.0, 1.0, 10.0, 0),
        (50.0, 1.0, 100.0, 1),
        (50.0, 1.0, 1e4, 2),
        (179.0, 1.0, 5e5, 3),
    ]
    probes_df = spark.createDataFrame(
        probe_rows, "x double, y double, radius_m double, level int"
    )
    targets_df = spark.createDataFrame(
        [(x, 1.0) for x in (0.0, 50.0, 100.0, -178.0)], "near_x double, near_y double"
    )
    replicated_df = neighbours.replicate_to_search_levels(
        targets_df, probes_df, [2.0**-12, 2.0**-10, 2.0**-2, 16.0]
    )
    assert sorted(collect_rows(replicated_df.select("near_x", "level"))) == [
        (-178, 3),
        (0, 0),
        (50, 1),
        (50, 2),
    ]


def generate_clustered_centres(size: int) -> list[tuple]:
    """Generate (file, idx, x, y) points whose density decreases with distance from the cluster centre."""
    coordinates = (20.3, 60.2) + 0.01 * np.random.default_rng(2).standard_t(
        3, (size, 2)
    )
    return [("/town", idx, x, y) for idx, (x, y) in enumerate(coordinates.tolist())]


def make_footprints_at(points) -> list[tuple]:
    return [
        (file, idx, [make_box(x - STEP_DEGREES / 2, y - STEP_DEGREES / 2)])
        for file, idx, x, y in points
    ]


def brute_force_knn(points, k: int) -> list[tuple]:
    """Rank the ``k`` nearest neighbours per key by brute force, skipping query rows that occur more than ``k`` times."""
    centres, row_counts, candidates = (
        np.array([point[2:] for point in points]),
        Counter(points),
        [],
    )
    for point in (point for point in points if row_counts[point] <= k):
        distances_m = great_circle_distance(point[2:], centres.T)
        neighbour_indices = (
            i
            for i in np.argsort(distances_m, kind="stable")[: k + 2]
            if points[i][:2] != point[:2]
        )
        candidates += [
            (point[:2], (*points[i][:2], distances_m[i])) for i in neighbour_indices
        ]
    rankings = {
        key: sorted(matches, key=lambda row: row[2])[:k]
        for key, matches in group_by_key(candidates).items()
    }
    return [
        (*key, rank, *row)
        for key, matches in rankings.items()
        for rank, row in enumerate(matches, 1)
    ]


def test_nearest_finds_most_neighbours_without_join(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000})
    points = generate_clustered_centres(4_000)
    with counted(spark) as metrics:
        actual = collect_rows(
            neighbours.nearest(
                make_input_df(spark, "footprints", make_footprints_at(points)), 3
            )
        )
    assert_rows_equal(actual, brute_force_knn(points, 3), 3, tolerance=1e-6)
    # Sorting shuffles one row per footprint, and ranking shuffles three.
    assert 4 * len(points) <= metrics["rows_shuffled"] < 9 * len(points)


@pytest.mark.parametrize(
    ("k", "beyond_the_map"), [(1, []), (12, []), (3, [("/wrapped", 1, 380.3, 60.2)])]
)
def test_nearest_handles_null_keys_duplicate_keys_coincident_points_and_empty_rings(
    spark, k, beyond_the_map
):
    points = [
        *generate_clustered_centres(600),
        (None, -1, 20.301, 60.201),
        ("/unnumbered", None, 20.302, 60.199),
        *[("/twice", 1, 20.299, 60.202)] * 2,
        *(("/moved", 1, x, 60.198) for x in (20.29, 20.31)),
        *(("/pile", idx, 20.305, 60.205) for idx in range(30)),
        *(("/date-line", idx, x, 0.5) for idx, x in enumerate((179.999, -179.998))),
        *beyond_the_map,
    ]
    footprints_df = make_input_df(
        spark,
        "footprints",
        [*make_footprints_at(points), ("/empty", 1, []), ("/empty", 2, None)],
    )
    assert_rows_equal(
        neighbours.nearest(footprints_df, k),
        brute_force_knn(points, k),
        3,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_returns_all_neighbours_when_fewer_than_k_exist(spark, size):
    footprints_df = make_input_df(
        spark, "footprints", make_footprints_at(generate_clustered_centres(3))
    ).filter(f"idx < {size}")
    assert_rows_equal(
        neighbours.nearest(footprints_df, 3),
        brute_force_knn(generate_clustered_centres(3)[:size], 3),
        3,
        tolerance=1e-6,
    )
