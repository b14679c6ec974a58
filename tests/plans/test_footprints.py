from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest

from groundsill.plans import footprints as plans
from tests.support import exact
from tests.support.model import (
    get_accepted_footprints,
    centre,
    great_circle_distance,
    envelopes,
    ground_area,
    group_by_key,
    groups_of,
    iou,
    combined_min_max,
    find_intersecting_boxes,
    mercator,
    transform_points,
    perimeter,
    rasterize,
)
from tests.support.rows import assert_rows_equal, collect_rows


def iter_centre_distances(model, keys):
    """Yield each footprint's centre-to-centre distances to all given footprints, with infinity for itself."""
    centres = np.array([centre(model.footprints[key]) for key in keys])
    for k, origin in enumerate(centres):
        yield np.where(
            np.arange(len(keys)) == k, np.inf, great_circle_distance(origin, centres.T)
        )


def find_candidate_pairs(model):
    boxes = envelopes(model.footprints)
    return [(a, b) for a, b in find_intersecting_boxes(boxes, boxes) if a < b]


def test_footprint_measures(spark, tables, model):
    expected = [
        (
            *key,
            *exact.envelope(rings),
            len(rings) - 1,
            sum(map(len, rings)),
            ground_area(rings),
            perimeter(rings),
        )
        for key, rings in model.footprints.items()
    ]
    assert_rows_equal(
        plans.footprint_measures(spark, tables), expected, 2, tolerance=1e-8
    )


def test_mercator_footprints(spark, tables, model):
    expected = [
        (*key, transform_points(rings, mercator))
        for key, rings in model.footprints.items()
    ]
    assert_rows_equal(
        plans.mercator_footprints(spark, tables), expected, 2, tolerance=2e-9
    )


def test_built_up_raster(spark, tables, model):
    def to_pixels(x, y):
        return (x + 180) * 3600 + Fraction(1, 2), (90 - y) * 3600 + Fraction(1, 2)

    coverages = (
        rasterize(rings, to_pixels, 360 * 3600 + 1, 180 * 3600 + 1)
        for rings in model.footprints.values()
    )
    pixels = group_by_key(entry for coverage in coverages for entry in coverage.items())
    expected = [
        (*pixel, len(fractions), float(sum(fractions)))
        for pixel, fractions in pixels.items()
    ]
    assert_rows_equal(plans.built_up_raster(spark, tables), expected, 2)


def cycle(ring):
    vertices = [point for point, _ in groupby(ring)][:-1]
    start = vertices.index(min(vertices))
    vertices = vertices[start:] + vertices[:start]
    return tuple(min(vertices, vertices[:1] + vertices[:0:-1]))


def test_duplicate_footprints(spark, tables, model):
    keys_by_shape = group_by_key(
        ((cycle(r[0]), frozenset(map(cycle, r[1:]))), key)
        for key, r in model.footprints.items()
    )
    expected = [
        (*key, *min(keys), len(keys))
        for keys in keys_by_shape.values()
        for key in keys
        if len(keys) > 1
    ]
    assert_rows_equal(plans.duplicate_footprints(spark, tables), expected, 2)


def test_overlapping_footprints(spark, tables, model):
    pairs = [
        (*a, *b, iou(model.footprints[a], model.footprints[b]))
        for a, b in find_candidate_pairs(model)
    ]
    assert_rows_equal(
        plans.overlapping_footprints(spark, tables),
        [pair for pair in pairs if pair[-1] > 1e-10],
        4,
    )


def test_release_diff(spark, tables, model):
    old = model.footprints
    new = get_accepted_footprints(model.judged_lines)
    iou_by_pair = {
        (a, b): iou(old[a], new[b])
        for a, b in find_intersecting_boxes(envelopes(old), envelopes(new))
    }
    matched = {pair: score for pair, score in iou_by_pair.items() if score >= 0.5}
    expected = [(*a, *b, "kept", score) for (a, b), score in matched.items()]
    expected += [
        (*a, None, None, "removed", None) for a in old.keys() - {a for a, _ in matched}
    ]
    expected += [
        (None, None, *b, "added", None) for b in new.keys() - {b for _, b in matched}
    ]
    assert_rows_equal(plans.release_diff(spark, tables), expected, 4)


def test_nearest_footprints(spark, tables, model):
    keys = list(model.footprints)
    index_by_key = {key: k for k, key in enumerate(keys)}
    actual = group_by_key(
        (row[:2], row[2:])
        for row in sorted(collect_rows(plans.nearest_footprints(spark, tables)))
    )
    for key, distances in zip(keys, iter_centre_distances(model, keys)):
        nearest = np.argsort(distances, kind="stable")[: min(3, len(keys) - 1)]
        assert [row[0] for row in actual[key]] == [1, 2, 3][
            : len({row[1:3] for row in actual[key]})
        ]
        for (_, file, idx, distance_m), k in zip(actual[key], nearest, strict=True):
            assert [distance_m, distances[index_by_key[file, idx]]] == pytest.approx(
                [distances[k]] * 2, abs=1e-6
            )
            assert (file, idx) == keys[k] or centre(
                model.footprints[file, idx]
            ) != centre(model.footprints[keys[k]])


def test_relative_elevation(spark, tables, model):
    keys = [key for key, summary in model.summaries.items() if summary.values]
    expected = []
    min_elevations = np.array([model.summaries[key].low for key in keys])
    for key, elevation, distances in zip(
        keys, min_elevations, iter_centre_distances(model, keys)
    ):
        neighbours = min_elevations[distances <= 100]
        expected.append(
            (
                *key,
                elevation,
                len(neighbours),
                (neighbours < elevation).sum(),
                elevation - neighbours.mean() if len(neighbours) else None,
            )
        )
    assert_rows_equal(plans.relative_elevation(spark, tables), expected, 2)


def test_settlement_clusters(spark, tables, model):
    keys = list(model.footprints)
    edges = [
        (key, keys[k])
        for key, distances in zip(keys, iter_centre_distances(model, keys))
        for k in np.flatnonzero(distances <= 50)
    ]
    expected = [
        (*key, *cluster[0], len(cluster))
        for cluster in groups_of(keys, edges)
        for key in cluster
    ]
    assert_rows_equal(plans.settlement_clusters(spark, tables), expected, 2)


def test_dissolved_blocks(spark, tables, model):
    shapes = {key: exact.exactly(rings) for key, rings in model.footprints.items()}
    edges = [
        (a, b)
        for a, b in find_candidate_pairs(model)
        if exact.intersects(shapes[a], shapes[b])
    ]
    blocks = {component[0]: component for component in groups_of(shapes, edges)}
    rows = collect_rows(plans.dissolved_blocks(spark, tables))
    expected = [
        (*root, len(keys), *combined_min_max(map(model.summaries.get, keys)))
        for root, keys in blocks.items()
    ]
    assert_rows_equal([row[:3] + row[5:] for row in rows], expected, 2)
    for file, idx, _, polygons, union_ratio, _, _ in rows:
        members, polygons = [shapes[key] for key in blocks[file, idx]], list(
            map(exact.exactly, polygons)
        )
        union_area = (
            exact.overlay_area(members, any)
            if len(members) > 1
            else exact.area(members[0])
        )
        assert union_ratio == pytest.approx(
            float(union_area / sum(map(exact.area, members)))
        )
        assert float(sum(map(exact.area, polygons)) / union_area) == pytest.approx(1)
        assert all(map(exact.is_valid, polygons))
        assert all(
            len(points) == 1
            for a, b in combinations(polygons, 2)
            for points in exact.edge_intersections(a, b)
        )
