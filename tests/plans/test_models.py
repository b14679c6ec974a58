import math

import numpy as np
import pytest

from groundsill.learning.ground import GroundModel
from groundsill.learning.shape_types import ShapeTypes, with_shape_features
from groundsill.plans import models as plans
from groundsill.sinks.tables import BatchTable
from groundsill.storage import Folder
from tests.support.model import ground_area, perimeter
from tests.support.odd_tables import make_box
from tests.support.rows import (
    COLUMNS,
    append_parquet_file,
    assert_rows_equal,
    make_input_df,
    read_rows,
    collect_rows,
)


def test_ground_elevation_model_covers_all_points_and_footprints_with_terrain(
    spark, tables, model, tmp_path
):
    rows = collect_rows(plans.ground_elevation_model(spark, tables, str(tmp_path)))
    sampled = [
        (point_id, timestamp >= plans.HELD_OUT_FROM, model.terrain_at(x, y))
        for point_id, x, y, _, timestamp in model.points
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [row for row in sampled if row[2] is not None], 1
    )
    assert all(math.isfinite(row[3]) for row in rows)
    corrected_df = (
        BatchTable(spark, f"{tmp_path}/ground_elevations")
        .read()
        .filter("ground_m IS NOT NULL")
    )
    assert_rows_equal(
        corrected_df.select("file", "idx"),
        [key for key, s in model.summaries.items() if s.values],
        2,
    )


def replace_table_rows(folder, tables, name, rows) -> str:
    """Write `rows` as table `name` in `folder`, symlink the other input tables, and return the folder path."""
    append_parquet_file(folder, name, rows)
    for other in COLUMNS.keys() - {name}:
        (folder / f"{other}.parquet").symlink_to(f"{tables}/{other}.parquet")
    return str(folder)


def test_ground_elevation_model_halves_holdout_error_without_label_leakage(
    spark, sample_tables, tmp_path
):
    points = read_rows(sample_tables, "ground_points")
    holdout_labels = {
        row[0]: row[3]
        for row in points
        if row[4] >= plans.HELD_OUT_FROM and row[3] is not None
    }
    rows = collect_rows(plans.ground_elevation_model(spark, sample_tables))
    errors = np.array(
        [
            np.subtract(row[2:], holdout_labels[row[0]])
            for row in rows
            if row[0] in holdout_labels
        ]
    )
    baseline_error, model_error = np.nanmedian(np.abs(errors), axis=0)
    assert len(errors) >= 100 and model_error <= baseline_error / 2
    relabelled = [
        (*row[:3], 0.0 if row[0] in holdout_labels else row[3], row[4])
        for row in reversed(points)
    ]
    rerun_df = plans.ground_elevation_model(
        spark, replace_table_rows(tmp_path, sample_tables, "ground_points", relabelled)
    )
    assert_rows_equal(rerun_df, rows, 1)


def test_holdout_labels_do_not_affect_classifier_scores(spark, odd_tables, tmp_path):
    reviews = reversed(read_rows(odd_tables, "footprint_reviews"))
    flipped = [
        (*row[:3], not row[3] if row[4] >= plans.HELD_OUT_FROM else row[3], row[4])
        for row in reviews
    ]
    rerun_df = plans.false_footprint_classifier(
        spark, replace_table_rows(tmp_path, odd_tables, "footprint_reviews", flipped)
    )
    assert_rows_equal(
        rerun_df, collect_rows(plans.false_footprint_classifier(spark, odd_tables)), 2
    )


def test_false_footprint_classifier(spark, tables, model, tmp_path):
    scores = {
        row[:2]: row[2]
        for row in collect_rows(
            plans.false_footprint_classifier(spark, tables, str(tmp_path))
        )
    }
    assert scores.keys() == model.footprints.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    holdout = [
        row
        for row in model.distinct_rows("footprint_reviews")
        if row[4] >= plans.HELD_OUT_FROM
    ]
    false_scores, true_scores = (
        [scores[r[1:3]] for r in holdout if r[3] is label and r[1:3] in scores]
        for label in (False, True)
    )
    (report,) = collect_rows(BatchTable(spark, f"{tmp_path}/quality").read())
    assert report[:2] == (len(false_scores), len(true_scores))
    if min(len(false_scores), len(true_scores)) >= 30:
        auc = (np.sign(np.subtract.outer(false_scores, true_scores)).mean() + 1) / 2
        assert auc >= 0.8 and report[2] == pytest.approx(auc, abs=0.005)


def test_footprint_shape_clusters(spark, tables, model, tmp_path):
    clusters = {
        row[:2]: row[2]
        for row in collect_rows(
            plans.footprint_shape_clusters(spark, tables, str(tmp_path))
        )
    }
    assert clusters.keys() == model.footprints.keys()
    measures = [
        (ground_area(r), perimeter(r), sum(map(len, r)))
        for r in map(model.footprints.get, clusters)
    ]
    area, length, n_points = np.transpose(measures)
    features = np.column_stack(
        (np.log(area), 4 * math.pi * area / length**2, np.log(n_points))
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array(list(clusters.values()))
    assert set(labels) == set(range(6))
    centroids = np.array([scaled[labels == k].mean(axis=0) for k in range(6)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all() and (
        squared_distances.argmin(axis=1) == labels
    ).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (scaled**2).sum()
    )
    assert ShapeTypes.load(Folder(str(tmp_path))).means == pytest.approx(
        features.mean(axis=0)
    )


@pytest.mark.parametrize(
    "sides", [(1, 1.001, 1.002, 1.003, 1.05, 2, 4, 40), (1, 1.001, 40), (1,)]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, sides):
    squares = [
        ("", idx, [make_box(0, 0, side * 1e-4)]) for idx, side in enumerate(sides * 50)
    ]
    features_df = with_shape_features(make_input_df(spark, "footprints", squares))
    clusters_df = features_df.select(
        ShapeTypes.fit(features_df, 6).nearest()
    ).distinct()
    assert sorted(collect_rows(clusters_df)) == [
        (k,) for k in range(min(6, len(sides)))
    ]


def test_ground_model_learns_large_offset_despite_outliers(spark):
    rows = [
        (0.5, 0.5, 1000.0, 700 + noise) for noise in (-1e9, -0.5, -0.1, 0.3, 0.4, 1e300)
    ]
    points_df = spark.createDataFrame(
        rows, "x double, y double, terrain_m double, measured_m double"
    )
    assert GroundModel.fit(points_df).predict(
        points_df
    ).first().predicted_m == pytest.approx(700.1)
