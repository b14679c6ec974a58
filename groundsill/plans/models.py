"""Jobs that train a model, save it and apply it to all footprints."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from groundsill.learning import false_footprints
from groundsill.learning.ground import GroundModel
from groundsill.learning.shape_types import ShapeTypes, with_shape_features
from groundsill.operators.points import sample_points
from groundsill.plans.dataset import Dataset
from groundsill.sinks.tables import resolve_output_folder, write_table
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.workspace import materialise

# Labels from this timestamp onwards are held out from training so that they can be used for evaluation.
HELD_OUT_FROM = datetime(2024, 3, 22, tzinfo=UTC)


def ground_elevation_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a terrain correction model on field measurements, and return the prediction at each measured point.

    Saves the model and a corrected ground elevation for every footprint that has terrain data.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "ground-model")
    sampled = sample_points(dataset.points(), dataset.terrain()).filter(
        "pixel_m IS NOT NULL"
    )
    points = materialise(
        sampled.withColumns(
            {
                "terrain_m": coalesce("bilinear_m", "pixel_m"),
                "held_out": col("measured_at") >= held_out_from,
            }
        )
    )
    model = GroundModel.fit(points.filter("NOT held_out")).save(folder.child("model"))
    write_table(
        model.under_footprints(dataset.footprints(), dataset.terrain()),
        folder,
        "ground_elevations",
    )
    return model.predict(points).select(
        "point_id", "held_out", "pixel_m", "predicted_m"
    )


def false_footprint_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a classifier on manual reviews to detect non-buildings, and score every footprint from 0 to 1.

    Saves the model and its evaluation metrics on the held-out reviews. ``output`` must not already contain a model.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "classifier", fresh=True)
    labels = materialise(
        false_footprints.build_training_set(
            dataset.footprints(), dataset.table("footprint_reviews")
        )
    )
    is_held_out = col("reviewed_at") >= held_out_from
    model = false_footprints.train_classifier(labels.filter(~is_held_out))
    model.save(folder.child("model"))
    write_table(
        false_footprints.evaluate_scores(
            false_footprints.score(model, labels.filter(is_held_out))
        ),
        folder,
        "quality",
    )
    return false_footprints.score(
        model, false_footprints.with_features(dataset.footprints(all_cores=True))
    )


def footprint_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, n_types: int = 6
) -> DataFrame:
    """Cluster all footprints by size and shape, saving the scaling parameters and cluster centroids."""
    folder = resolve_output_folder(spark, output, "shape-types")
    shape_features = materialise(
        with_shape_features(Dataset(spark, data_dir).footprints(all_cores=True)).drop(
            "rings"
        )
    )
    model = ShapeTypes.fit(shape_features, n_types)
    model.save(folder)
    return shape_features.select(*FOOTPRINT_KEY, model.nearest().alias("cluster"))
