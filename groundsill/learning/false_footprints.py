"""Detection of false-positive machine-generated building footprints, using only shape features."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, arrow_udf, col, expr, floor, lit

from groundsill.functions.batches import build_struct_array
from groundsill.functions.shapes import Shapes
from groundsill.learning.shape_types import SHAPE_FEATURES, with_shape_features
from groundsill.sources.tables import FOOTPRINT_KEY

_FEATURE_COLUMNS = (*SHAPE_FEATURES, "elongation", "squareness")
_SCORE_STEPS = 10_000


def _compute_edge_alignment(rings: pa.Array) -> pa.Array:
    """Compute the length-weighted alignment of each shell's edges, from 0 to 1.

    ``elongation`` measures alignment with one axis, and ``squareness`` with two perpendicular axes.
    """
    shapes = Shapes.from_arrow(rings)
    shell_edges = shapes.keep_points(shapes.is_shell()[shapes.ring_of_point]).edges()
    edge_vectors = (shell_edges.x1 - shell_edges.x0) * np.cos(
        np.radians(shell_edges.y0)
    ) + 1j * (shell_edges.y1 - shell_edges.y0)
    length = np.abs(edge_vectors)

    def compute_alignment(n_directions: int) -> np.ndarray:
        moments = length * (edge_vectors / length) ** n_directions
        real_sum, imag_sum, perimeter = (
            np.bincount(shell_edges.shape, v, shapes.size)
            for v in (moments.real, moments.imag, length)
        )
        return np.hypot(real_sum, imag_sum) / perimeter

    return build_struct_array(
        elongation=compute_alignment(2), squareness=compute_alignment(4)
    )


def with_features(footprints: DataFrame) -> DataFrame:
    """Replace ``rings`` with a ``features`` vector of size, compactness, detail, elongation and squareness."""
    alignments = arrow_udf(
        _compute_edge_alignment, "struct<elongation:double, squareness:double>"
    )("rings")
    features_df = (
        with_shape_features(footprints)
        .withColumn("walls", alignments)
        .selectExpr("* EXCEPT (walls)", "walls.*")
    )
    return features_df.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    ).drop("rings", *_FEATURE_COLUMNS)


def build_training_set(footprints: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build one training example per review that has a non-null verdict and a matching footprint.

    Returns ``review_id``, ``features``, ``label`` (1 if not a building) and ``reviewed_at``.
    """
    decided_verdicts = verdicts.filter("is_building IS NOT NULL").dropDuplicates(
        ["review_id"]
    )
    features_df = with_features(footprints.join(decided_verdicts, list(FOOTPRINT_KEY)))
    return features_df.selectExpr(
        "review_id", "features", "double(NOT is_building) AS label", "reviewed_at"
    )


def train_classifier(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of :func:`build_training_set`."""
    # A weak prior for each class keeps the fit defined when the training set is empty or has only one class.
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(_FEATURE_COLUMNS))).alias(
            "features"
        ),
        expr("double(id) AS label"),
        lit(1e-3).alias("weight"),
    )
    examples = (
        training_df.sortWithinPartitions("review_id")
        .selectExpr("features", "label", "1D AS weight")
        .union(prior_df)
    )
    return LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(examples)


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the probability that the footprint is not a building."""
    scored_df = model.transform(features_df).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return scored_df.select(*features_df.drop("features").columns, "score")


def evaluate_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row with the count of each class and ``auc``, the area under the ROC curve.

    Scores are first aggregated into 10,001 bins, so only the bins need to be sorted.
    """
    score_bins = scored_df.groupBy(
        floor(col("score") * _SCORE_STEPS).alias("step")
    ).agg(
        expr("count_if(label = 1) AS n_false"),
        expr("count_if(label = 0) AS n_buildings"),
    )
    n_buildings_below = (
        F.sum("n_buildings").over(Window.orderBy("step")) - col("n_buildings") / 2
    )
    return score_bins.withColumn("outranked", n_buildings_below).agg(
        expr("coalesce(sum(n_false), 0) AS n_false"),
        expr("coalesce(sum(n_buildings), 0) AS n_buildings"),
        expr(
            "try_divide(sum(n_false * outranked), double(sum(n_false)) * sum(n_buildings)) AS auc"
        ),
    )
