"""Cluster footprints into shape types by size and shape using k-means."""

import json
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, struct

from groundsill.functions.geometry import ground_area, perimeter
from groundsill.functions.sql import sql_double
from groundsill.storage import Folder
from groundsill.workspace import materialise

SHAPE_FEATURES = ("log_area", "compactness", "log_points")

# Bin width, in standard deviations, used to pre-aggregate the features when fitting the initial centroids.
_FEATURE_BIN_SIZE = 1 / 32

# Lloyd iterations over the full dataset stop when the next one would reassign at most this fraction of rows.
_CONVERGENCE_TOLERANCE = 0.01

# Feature vectors within this squared distance differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-24
_MODEL_FILE = "shape_types.json"


def with_shape_features(footprints: DataFrame) -> DataFrame:
    """Add log ground area, compactness (1 for a circle) and log point count."""
    return footprints.withColumns(
        {"_area": ground_area(), "_perimeter": perimeter()}
    ).selectExpr(
        "* EXCEPT (_area, _perimeter)",
        "ln(greatest(_area, 1e-12D)) AS log_area",
        "4 * pi() * _area / pow(_perimeter, 2) AS compactness",
        "ln(size(flatten(rings))) AS log_points",
    )


class ShapeTypes(NamedTuple):
    """Feature scaling parameters and cluster centroids in standardised units, ordered by ascending footprint area."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def _scaled(self) -> list[str]:
        return [
            (
                f"(({name} - {sql_double(mean)}) / {sql_double(stddev)})"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(SHAPE_FEATURES, self.means, self.deviations)
        ]

    def _closest(self) -> Column:
        distances = (
            " + ".join(
                f"pow({value} - {sql_double(coord)}, 2)"
                for value, coord in zip(self._scaled(), centre)
            )
            for centre in self.centres
        )
        candidates = (
            f"named_struct('distance', {distance}, 'type', {k})"
            for k, distance in enumerate(distances)
        )
        return expr(f"array_min(array({', '.join(candidates)}))")

    def nearest(self) -> Column:
        """Return the index of the centroid nearest to each row's shape features."""
        return self._closest()["type"]

    def _pooled(self, features_df: DataFrame) -> DataFrame:
        scaled = self._scaled()
        bins = features_df.groupBy(
            *(expr(f"floor({value} / {_FEATURE_BIN_SIZE}D)") for value in scaled)
        )
        bin_mean = array_to_vector(array(*(expr(f"avg({value})") for value in scaled)))
        return materialise(
            bins.agg(bin_mean.alias("features"), expr("count(*) AS n")).select(
                "features", "n"
            )
        )

    def _lloyd_step(self, features_df: DataFrame) -> tuple["ShapeTypes", "ShapeTypes"]:
        """Return the models before and after one Lloyd iteration, keeping non-empty clusters sorted by area."""
        mean = array(
            *(
                expr(f"least(max({x}), greatest(min({x}), avg({x})))")
                for x in self._scaled()
            )
        )
        rows = sorted(
            features_df.groupBy(self.nearest()).agg(mean).collect(),
            key=lambda row: row[1],
        )
        return self._replace(centres=[self.centres[k] for k, _ in rows]), self._replace(
            centres=[m for _, m in rows]
        )

    def _farthest(self, features_df: DataFrame) -> list[float] | None:
        """Return the scaled feature vector farthest from its nearest centroid, or None if all lie on a centroid."""
        candidate = struct(self._closest()["distance"], *map(expr, self._scaled()))
        distance, *features = features_df.agg(F.max(candidate)).first()[0]
        return features if distance > _ROUNDING_TOLERANCE else None

    @staticmethod
    def fit(features_df: DataFrame, n_clusters: int, seed: int = 0) -> "ShapeTypes":
        """Fit ``n_clusters`` clusters, at most one per distinct feature vector. Scans ``features_df`` repeatedly."""
        # Merging partial aggregates can give a constant column a non-zero standard deviation due to rounding.
        stddevs = (
            expr(f"if(min({name}) < max({name}), stddev_pop({name}), 0)")
            for name in SHAPE_FEATURES
        )
        moments = features_df.agg(
            array(*map(avg, SHAPE_FEATURES)), array(*stddevs)
        ).first()
        model = ShapeTypes(*moments, centres=[[0.0] * len(SHAPE_FEATURES)])
        if not any(model.deviations):
            return model
        fitted = KMeans(
            k=n_clusters, weightCol="n", seed=seed, maxIter=100, tol=5e-3
        ).fit(model._pooled(features_df))
        model = model._replace(
            centres=[centre.tolist() for centre in fitted.clusterCenters()]
        )
        while True:
            current, model = model._lloyd_step(features_df)
            reassigned = (current.nearest() != model.nearest()).cast("int")
            if len(model.centres) < n_clusters and (
                farthest := model._farthest(features_df)
            ):
                model.centres.append(farthest)
            elif features_df.agg(avg(reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
                return current

    @staticmethod
    def load(folder: Folder) -> "ShapeTypes":
        """Load a model written by :meth:`save`."""
        return ShapeTypes(**json.loads(folder.get(_MODEL_FILE)))

    def save(self, folder: Folder) -> None:
        """Save the model as a small JSON file."""
        folder.put(_MODEL_FILE, [json.dumps(self._asdict(), indent=2).encode()])
