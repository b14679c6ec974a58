"""Bias correction for terrain elevations, trained on field measurements.

Terrain error is modelled as a linear function of elevation plus an offset for each degree tile.
All parameters are estimated from medians, so the fit is robust to outliers such as measurements
recorded in feet or terrain spikes, and does not depend on row order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    median,
    percentile,
    rint,
    when,
)

from groundsill.functions.geometry import centre_columns
from groundsill.functions.grids import DEGREE_TILES, TILE
from groundsill.operators.zonal import compute_zonal_statistics
from groundsill.sinks.tables import BatchTable
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.sources.terrain import TerrainSource

# The label count at which a tile's own offset and the global offset are weighted equally.
_SHRINKAGE_PRIOR_COUNT = 20


def _median_errors(labels: DataFrame, error: Column, *group_cols: str) -> DataFrame:
    """Return ``n_labels`` and the exact ``median_m`` for each group, with errors rounded to centimetres.

    Errors are first aggregated into centimetre bins, so only the bins need to be sorted.
    """
    counts = labels.groupBy(*group_cols, rint(100 * error).alias("cm")).agg(
        expr("count(*) AS n")
    )
    window = Window.partitionBy(*group_cols)
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("cm")),
            "n_labels": F.sum("n").over(window),
        }
    )
    median_bins = cumulative_counts.filter(
        "n_labels BETWEEN 2 * (up_to - n) AND 2 * up_to"
    )
    return median_bins.groupBy(*group_cols).agg(
        expr("max(n_labels) AS n_labels"), expr("avg(cm) / 100 AS median_m")
    )


def _median_error(labels: DataFrame, error: Column) -> float:
    return _median_errors(labels, error).first().median_m or 0.0


def _fit_resistant_slope(labels: DataFrame) -> float:
    """Return the slope of Tukey's resistant line through the medians of the lower and upper elevation tertiles."""
    elevation = rint("terrain_m")
    cut_points = labels.agg(percentile(elevation, [1 / 3, 2 / 3])).first()[0]
    if cut_points is None:
        return 0.0
    tertile_filters = (elevation <= cut_points[0], elevation >= cut_points[1])
    low, high = labels.agg(
        *(median(when(in_tertile, elevation)) for in_tertile in tertile_filters)
    ).first()
    low_error, high_error = (
        _median_error(labels.filter(in_tertile), col("error_m"))
        for in_tertile in tertile_filters
    )
    return (high_error - low_error) / (high - low) if high > low else 0.0


class GroundModel(NamedTuple):
    """Terrain elevation correction model.

    ``terms`` holds ``slope`` and ``offset_m`` for each degree tile with labels, plus a fallback row
    with a null tile for all other tiles.
    """

    terms: DataFrame

    @staticmethod
    def fit(points: DataFrame) -> "GroundModel":
        """Fit the model to ``(x, y, terrain_m, measured_m)`` rows."""
        labels = points.select(
            *DEGREE_TILES.holding(),
            "terrain_m",
            expr("terrain_m - measured_m AS error_m")
        )
        labels = labels.filter("error_m IS NOT NULL")
        slope = _fit_resistant_slope(labels)
        residual = col("error_m") - slope * col("terrain_m")
        global_offset = _median_error(labels, residual)
        shrunk_offset = global_offset + col("n_labels") / (
            col("n_labels") + _SHRINKAGE_PRIOR_COUNT
        ) * (col("median_m") - global_offset)
        tile_offsets = _median_errors(labels, residual, *TILE).select(
            *TILE, shrunk_offset.alias("offset_m")
        )
        fallback_df = points.sparkSession.range(1, numPartitions=1).select(
            lit(global_offset).alias("offset_m")
        )
        return GroundModel(
            tile_offsets.unionByName(fallback_df, allowMissingColumns=True).withColumn(
                "slope", lit(slope)
            )
        )

    @staticmethod
    def load(spark: SparkSession, uri: str) -> "GroundModel":
        """Load a model written by :meth:`save`."""
        return GroundModel(BatchTable(spark, uri).read())

    def save(self, uri: str) -> "GroundModel":
        """Write the model to ``uri`` and return a model backed by the saved table."""
        return GroundModel(BatchTable(self.terms.sparkSession, uri).replace(self.terms))

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the corrected elevation ``predicted_m`` to ``(x, y, terrain_m)`` rows."""
        global_terms = self.terms.filter("tile_col IS NULL").first()
        # Safe to broadcast: there are at most 64,800 degree tiles.
        tile_offsets = broadcast(self.terms.select(*TILE, "offset_m"))
        error = global_terms.slope * col("terrain_m") + coalesce(
            "offset_m", lit(global_terms.offset_m)
        )
        joined_df = points.select("*", *DEGREE_TILES.holding()).join(
            tile_offsets, list(TILE), "left"
        )
        return joined_df.select(
            *points.columns, (col("terrain_m") - error).alias("predicted_m")
        )

    def under_footprints(
        self, footprints: DataFrame, terrain: TerrainSource
    ) -> DataFrame:
        """Return the mean pixel elevation ``terrain_m`` and corrected ``ground_m`` per footprint with terrain data."""
        footprints_with_centres = footprints.select("*", *centre_columns())
        mean_elevations = compute_zonal_statistics(
            footprints_with_centres,
            terrain,
            ["avg(value) AS terrain_m"],
            (*FOOTPRINT_KEY, "x", "y"),
        )
        corrected_df = self.predict(mean_elevations.filter("terrain_m IS NOT NULL"))
        return corrected_df.selectExpr(
            *FOOTPRINT_KEY, "terrain_m", "predicted_m AS ground_m"
        )
