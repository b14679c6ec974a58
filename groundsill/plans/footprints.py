"""Footprint queries: geometry metrics, duplicate detection and neighbour analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from groundsill.functions.geometry import centre_columns, to_mercator
from groundsill.operators.dissolve import dissolve
from groundsill.operators.neighbours import (
    compare_with_neighbours,
    nearest,
    cluster_settlements,
)
from groundsill.operators.outlines import measure_footprints, rasterise
from groundsill.operators.overlaps import (
    compare_releases,
    find_duplicate_shapes,
    find_overlapping_pairs,
)
from groundsill.operators.tiles import with_attributes
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.plans.dataset import Dataset
from groundsill.sources.tables import FOOTPRINT_KEY

_ROOT_KEY_COLUMNS = ("leader.file AS root_file", "leader.idx AS root_idx")


def footprint_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's envelope, hole and point counts, ground area and perimeter."""
    return measure_footprints(Dataset(spark, data_dir).footprints(all_cores=True))


def mercator_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each footprint's vertices from degrees to Web Mercator metres."""
    return Dataset(spark, data_dir).footprints().withColumn("rings", to_mercator())


def built_up_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise the footprints into a one-arc-second grid of building counts and built-up fractions."""
    return rasterise(Dataset(spark, data_dir).footprints(all_cores=True))


def duplicate_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate footprints within or across files, and identify the copy to keep."""
    return find_duplicate_shapes(
        Dataset(spark, data_dir).footprints(all_cores=True)
    ).selectExpr(
        *FOOTPRINT_KEY,
        "leader.file AS keep_file",
        "leader.idx AS keep_idx",
        "n_members AS n_copies"
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping footprints, with their intersection over union (IoU)."""
    return find_overlapping_pairs(Dataset(spark, data_dir).footprints()).selectExpr(
        "a.file AS file_a",
        "a.idx AS idx_a",
        "b.file AS file_b",
        "b.idx AS idx_b",
        "iou",
    )


def release_diff(spark: SparkSession, data_dir: str, min_iou: float = 0.5) -> DataFrame:
    """List what the ``feature_lines`` release kept, added and removed, matching on geometry as IDs vary by release."""
    dataset = Dataset(spark, data_dir)
    changes = compare_releases(
        dataset.footprints(), dataset.judged_lines().filter("reason IS NULL"), min_iou
    )
    return changes.selectExpr(
        "a.file AS old_file",
        "a.idx AS old_idx",
        "b.file AS new_file",
        "b.idx AS new_idx",
        "change",
        "iou",
    )


def nearest_footprints(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each footprint's k nearest neighbours by centre-to-centre distance, with no distance limit."""
    return nearest(Dataset(spark, data_dir).footprints(), k)


def relative_elevation(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Compute each footprint's elevation relative to its neighbours, to reveal depressions and outliers."""
    dataset = Dataset(spark, data_dir)
    ranges = compute_elevation_ranges(
        dataset.footprints().select("*", *centre_columns()),
        dataset.terrain(),
        (*FOOTPRINT_KEY, "x", "y"),
    )
    valid_elevations = ranges.filter("elevation_min IS NOT NULL").select(
        *FOOTPRINT_KEY, "x", "y", "elevation_min"
    )
    neighbour_stats = compare_with_neighbours(
        valid_elevations, "elevation_min", radius_m
    )
    return neighbour_stats.select(
        *FOOTPRINT_KEY, "elevation_min", "n_neighbours", "n_lower", "relative_m"
    )


def settlement_clusters(
    spark: SparkSession, data_dir: str, link_m: float = 50
) -> DataFrame:
    """Cluster nearby footprints into settlements (connected components), each identified by its minimum key."""
    return cluster_settlements(
        Dataset(spark, data_dir).footprints(), link_m
    ).selectExpr(*FOOTPRINT_KEY, *_ROOT_KEY_COLUMNS, "n_members")


def dissolved_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve footprints that touch or overlap into building blocks, each with its outline and elevation range."""
    dataset = Dataset(spark, data_dir)
    blocks = dissolve(
        with_attributes(dataset.footprints(), dataset.footprints(), dataset.terrain())
    )
    return blocks.select(*map(expr, _ROOT_KEY_COLUMNS), "*").drop("leader")
