"""Filter and clean map features (six geometry types), land zones and measured ground points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, flatten, when

from groundsill.functions.cover import LINES, POINTS, POLYGONS
from groundsill.skew import deduplicate

KINDS = {
    "point": POINTS,
    "multipoint": POINTS,
    "line": LINES,
    "multiline": LINES,
    "polygon": POLYGONS,
    "multipolygon": POLYGONS,
}


def _dimension_from_kind() -> Column:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {dimension}" for kind, dimension in KINDS.items()
    )
    return expr(f"if(size(members) > 0, CASE kind {when_clauses} END, NULL)")


def select_drawable_features(features: DataFrame) -> DataFrame:
    """Return deduplicated, non-empty features of a known kind, with ``dimension`` and members flattened to ``rings``."""
    drawable_features = features.withColumn("dimension", _dimension_from_kind()).filter(
        "dimension IS NOT NULL"
    )
    return deduplicate(drawable_features, ["feature_id"]).withColumn(
        "rings", flatten("members")
    )


def select_undrawable_features(features: DataFrame) -> DataFrame:
    """Return ``feature_id`` and ``reason`` for the features that :func:`select_drawable_features` rejects."""
    reason = when(col("kind").isin(list(KINDS)), "no_members").otherwise("unknown_kind")
    return (
        features.filter(_dimension_from_kind().isNull())
        .select("feature_id", reason.alias("reason"))
        .distinct()
    )


def select_zone_polygons(zones: DataFrame) -> DataFrame:
    """Return ``zone_id`` and ``rings`` for the zones that have a polygon."""
    return zones.filter("rings IS NOT NULL").select("zone_id", "rings")


def clean_ground_points(points: DataFrame) -> DataFrame:
    """Drop ground points with out-of-range coordinates, deduplicate the rest, and set non-finite heights to null."""
    valid_points = points.filter("abs(x) < 180 AND abs(y) < 90").dropDuplicates(
        ["point_id"]
    )
    return valid_points.withColumn(
        "measured_m", expr("if(abs(measured_m) < double('inf'), measured_m, NULL)")
    )
