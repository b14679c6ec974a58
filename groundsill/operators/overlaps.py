"""Detection of duplicate and overlapping footprints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from groundsill.functions.geometry import envelope, fingerprint, empty_array_if
from groundsill.functions.intersection import area_tolerance, shared_areas
from groundsill.operators.box_join import join_boxes
from groundsill.skew import balanced_join, with_group_leader, deduplicate
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.workspace import materialise

# In degrees (about 200 m), so most buildings fit in one cell and share it with a few dozen others at most.
FOOTPRINT_CELL_SIZE = 1 / 512


def find_duplicate_shapes(footprints: DataFrame) -> DataFrame:
    """Return footprints whose shape exactly matches another's, with their group's ``leader`` and ``n_members``."""
    shapes = materialise(
        footprints.select(*FOOTPRINT_KEY, fingerprint().alias("shape"))
    )
    return with_group_leader(shapes, "shape", FOOTPRINT_KEY, at_least=2).drop("shape")


def _prepare_join_side(
    polygons: DataFrame, alias: str, key: Column | None = None
) -> DataFrame:
    key = struct(*FOOTPRINT_KEY) if key is None else key
    return polygons.select(
        key.alias(alias),
        col("rings").alias(f"{alias}_rings"),
        envelope().alias(f"{alias}_box"),
    )


def _join_overlapping(
    side_a: DataFrame, side_b: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return the keys ``a`` and ``b`` and the intersection over union (``iou``) of pairs whose interiors intersect."""
    is_identical = "a_rings = b_rings"
    pairs = (
        join_boxes(side_a, "a_box", side_b, "b_box", FOOTPRINT_CELL_SIZE)
        .filter(condition)
        .select(
            "a",
            "b",
            expr(f"{is_identical} AS same"),
            expr(
                "named_struct('xmin', greatest(a_box.xmin, b_box.xmin), 'ymin', greatest(a_box.ymin, b_box.ymin),"
                " 'xmax', least(a_box.xmax, b_box.xmax), 'ymax', least(a_box.ymax, b_box.ymax)) AS box"
            ),
            shared_areas(
                empty_array_if(is_identical, "a_rings"),
                empty_array_if(is_identical, "b_rings"),
            ).alias("areas"),
        )
    )
    # Snap to 1, since rounding error leaves the IoU of duplicates with reversed winding order slightly off.
    raw_iou = "areas.common / (areas.first + areas.second - areas.common)"
    iou = f"CASE WHEN same THEN 1D WHEN {raw_iou} > 1 - 1e-12 THEN 1D ELSE {raw_iou} END AS iou"
    return pairs.filter(
        col("same") | (col("areas.common") > area_tolerance("box"))
    ).selectExpr("a", "b", iou)


def find_overlapping_pairs(footprints: DataFrame) -> DataFrame:
    """Return each pair of distinct overlapping footprints once, with the smaller key as ``a``."""
    return _join_overlapping(
        _prepare_join_side(footprints, "a"),
        _prepare_join_side(footprints, "b"),
        "a < b",
    )


def compare_releases(old: DataFrame, new: DataFrame, min_iou: float) -> DataFrame:
    """Match two releases by shape. ``change`` is "kept" for a matched pair ``a``, ``b``, else "removed" or "added".

    The new release is deduplicated by shape first, so non-matching groups of duplicates are not cross joined.
    """
    fingerprinted = materialise(
        new.select(
            struct(*FOOTPRINT_KEY).alias("b"), "rings", fingerprint().alias("shape")
        )
    )
    distinct_shapes = _prepare_join_side(
        deduplicate(fingerprinted.drop("b"), ["shape"]), "b", col("shape")
    )
    similar_pairs = _join_overlapping(
        _prepare_join_side(old, "a"), distinct_shapes
    ).filter(col("iou") >= min_iou)
    matches = materialise(similar_pairs.withColumnRenamed("b", "shape"))
    new_keys = fingerprinted.drop("rings")
    kept = balanced_join(matches, new_keys, ["shape"]).drop("shape")
    removed = _prepare_join_side(old, "a").select("a").join(matches, "a", "left_anti")
    added = new_keys.join(
        matches.select("shape").distinct(), "shape", "left_anti"
    ).select("b")
    return (
        kept.withColumn("change", lit("kept"))
        .unionByName(
            removed.withColumn("change", lit("removed")), allowMissingColumns=True
        )
        .unionByName(added.withColumn("change", lit("added")), allowMissingColumns=True)
    )
