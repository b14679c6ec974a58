"""Dissolve touching or overlapping footprints into building blocks with a single outline.

All steps operate on *parts*: the polygon union of a subset of footprints, plus their aggregates.
Dense clusters of exact or near duplicates are merged into one part before the self-join to avoid
a quadratic number of pairs. Large groups are unioned by tree reduction, never in a single step.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from groundsill.functions.geometry import (
    centre_columns,
    envelope,
    fingerprint,
    planar_area,
    total_planar_area,
)
from groundsill.functions.grids import spatial_sort_key
from groundsill.functions.intersection import polygons_intersect
from groundsill.functions.overlay import union_polygons
from groundsill.operators.box_join import join_boxes
from groundsill.operators.components import connected_components
from groundsill.operators.overlaps import FOOTPRINT_CELL_SIZE
from groundsill.skew import lookup_join
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.workspace import materialise, spread, get_target_parallelism

# Maximum number of parts of a group that a task unions at once.
FAN_IN = 216

# A cell about ten metres wide is a dense cluster if it holds more shape centres than this.
DENSE_CLUSTER_SIZE = 8
_PILE_BITS, _DISTRICT_BITS = 16, 34

_AGGREGATIONS = {
    "id": "min",
    "place": "min",
    "leader": "min",
    "n_members": "sum",
    "area": "sum",
    "elevation_min": "min",
    "elevation_max": "max",
    "tangled": "max",
}


def _build_agg_exprs() -> list[Column]:
    return [
        expr(f"{function}({name}) AS {name}")
        for name, function in _AGGREGATIONS.items()
    ]


def _union_by_keys(parts: DataFrame, *keys: str) -> DataFrame:
    grouped = (
        spread(parts, *keys)
        .groupBy(*keys)
        .agg(expr("flatten(collect_list(pieces)) AS pieces"), *_build_agg_exprs())
    )
    result_cols = {
        "pieces": coalesce("united", "pieces"),
        "tangled": expr("tangled OR united IS NULL"),
    }
    return (
        grouped.withColumn("united", union_polygons("pieces"))
        .withColumns(result_cols)
        .drop("united")
    )


def _tree_union(parts: DataFrame, fan_in: int) -> DataFrame:
    """Reduce each ``group`` to one part, first unioning nearby parts in batches until at most ``fan_in`` remain."""
    small_group_dfs = []
    while True:
        parts = materialise(parts)
        large_groups = materialise(
            parts.groupBy("group").count().filter(f"count > {fan_in}")
        )
        n_parts = large_groups.agg(F.sum("count")).first()[0]
        if n_parts is None:
            break
        small_group_dfs.append(parts.join(large_groups, "group", "left_anti"))
        n_partitions = min(
            get_target_parallelism(parts.sparkSession), -(-n_parts // (4 * fan_in))
        )
        batched = (
            parts.join(large_groups, "group", "left_semi")
            .repartitionByRange(n_partitions, "group", "place", "id")
            .sortWithinPartitions("group", "place", "id")
            .withColumn("batch", expr(f"monotonically_increasing_id() div {fan_in}"))
        )
        parts = _union_by_keys(batched, "group", "batch").drop("batch")
    for df in small_group_dfs:
        parts = parts.unionByName(df)
    return _union_by_keys(parts, "group").drop("group")


def _to_union_parts(shapes: DataFrame) -> DataFrame:
    """Convert shapes to parts. Computing ``area`` is deferred until a union needs it, as most footprints are isolated."""
    return shapes.withColumns(
        {"area": coalesce("area", planar_area()), "pieces": array("rings")}
    ).drop("rings")


def _merge_dense_clusters(shapes: DataFrame, fan_in: int) -> DataFrame:
    """In each dense cluster, union the shapes that intersect its seed (the shape with the lowest ID)."""
    bucketed = shapes.withColumn("group", shiftright("place", _PILE_BITS))
    seeds = (
        bucketed.groupBy("group")
        .agg(F.min("id").alias("id"), count("id").alias("n"))
        .filter(f"n > {DENSE_CLUSTER_SIZE}")
    )
    seeds = materialise(seeds.drop("n"))
    if seeds.isEmpty():
        return shapes
    deduplicated = materialise(
        bucketed.join(seeds, "group", "left_semi")
        .withColumn("area", planar_area())
        .groupBy("group", fingerprint().alias("shape"))
        .agg(first("rings").alias("rings"), *_build_agg_exprs())
        .drop("shape")
    )
    seed_shapes = deduplicated.join(seeds, "id", "left_semi").selectExpr(
        "group", "rings AS core"
    )
    flagged = lookup_join(deduplicated, seed_shapes, ["group"]).withColumn(
        "piled", polygons_intersect("rings", "core")
    )
    flagged = materialise(flagged.drop("core"))
    clusters = _tree_union(
        _to_union_parts(flagged.filter("piled").drop("piled")), fan_in
    )
    # Pieces of a cluster that touch only at a point become separate shapes and are reconnected later.
    pieces = clusters.selectExpr(
        "*", "posexplode(pieces) AS (piece, rings)"
    ).withColumns(
        {
            name: expr(f"if(piece = 0, {name}, 0)")
            for name, function in _AGGREGATIONS.items()
            if function == "sum"
        }
    )
    subsets = (
        bucketed.join(seeds, "group", "left_anti"),
        flagged.filter("NOT piled"),
        pieces,
    )
    merged = reduce(
        DataFrame.unionByName, (df.select(*shapes.columns) for df in subsets)
    )
    return materialise(merged.withColumn("id", monotonically_increasing_id()))


def _find_intersecting_pairs(shapes: DataFrame) -> DataFrame:
    a, b = (
        shapes.select(
            col("id").alias(name),
            col("rings").alias(f"{name}_rings"),
            envelope().alias(f"{name}_box"),
        )
        for name in "ab"
    )
    pairs = join_boxes(a, "a_box", b, "b_box", FOOTPRINT_CELL_SIZE).filter("a < b")
    partition_key = shiftright(
        spatial_sort_key("a_box.xmin", "a_box.ymin"), _DISTRICT_BITS
    ).alias("district")
    return (
        pairs.filter(polygons_intersect("a_rings", "b_rings"))
        .select("a", "b", partition_key)
        .repartition("district")
    )


def dissolve(footprints: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return one row per block, a connected component of touching or overlapping footprints.

    ``footprints`` must include ``elevation_min`` and ``elevation_max``. Each block has a ``leader`` (the
    minimum key), ``n_members``, its outline as valid ``pieces``, ``union_share`` (union area divided by
    total member area) and its members' elevation range. ``pieces`` and ``union_share`` are null if
    the polygon union fails.
    """
    initial_cols = {
        "id": monotonically_increasing_id(),
        "place": spatial_sort_key(),
        "leader": struct(*FOOTPRINT_KEY),
        "n_members": expr("1L"),
        "area": expr("double(NULL)"),
        "tangled": lit(False),
    }
    shapes = (
        footprints.select("*", *centre_columns())
        .withColumns(initial_cols)
        .select("rings", *_AGGREGATIONS)
    )
    shapes = _merge_dense_clusters(materialise(shapes), fan_in)

    components = materialise(
        connected_components(_find_intersecting_pairs(shapes)).toDF("id", "group")
    )
    isolated = shapes.join(components, "id", "left_anti").selectExpr(
        "* EXCEPT (rings)", "array(rings) AS pieces"
    )
    blocks = isolated.unionByName(
        _tree_union(_to_union_parts(shapes.join(components, "id")), fan_in)
    )
    area_ratio = least(
        when(col("n_members") > 1, total_planar_area("pieces") / col("area")), lit(1.0)
    )
    is_valid = ~col("tangled")
    outline_cols = when(is_valid, col("pieces")).alias("pieces"), when(
        is_valid, area_ratio
    ).alias("union_share")
    return blocks.select(
        "leader", "n_members", *outline_cols, "elevation_min", "elevation_max"
    )
