"""Measuring, repairing, rasterising and generalising outlines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    first,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from groundsill.functions.cover import LINES, cell_coverage_fractions, make_raster_frame
from groundsill.functions.geometry import (
    METRES_PER_DEGREE,
    bounds,
    box_within,
    envelope,
    fingerprint,
    ground_area,
    mercator_latitude_sql,
    transform_points,
    perimeter,
    total_planar_area,
    empty_array_if,
)
from groundsill.functions.grids import ZOOMED_TILE, zoom_count
from groundsill.functions.intersection import shared_areas
from groundsill.functions.overlay import polygonise_rings, union_unit_squares
from groundsill.functions.simplify import simplified_vertex_indices, simplify_inwards
from groundsill.functions.sql import sql_double
from groundsill.functions.validity import with_invalid_reason
from groundsill.operators.box_join import join_boxes
from groundsill.skew import lookup_join, deduplicate
from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.workspace import materialise, spread, get_target_parallelism

# Map tiles are rendered 256 pixels wide. Generalised buildings use a grid of 2^7 squares per tile side.
_TILE_SIZE_PIXELS = 256
_SQUARE_BITS = 7

# Coverage is summed in integer millionths of a square, so the result does not depend on row order.
_FULL_SQUARE_COVERAGE = 1_000_000

# Each task aggregates about this many footprints, so its hash tables don't grow with the input size.
_FOOTPRINTS_PER_TASK = 50_000

_ZONE_JOIN_CELL_SIZE = 1 / 16


def measure_footprints(footprints: DataFrame) -> DataFrame:
    """Return each footprint's envelope, hole count, stored point count, ground area and perimeter."""
    return footprints.withColumn("box", envelope()).select(
        *FOOTPRINT_KEY,
        "box.*",
        expr("size(rings) - 1 AS n_holes"),
        expr("size(flatten(rings)) AS n_points"),
        ground_area().alias("area_m2"),
        perimeter().alias("perimeter_m"),
    )


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Replace well-formed ``rings`` with valid ``pieces`` that cover their interior under the even-odd rule.

    ``area_ratio`` is the repaired area over the bounding box area, which distinguishes a bow tie from a sliver.
    Both are null for a polygon that can't be repaired.
    """
    repaired = polygons.withColumns(
        {"pieces": polygonise_rings("rings"), "box": bounds("flatten(rings)")}
    )
    ratio = try_divide(
        total_planar_area("pieces"),
        expr("(box.xmax - box.xmin) * (box.ymax - box.ymin)"),
    )
    return repaired.withColumn(
        "area_ratio", when(size("pieces") == 0, 0.0).otherwise(ratio)
    ).drop("rings", "box")


def rasterise(footprints: DataFrame, pixels_per_degree: int = 3600) -> DataFrame:
    """Compute ``n_footprints`` and ``built_share`` per pixel (``gx``, ``gy``) of a global grid like the terrain's."""
    # Use coordinates relative to each footprint's enclosing whole degrees to preserve floating-point precision.
    n_cols, n_rows = (
        f"{span} * {pixels_per_degree} + 1" for span in ("width", "height")
    )
    with_extent = footprints.select("rings", envelope().alias("box")).selectExpr(
        "rings",
        "floor(box.xmin) AS west",
        "ceil(box.ymax) AS north",
        "ceil(box.xmax) - floor(box.xmin) AS width",
        "ceil(box.ymax) - floor(box.ymin) AS height",
    )
    coverage = cell_coverage_fractions(
        "rings",
        make_raster_frame(
            "west", "north", "width", "height", n_cols, n_rows, overhang=0.5
        ),
    )
    return (
        with_extent.select("west", "north", inline(coverage))
        .groupBy(
            expr(f"int((west + 180) * {pixels_per_degree} + col) AS gx"),
            expr(f"int((90 - north) * {pixels_per_degree} + row) AS gy"),
        )
        .agg(expr("count(*) AS n_footprints"), expr("sum(share) AS built_share"))
    )


def simplify_line_features(features: DataFrame, tolerance_m: float) -> DataFrame:
    """Return ``n_points`` and the retained vertex indices (``kept``) for each member of the drawable line features."""
    line_features = features.filter(f"dimension = {LINES}")
    members = line_features.selectExpr(
        "feature_id", "posexplode(members) AS (member_no, member)"
    )
    vertex_indices = simplified_vertex_indices("line", lit(float(tolerance_m)))
    lines = members.withColumn("line", expr("member[0]"))
    return lines.select(
        "feature_id",
        "member_no",
        size("line").alias("n_points"),
        vertex_indices.alias("kept"),
    )


def _compute_square_coverage(
    footprints: DataFrame, min_zoom: int, max_zoom: int, n_partitions: int
) -> DataFrame:
    """Compute the ``built`` coverage of each ``square`` of each map tile, capped at 100% where footprints overlap."""
    grid_size = 1 << _SQUARE_BITS
    n_squares = str(1 << max_zoom + _SQUARE_BITS)
    max_shift = zoom_count(min_zoom, max_zoom) - 1
    projected = footprints.select(
        transform_points("rings", "p.x", mercator_latitude_sql("p.y")).alias("rings")
    )
    # Partition squares by their ancestor at the lowest zoom, so one shuffle serves all zoom levels.
    return (
        projected.select(
            inline(
                cell_coverage_fractions(
                    "rings",
                    make_raster_frame(
                        "-180", "180", "360", "360", n_squares, n_squares
                    ),
                )
            )
        )
        .selectExpr(
            "col",
            "row",
            f"ceil(share * {_FULL_SQUARE_COVERAGE}) AS built",
            f"hash(col >> {max_shift}, row >> {max_shift}) AS lot",
        )
        .repartition(n_partitions, "lot")
        .groupBy("lot", "col", "row")
        .agg(expr(f"least(sum(built), {_FULL_SQUARE_COVERAGE}) AS built"))
        .selectExpr("*", f"explode(sequence(0, {max_shift})) AS up")
        .selectExpr(
            "lot",
            f"{max_zoom} - up AS zoom",
            *(
                f"int({axis} >> up + {_SQUARE_BITS}) AS tile_{axis}"
                for axis in ("col", "row")
            ),
            f"int((row >> up) % {grid_size} * {grid_size} + (col >> up) % {grid_size}) AS square",
            "built / pow(4, up) AS built",
        )
        .groupBy("lot", *ZOOMED_TILE, "square")
        .agg(F.sum("built").alias("built"))
        .drop("lot")
    )


def generalise_built_up_areas(
    footprints: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Return the built-up area of each map tile as rectilinear polygons, numbered by ``part``.

    Each tile is divided into squares of 2x2 screen pixels. The densest squares are selected until their
    area matches the footprints', and then dissolved. The output area is therefore the built area, rounded
    up by less than one square per tile. Close neighbours merge rather than overlap, dense clusters take
    priority over isolated buildings, and a tile has at most 16,384 squares regardless of its footprint count.
    """
    grid_size = 1 << _SQUARE_BITS
    longitude = f"(tile_col + p.x / {grid_size}) / n_tiles * 360 - 180"
    latitude = f"degrees(atan(sinh(pi() * (1 - 2 * (tile_row + p.y / {grid_size}) / n_tiles))))"
    squares_by_density = "sort_array(collect_list(struct(-built, square))).square"
    selected_squares = f"sort_array(slice({squares_by_density}, 1, int(ceil(sum(built) / {_FULL_SQUARE_COVERAGE}))))"
    n_partitions = max(
        get_target_parallelism(footprints.sparkSession),
        footprints.count() // _FOOTPRINTS_PER_TASK,
    )
    return (
        _compute_square_coverage(footprints, min_zoom, max_zoom, n_partitions)
        .repartition(n_partitions, *reversed(ZOOMED_TILE))
        .groupBy(*reversed(ZOOMED_TILE))
        .agg(expr(f"{selected_squares} AS squares"), expr("pow(2, zoom) AS n_tiles"))
        .select(
            "*",
            posexplode(union_unit_squares("squares", grid_size)).alias("part", "rings"),
        )
        .select(
            *ZOOMED_TILE,
            "part",
            transform_points("rings", longitude, latitude).alias("rings"),
        )
    )


def _is_within(inner: str | Column, outer: str) -> Column:
    areas = shared_areas(inner, outer)
    return areas["common"] >= areas["first"] * (1 - 1e-10)


def _join_inner_shapes(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    return pairs.join(
        shapes.selectExpr("shape AS inner_shape", "whole AS inner").hint("merge"),
        "inner_shape",
    )


def _find_nested_shapes(shapes: DataFrame) -> DataFrame:
    """Pair each ``shape`` with the key (``inner_shape``) of every other shape it contains."""
    # The box join replicates a row for every cell it spans, so join the rings only afterwards.
    outer = materialise(shapes.select("shape", envelope("whole").alias("box")))
    inner = outer.selectExpr("shape AS inner_shape", "box AS inner_box")
    pairs = join_boxes(
        inner, "inner_box", outer, "box", _ZONE_JOIN_CELL_SIZE, few_right=True
    )
    candidates = pairs.filter(
        box_within("inner_box", "box") & expr("shape != inner_shape")
    )
    with_rings = _join_inner_shapes(
        candidates.select("shape", "inner_shape"), shapes
    ).join(shapes.hint("merge"), "shape")
    containment = with_rings.select(
        "shape", "inner_shape", explode(array(_is_within("inner", "whole")))
    )
    return containment.filter("col").drop("col")


def simplify_polygons_by_zoom(
    polygons: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Simplify each polygon at every ``zoom``, with a ``tolerance_m`` of one screen pixel.

    Polygons only shrink, so no overlaps with adjacent polygons are introduced, and equal polygons stay equal.
    If simplification would invalidate a polygon or clip one nested within it, the next zoom level's
    tolerance is tried. If none works, the polygon is returned unchanged with a tolerance of 0.
    """
    keyed = polygons.withColumn("shape", fingerprint())
    shapes = materialise(
        deduplicate(
            keyed.selectExpr("shape", "rings AS whole"), ["shape"], first_by=["whole"]
        )
    )
    shapes_by_zoom = spread(
        shapes.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"),
        "shape",
        "zoom",
    )
    pixel_size_m = expr(
        f"{sql_double(360 * METRES_PER_DEGREE / _TILE_SIZE_PIXELS)} / pow(2, zoom)"
    )
    simplified = with_invalid_reason(
        shapes_by_zoom.withColumns(
            {
                "tolerance_m": pixel_size_m,
                "rings": simplify_inwards("whole", pixel_size_m),
            }
        )
    )
    is_valid = isnull("reason") & _is_within(
        empty_array_if("reason IS NOT NULL", "rings"), "whole"
    )
    candidates = materialise(simplified.withColumn("sound", is_valid))

    nested = _join_inner_shapes(materialise(_find_nested_shapes(shapes)), shapes)
    nested_pairs = lookup_join(
        nested, candidates.filter("sound").select("shape", "zoom", "rings"), ["shape"]
    )
    containment = nested_pairs.select(
        "shape", "zoom", _is_within("inner", "rings").alias("holds")
    )
    containment_by_zoom = containment.groupBy("shape", "zoom").agg(
        expr("bool_and(holds) AS holds")
    )
    checked = candidates.join(containment_by_zoom, ["shape", "zoom"], "left")
    finer_zoom_window = (
        Window.partitionBy("shape")
        .orderBy("zoom")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    first_valid = first(
        expr("if(sound AND holds IS NOT false, struct(tolerance_m, rings), NULL)"),
        ignorenulls=True,
    )
    best = coalesce(
        first_valid.over(finer_zoom_window),
        expr("struct(0D AS tolerance_m, whole AS rings)"),
    )
    selected = checked.select("shape", "zoom", best.alias("best")).select(
        "shape", "zoom", "best.*"
    )
    return lookup_join(keyed.drop("rings"), selected, ["shape"]).drop("shape")
