"""Polygon measurements and spatial predicates implemented with Spark's built-in functions.

A polygon is a ``RINGS`` value: its shell followed by its holes, as closed lists of (x, y) points where
x is longitude and y is latitude in degrees. Rings may have either winding order.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, when
from pyspark.sql.types import ArrayType, DoubleType, StructType

from groundsill.functions.sql import sql_double

POINT = StructType().add("x", DoubleType()).add("y", DoubleType())
RINGS_TYPE = ArrayType(ArrayType(POINT))
RINGS = RINGS_TYPE.simpleString()

# Radius of the Web Mercator sphere, in metres.
EARTH_RADIUS = 6378137.0
METRES_PER_DEGREE = EARTH_RADIUS * math.pi / 180


def mercator_latitude_sql(y: str) -> str:
    """Return SQL for the Mercator y coordinate in degree units, where the map spans -180 to 180 on both axes."""
    return f"degrees(ln(tan(pi() / 4 + radians({y}) / 2)))"


def distance_sql(x0: str, y0: str, x1: str, y1: str) -> str:
    """Return SQL for the great-circle distance in metres."""
    haversine = (
        f"pow(sin(radians({y1} - {y0}) / 2), 2)"
        f" + cos(radians({y0})) * cos(radians({y1})) * pow(sin(radians({x1} - {x0}) / 2), 2)"
    )
    return f"{sql_double(2 * EARTH_RADIUS)} * asin(least(1D, sqrt({haversine})))"


def envelope(rings: str = "rings") -> Column:
    """Return the bounding box of a polygon, as ``struct<xmin, ymin, xmax, ymax>``."""
    return bounds(f"get({rings}, 0)")


def bounds(points: str) -> Column:
    """Return the bounding box of an array of points."""
    return expr(
        f"named_struct('xmin', array_min({points}.x), 'ymin', array_min({points}.y),"
        f" 'xmax', array_max({points}.x), 'ymax', array_max({points}.y))"
    )


def centre_columns(rings: str = "rings") -> list[Column]:
    """Return the centre of the bounding box, as columns ``x`` and ``y``."""
    shell = f"get({rings}, 0)"
    return [
        expr(f"(array_min({shell}.{axis}) + array_max({shell}.{axis})) / 2 AS {axis}")
        for axis in "xy"
    ]


def box_to_polygon(box: str) -> Column:
    """Convert a bounding box to a polygon."""
    corners = [
        ("xmin", "ymin"),
        ("xmax", "ymin"),
        ("xmax", "ymax"),
        ("xmin", "ymax"),
        ("xmin", "ymin"),
    ]
    points = ", ".join(
        f"named_struct('x', {box}.{x}, 'y', {box}.{y})" for x, y in corners
    )
    return expr(f"array(array({points}))")


def boxes_intersect(a: str, b: str) -> Column:
    """Check whether two bounding boxes intersect, including boxes that only touch."""
    return expr(
        f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"
    )


def box_within(inner: str, outer: str) -> Column:
    """Check whether box ``inner`` is fully within box ``outer``, boundary included."""
    return expr(
        f"{inner}.xmin >= {outer}.xmin AND {inner}.xmax <= {outer}.xmax"
        f" AND {inner}.ymin >= {outer}.ymin AND {inner}.ymax <= {outer}.ymax"
    )


def transform_points(rings: str, x_expr: str, y_expr: str) -> Column:
    """Transform each point ``p`` of a polygon using the SQL expressions ``x_expr`` and ``y_expr``."""
    return expr(
        f"transform({rings}, ring -> transform(ring, p -> named_struct('x', {x_expr}, 'y', {y_expr})))"
    )


def to_mercator(rings: str = "rings") -> Column:
    """Project each point of a polygon to Web Mercator metres."""
    scale = sql_double(METRES_PER_DEGREE)
    return transform_points(
        rings, f"{scale} * p.x", f"{scale} * {mercator_latitude_sql('p.y')}"
    )


def _area_sql(rings: str, y_expr: str) -> str:
    """Return SQL for the shoelace formula, in the form that evaluates ``y_expr`` only once per point."""
    twice_area = (
        "aggregate(sequence(1, size(ring) - 1), 0D,"
        f" (total, i) -> total + ({y_expr}) * (ring[i % (size(ring) - 1) + 1].x - ring[i - 1].x))"
    )
    return f"aggregate(transform({rings}, (ring, k) -> if(k = 0, 0.5D, -0.5D) * abs({twice_area})), 0D, (a, b) -> a + b)"


def planar_area(rings: str = "rings") -> Column:
    """Return the area excluding holes, in squared coordinate units."""
    return expr(_area_sql(rings, "ring[i].y - ring[0].y"))


def total_planar_area(polygons: str) -> Column:
    """Sum :func:`planar_area` over an array of polygons."""
    return expr(
        f"aggregate({polygons}, 0D, (area, piece) -> area + {_area_sql('piece', 'ring[i].y - ring[0].y')})"
    )


def ground_area(rings: str = "rings") -> Column:
    """Return the ground area in square metres: the Mercator area, corrected for scale at the centre latitude."""
    latitude = f"(array_min({rings}[0].y) + array_max({rings}[0].y)) / 2"
    scale = f"pow({sql_double(METRES_PER_DEGREE)} * cos(radians({latitude})), 2)"
    return expr(f"{_area_sql(rings, mercator_latitude_sql('ring[i].y'))} * {scale}")


def perimeter(rings: str = "rings") -> Column:
    """Return the total length of all rings in metres, including holes."""
    edge_length = distance_sql(
        "ring[i - 1].x", "ring[i - 1].y", "ring[i].x", "ring[i].y"
    )
    return expr(
        f"aggregate({rings}, 0D, (outer_total, ring) ->"
        f" aggregate(sequence(1, size(ring) - 1), outer_total, (total, i) -> total + {edge_length}))"
    )


def is_well_formed(rings: str = "rings") -> Column:
    """Check that a polygon has rings, each closed with at least four points and valid coordinates. Never null."""
    points_in_range = "forall(ring, p -> abs(p.x) <= 180 AND abs(p.y) < 90)"
    ring_is_valid = f"size(ring) >= 4 AND get(ring, 0) = try_element_at(ring, -1) AND {points_in_range}"
    return expr(
        f"coalesce(size({rings}) > 0 AND forall({rings}, ring -> {ring_is_valid}), false)"
    )


def covers_point(rings: str, x: str, y: str) -> Column:
    """Check whether a point is inside the polygon or on its boundary; holes count as outside."""
    a, b = "ring[i - 1]", "ring[i]"
    cross_product = (
        f"(({b}.x - {a}.x) * ({y} - {a}.y) - ({b}.y - {a}.y) * ({x} - {a}.x))"
    )
    # Ray casting: count edge crossings east of the point. A point on an edge makes the count null.
    crossing = f"""CASE
        WHEN {y} < least({a}.y, {b}.y) OR {y} > greatest({a}.y, {b}.y) THEN 0
        WHEN {cross_product} = 0 AND {x} >= least({a}.x, {b}.x) AND {x} <= greatest({a}.x, {b}.x) THEN NULL
        WHEN ({a}.y > {y}) != ({b}.y > {y}) AND ({cross_product} > 0) = ({b}.y > {y}) THEN 1
        ELSE 0 END"""
    n_crossings = f"aggregate({rings}, 0, (m, ring) -> aggregate(sequence(1, size(ring) - 1), m, (n, i) -> n + {crossing}))"
    return expr(f"{rings} IS NOT NULL AND coalesce({n_crossings} % 2 = 1, true)")


def fingerprint(rings: str = "rings") -> Column:
    """Return a compact key that identifies a valid polygon by its vertices and edges.

    The key hashes the set of undirected edges, so it is invariant to start vertex, winding order, hole
    order and repeated points. Different polygons collide only if they have the same minimum x,
    minimum y and 64-bit digest.
    """
    a, b = "ring[i - 1]", "ring[i]"
    edge_hash = f"if({a} = {b}, 0L, xxhash64(least({a}, {b}), greatest({a}, {b})))"
    digest = f"aggregate({rings}, 0L, (m, ring) -> aggregate(sequence(1, size(ring) - 1), m, (n, i) -> n ^ {edge_hash}))"
    return expr(
        f"named_struct('digest', {digest}, 'x', array_min({rings}[0].x) + 0D, 'y', array_min({rings}[0].y) + 0D)"
    )


def empty_array_if(condition: str | Column, array_expr: str) -> Column:
    """Replace an array with an empty one where ``condition`` is true, to avoid sending unneeded geometry to Python.

    Empty arrays are used rather than nulls, which Spark converts to Arrow far more slowly.
    """
    return when(
        expr(condition) if isinstance(condition, str) else condition, array()
    ).otherwise(expr(array_expr))
