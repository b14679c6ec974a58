"""Assign grid cell keys to shapes, producing one row per shape and intersected cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from groundsill.functions.cover import POLYGONS, grid_runs
from groundsill.functions.geometry import (
    bounds,
    centre_columns,
    envelope,
    empty_array_if,
)
from groundsill.functions.grids import Grid, map_tiles, zoom_count
from groundsill.functions.shapes import TOLERANCE
from groundsill.functions.sql import sql_double


def shape_bbox(dimension: str | None = None) -> Column:
    """Return the bounding box of ``rings``, treated as a single polygon unless a ``dimension`` column is given."""
    return (bounds("flatten(rings)") if dimension else envelope()).alias("box")


def cell_span(grid: Grid, box: str = "box", tolerance: float = TOLERANCE) -> Column:
    """Return the cells a box overlaps by more than ``tolerance``, as ``struct<first_col, last_col, first_row, last_row>``.

    The span is never empty and is not clipped to the grid.
    """
    fields = []
    for axis, low, high, cell_size in (
        (
            "col",
            grid.col_sql(f"{box}.xmin"),
            grid.col_sql(f"{box}.xmax"),
            grid.cell_width,
        ),
        (
            "row",
            grid.row_sql(f"{box}.ymax"),
            grid.row_sql(f"{box}.ymin"),
            grid.cell_height,
        ),
    ):
        cell_tolerance = sql_double(tolerance / cell_size)
        first = f"floor({low} + {cell_tolerance})"
        fields.append(
            f"'first_{axis}', {first}, 'last_{axis}', greatest({first}, ceil({high} - {cell_tolerance} - 1))"
        )
    return expr(f"named_struct({', '.join(fields)})")


def _spans_sql(span: str, grid: Grid, n_levels: int) -> str:
    """Build SQL that clips a :func:`cell_span` to the grid and converts it to the ``grid_runs`` output schema."""
    clipped_bounds = {
        "first_col": f"greatest({span}.first_col, 0)",
        "last_col": f"least({span}.last_col, {grid.n_cols - 1})",
        "first_row": f"greatest({span}.first_row, 0)",
        "last_row": f"least({span}.last_row, {grid.n_rows - 1})",
    }

    def build_level_sql(level: int) -> str:
        fields = ", ".join(
            f"'{name}', shiftright({bound}, {level})"
            for name, bound in clipped_bounds.items()
        )
        return f"named_struct({fields}, 'level', {level}, 'inside', false)"

    return f"array({', '.join(map(build_level_sql, range(n_levels)))})"


def explode_spans(df: DataFrame, spans: str, *extra_exprs: str) -> DataFrame:
    """Explode an array of spans into one row per cell. ``extra_exprs`` can reference the current span as ``_span``."""

    def build_explode_sql(axis: str) -> str:
        first = f"_span.first_{axis}"
        last = f"_span.last_{axis}"
        return f"explode(if({first} <= {last}, sequence(int({first}), int({last})), NULL)) AS tile_{axis}"

    with_tile_col = df.selectExpr("*", f"explode({spans}) AS _span").selectExpr(
        "*", build_explode_sql("col")
    )
    return with_tile_col.selectExpr(
        "* EXCEPT (_span)", build_explode_sql("row"), *extra_exprs
    )


def with_box_cells(
    df: DataFrame, grid: Grid, box: str = "box", tolerance: float = TOLERANCE
) -> DataFrame:
    """Repeat each row for every grid cell (``tile_col``, ``tile_row``) that its bounding box overlaps."""
    with_span = df.withColumn("_all", cell_span(grid, box, tolerance))
    return explode_spans(with_span, _spans_sql("_all", grid, 1)).drop("_all")


def _explode_to_cells(
    shapes: DataFrame,
    grid: Grid,
    dimension: str | None,
    n_levels: int,
    *extra_exprs: str,
) -> DataFrame:
    if dimension:
        rasterized = shapes.withColumn(
            "_traced", grid_runs(col("rings"), col(dimension), grid, n_levels)
        )
        return explode_spans(rasterized, "_traced", *extra_exprs).drop("_traced")
    is_single_row_or_col = (
        "_all.first_col = _all.last_col OR _all.first_row = _all.last_row"
    )
    rasterized = (
        shapes.withColumn("_box", envelope())
        .withColumn("_all", cell_span(grid, "_box"))
        .withColumn(
            "_traced",
            grid_runs(
                empty_array_if(is_single_row_or_col, "rings"),
                lit(POLYGONS),
                grid,
                n_levels,
            ),
        )
    )
    spans = f"if({is_single_row_or_col}, {_spans_sql('_all', grid, n_levels)}, _traced)"
    return explode_spans(rasterized, spans, *extra_exprs).drop(
        "_box", "_all", "_traced"
    )


def with_cells(
    shapes: DataFrame, grid: Grid, dimension: str | None = None
) -> DataFrame:
    """Repeat each row for every cell (``tile_col``, ``tile_row``) that its ``rings`` intersect, without a shuffle.

    ``rings`` is one polygon, or, given a ``dimension`` column, any number of points, lines or
    polygon rings. Cells outside the grid are dropped, never clamped or wrapped.

    A polygon within a single row or column of cells intersects every cell of its envelope. This fast
    path handles nearly all footprints in the JVM; only the rest need to be rasterized.
    """
    return _explode_to_cells(shapes, grid, dimension, 1)


def with_pyramid_cells(
    shapes: DataFrame, min_zoom: int, max_zoom: int, dimension: str | None = None
) -> DataFrame:
    """Like :func:`with_cells`, but for map tiles at several zoom levels at once. Adds a ``zoom`` column."""
    n_levels = zoom_count(min_zoom, max_zoom)
    return _explode_to_cells(
        shapes,
        map_tiles(max_zoom),
        dimension,
        n_levels,
        f"{max_zoom} - _span.level AS zoom",
    )


def with_centre_cell(polygons: DataFrame, grid: Grid) -> DataFrame:
    """Add the cell containing each polygon's centre, dropping polygons centred outside the grid."""
    # Explode a one-element array to prevent filter pushdown, which would recompute the centre from the rings.
    with_centre = polygons.select(
        "*", explode(array(struct(*centre_columns()))).alias("_centre")
    )
    return (
        with_centre.select("*", *grid.holding("_centre.x", "_centre.y"))
        .drop("_centre")
        .filter(grid.has_cell())
    )


def find_out_of_bounds(
    shapes: DataFrame, grid: Grid, dimension: str | None = None
) -> DataFrame:
    """Return the rows whose shape lies at least partly outside the grid, with their bounding ``box``."""
    west = grid.col_sql("box.xmin")
    east = grid.col_sql("box.xmax")
    north = grid.row_sql("box.ymax")
    south = grid.row_sql("box.ymin")
    exceeds_bounds = f"{west} < 0 OR {north} < 0 OR {east} > {grid.n_cols} OR {south} > {grid.n_rows}"
    on_exclusive_bound = f"{dimension or POLYGONS} != {POLYGONS} AND ({east} = {grid.n_cols} OR {south} = {grid.n_rows})"
    return shapes.select("*", shape_bbox(dimension)).filter(
        f"{exceeds_bounds} OR ({on_exclusive_bound})"
    )
