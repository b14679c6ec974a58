"""Spatial join of intersecting bounding boxes, implemented as an equi-join on the cells of a three-level grid.

Each level's cells are 32 times as wide as those below. A box's *native level* is the lowest at which
it spans no more than 32 cells, and it is *replicated* to the levels above. Two boxes are compared at
the larger one's native level, so large boxes aren't exploded into many small cells. A pair that shares
several cells is kept only in the cell containing the lower-left corner of its intersection (the
reference point method), which deduplicates pairs without another shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from groundsill.functions.geometry import boxes_intersect
from groundsill.functions.sql import sql_double
from groundsill.skew import balanced_join, lookup_join

_STEP_BITS, _TOP_LEVEL = 5, 2
_JOIN_KEYS = ("_cell", "_level", "_lane")

# In degrees. Coordinates beyond this are clamped to the outermost cells; boxes are still compared exactly.
_MAX_COORDINATE = 256

# Replicas don't need to be joined with other replicas, so the join key includes a lane. Lane 0 pairs
# native left boxes with all right boxes, and lane 1 pairs left replicas with native right boxes.
_LEFT_LANES = "if(_level = _home, 0, 1)"
_RIGHT_LANES = "explode(if(_level = _home AND _level > 0, array(0, 1), array(0)))"


def _base_cell_sql(coordinate: str, cell_size: float) -> str:
    return f"floor(least(greatest({coordinate}, -{_MAX_COORDINATE}D), {_MAX_COORDINATE}D) / {sql_double(cell_size)})"


def _cell_at_level_sql(cell: str) -> str:
    return f"shiftright({cell}, {_STEP_BITS} * _level)"


def _cell_id_sql(col: str, row: str) -> str:
    return f"shiftleft({col}, 32) + {row}"


def _assign_grid_cells(
    df: DataFrame, box_col: str, cell_size: float, lanes_sql: str
) -> DataFrame:
    cell_bounds = [
        f"{_base_cell_sql(f'{box_col}.{bound}', cell_size)} AS _{bound}"
        for bound in ("xmin", "ymin", "xmax", "ymax")
    ]
    span_sql = "greatest(_xmax - _xmin, _ymax - _ymin)"
    native_level_sql = " + ".join(
        f"int({span_sql} >= {1 << _STEP_BITS * (level + 1)})"
        for level in range(_TOP_LEVEL)
    )
    first_cell, last_cell = (
        _cell_id_sql("_col", _cell_at_level_sql(row)) for row in ("_ymin", "_ymax")
    )
    return (
        df.selectExpr("*", *cell_bounds)
        .selectExpr(
            "*",
            f"{native_level_sql} AS _home",
            f"explode(sequence({native_level_sql}, {_TOP_LEVEL})) AS _level",
        )
        .selectExpr("*", f"{lanes_sql} AS _lane")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_at_level_sql('_xmin')}, {_cell_at_level_sql('_xmax')})) AS _col",
        )
        .selectExpr("*", f"explode(sequence({first_cell}, {last_cell})) AS _cell")
        .select(*df.columns, *_JOIN_KEYS)
    )


def join_boxes(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    cell_size: float,
    few_right: bool = False,
) -> DataFrame:
    """Return each pair of rows whose bounding boxes intersect or touch, exactly once.

    The inputs must not share column names. The last two arguments only affect performance: ``cell_size``
    (in degrees) should be a few times the size of a typical box, and ``few_right`` enables a size check
    on the right side, which may be small enough to broadcast.
    """
    join_fn = lookup_join if few_right else balanced_join
    candidate_pairs = join_fn(
        _assign_grid_cells(left, left_box, cell_size, _LEFT_LANES),
        _assign_grid_cells(right, right_box, cell_size, _RIGHT_LANES),
        on=_JOIN_KEYS,
        strata=["_level", "_lane"],
    )
    ref_col, ref_row = (
        _cell_at_level_sql(
            _base_cell_sql(
                f"greatest({left_box}.{bound}, {right_box}.{bound})", cell_size
            )
        )
        for bound in ("xmin", "ymin")
    )
    return candidate_pairs.filter(
        boxes_intersect(left_box, right_box)
        & expr(f"_cell = {_cell_id_sql(ref_col, ref_row)}")
    ).drop(*_JOIN_KEYS)
