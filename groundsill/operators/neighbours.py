"""Joins by great-circle distance between footprint centres.

The globe is divided into latitude bands, and each band into roughly square cells, so a search radius
intersects only a few cells at any location, including the poles and the antimeridian.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    get,
    lit,
    row_number,
)

from groundsill.functions.batches import (
    build_list_array,
    numbers,
    slice_by_cost,
    expand_ranges,
)
from groundsill.functions.geometry import (
    EARTH_RADIUS,
    METRES_PER_DEGREE,
    centre_columns,
    distance_sql,
)
from groundsill.functions.grids import SORT_CELLS_PER_DEGREE, spatial_sort_key, z_orders
from groundsill.functions.sql import mark_non_nullable, sql_double
from groundsill.operators.components import connected_components
from groundsill.skew import balanced_join, broadcast_if_small, with_group_leader
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.workspace import materialise, get_target_parallelism

# A grid cell with more sites than this is dense, and its sites are compared as an aggregate where possible.
CLUMP = 64

# Chord length orders pairs the same way as great-circle distance, and needs no per-pair trigonometry.
_CHORD_LENGTH_SQL = f"sqrt({' + '.join(f'(_{axis} - _near_{axis}) * (_{axis} - _near_{axis})' for axis in 'uvw')})"

_MIN_CELL_SIZE = 2.0**-26
_CURVE_NEIGHBOURS = 8

# An in-batch search with more ties than this falls back to the join, which prunes coincident points.
_MAX_TIES = 8
_COMPARISON_BATCH_SIZE = 100_000

# Cell heights in degrees of the coarse grids that track which levels are searched. Each covers levels up to its size.
_COARSE_CELL_SIZES = (2.0**-6, 2.0**-2, 4.0)


def _with_geocentric_coords(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the geocentric coordinates in metres that ``_CHORD_LENGTH_SQL`` requires."""
    x = f"radians({prefix}x)"
    y = f"radians({prefix}y)"
    radius = sql_double(EARTH_RADIUS)
    axes = {"u": f"cos({y}) * cos({x})", "v": f"cos({y}) * sin({x})", "w": f"sin({y})"}
    return df.selectExpr(
        "*",
        *(
            f"{radius} * {mark_non_nullable(expr)} AS _{prefix}{axis}"
            for axis, expr in axes.items()
        ),
    )


def _band(y: str, cell_height: str) -> str:
    return mark_non_nullable(
        f"floor((least(greatest({y}, -90), 90) + 90) / {cell_height})"
    )


def _cells_per_band_sql(band: str, cell_height: str) -> str:
    """Return SQL for the number of cells a band needs so that no cell is wider than it is tall."""
    min_abs_latitude = (
        f"greatest({band} * {cell_height} - 90, 90 - ({band} + 1) * {cell_height}, 0)"
    )
    return f"greatest(ceil(360 * cos(radians({min_abs_latitude})) / {cell_height}), 1)"


def _cell(x: str, n_cells: str) -> str:
    return f"floor(({x} + 180) / 360 * {n_cells})"


def _height(cell_heights: Sequence[float]) -> str:
    return f"array({', '.join(map(sql_double, cell_heights))})[level]"


def _explode_search_cells(
    probes: DataFrame, radius_m: str, cell_heights: Sequence[float]
) -> DataFrame:
    """Explode each probe (``x``, ``y``) to every ``_band`` and ``_cell`` of its ``level`` within the search radius."""
    radius_deg = f"(({radius_m}) / {sql_double(METRES_PER_DEGREE)} + 1e-11)"
    lon_delta = "if(abs(y) + _reach >= 90, 180, degrees(asin(sin(radians(_reach)) / cos(radians(y)))))"
    first = _cell("x - _sideways", "_n")
    last = _cell("x + _sideways", "_n")
    return (
        probes.selectExpr(
            "*", f"{radius_deg} AS _reach", f"{_height(cell_heights)} AS _height"
        )
        .selectExpr(
            "*",
            f"{lon_delta} AS _sideways",
            f"explode(sequence({_band('y - _reach', '_height')}, {_band('y + _reach', '_height')})) AS _band",
        )
        .selectExpr("*", f"{_cells_per_band_sql('_band', '_height')} AS _n")
        .selectExpr(
            "*", f"explode(sequence({first}, least({last}, {first} + _n - 1))) AS _step"
        )
        .selectExpr(
            "* EXCEPT (_reach, _height, _sideways, _n, _step)",
            "pmod(_step, _n) AS _cell",
        )
    )


def _with_target_cell(targets: DataFrame, cell_heights: Sequence[float]) -> DataFrame:
    """Add the ``_band`` and ``_cell`` that contain each target (``near_x``, ``near_y``) at its ``level``."""
    return (
        targets.selectExpr("*", f"{_band('near_y', _height(cell_heights))} AS _band")
        .selectExpr("*", f"{_cells_per_band_sql('_band', _height(cell_heights))} AS _n")
        .selectExpr(
            "* EXCEPT (_n)",
            mark_non_nullable(f"pmod({_cell('near_x', '_n')}, _n)") + " AS _cell",
        )
    )


def _join_candidates(
    probes: DataFrame, targets: DataFrame, radius_m: str, cell_heights: Sequence[float]
) -> DataFrame:
    """Join each probe to a superset of the targets at its ``level`` that are within the search radius.

    A probe searches the grid whose cell height in degrees is ``cell_heights[level]``.
    """
    probe_cells = _explode_search_cells(
        _with_geocentric_coords(probes), radius_m, cell_heights
    )
    target_cells = _with_target_cell(
        _with_geocentric_coords(targets, "near_"), cell_heights
    )
    return balanced_join(
        probe_cells, target_cells, ["_cell", "_band", "level"], strata=["level"]
    )


def replicate_to_search_levels(
    targets: DataFrame, probes: DataFrame, cell_heights: Sequence[float]
) -> DataFrame:
    """Replicate each target only to the levels at which a probe's ``radius_m`` overlaps the target's coarse cell."""
    tiers = [
        min(bisect_left(_COARSE_CELL_SIZES, height), len(_COARSE_CELL_SIZES) - 1)
        for height in cell_heights
    ]
    cell_key = ["_cell", "_band", "level"]
    probes_by_tier = probes.withColumns(
        {"own": col("level"), "level": get(lit(tiers), "level")}
    )
    probe_cells = _explode_search_cells(probes_by_tier, "radius_m", _COARSE_CELL_SIZES)
    level_masks = materialise(
        probe_cells.groupBy(*cell_key).agg(F.expr("bit_or(shiftleft(1, own)) AS _more"))
    )
    flagged_targets = targets.withColumn("_levels", lit(0))
    hinted_masks = broadcast_if_small(level_masks)
    for tier in sorted(set(tiers)):
        # The coarser tiers have fewer than 700,000 cells worldwide, so they are always safe to broadcast.
        tier_masks = (broadcast(level_masks) if tier else hinted_masks).filter(
            col("level") == tier
        )
        joined = _with_target_cell(
            flagged_targets.withColumn("level", lit(tier)), _COARSE_CELL_SIZES
        ).join(tier_masks, cell_key, "left")
        flagged_targets = joined.select(
            *targets.columns, F.expr("_levels | coalesce(_more, 0) AS _levels")
        )
    levels = f"filter(sequence(0, {len(cell_heights) - 1}), level -> getbit(_levels, level) = 1)"
    return materialise(flagged_targets).selectExpr(
        "* EXCEPT (_levels)", f"explode({levels}) AS level"
    )


def _aggregate_dense_sites(
    sites: DataFrame, size: float, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return (targets, sites in dense cells), the latter None if no cell is dense.

    A target is either a single site or an aggregate of a dense cell's sites, grouped by ``group_cols``.
    """
    binned = sites.selectExpr(
        "*",
        f"struct(floor(x / {sql_double(size)}), floor(y / {sql_double(size)})) AS clump",
    )
    dense_cells = materialise(
        binned.groupBy("clump").count().filter(f"count > {CLUMP}").select("clump")
    )
    target_exprs = (
        "parent",
        "clump",
        *(f"{name} AS near_{name}" for name in ("x", "y", *group_cols)),
    )
    single_site_exprs = (*target_exprs, "0D AS spread_m", "1L AS n_near")
    if dense_cells.isEmpty():
        return binned.selectExpr(*single_site_exprs), None
    dense_sites = materialise(binned.join(dense_cells, "clump", "left_semi"))
    aggregates = dense_sites.groupBy("parent", "clump", *group_cols).agg(
        F.expr("(min(x) + max(x)) / 2 AS x"),
        F.expr("(min(y) + max(y)) / 2 AS y"),
        F.expr(
            f"hypot(max(x) - min(x), max(y) - min(y)) * {sql_double(0.51 * METRES_PER_DEGREE)} AS spread_m"
        ),
        F.expr("count(*) AS n_near"),
    )
    sparse_targets = binned.join(dense_cells, "clump", "left_anti").selectExpr(
        *single_site_exprs
    )
    return (
        materialise(
            sparse_targets.unionByName(
                aggregates.selectExpr(*target_exprs, "spread_m", "n_near")
            )
        ),
        dense_sites,
    )


def find_neighbours_within_radius(
    sites: DataFrame, radius_m: float, group_cols: Sequence[str]
) -> DataFrame:
    """Join each site (``x``, ``y``) to all sites within ``radius_m``, including itself.

    ``sites`` must be materialised. Each result row represents ``n_near`` sites with equal ``group_cols``,
    which are returned with the prefix ``near_``. A dense cell entirely within the radius is counted as
    an aggregate, and only dense cells on the boundary are subdivided. This avoids generating every
    pair of coincident points.
    """
    cell_size = 2.0 ** math.floor(math.log2(radius_m / 2 / METRES_PER_DEGREE))
    targets, dense_sites = _aggregate_dense_sites(
        sites.selectExpr("x", "y", *group_cols, "0 AS parent"), cell_size, group_cols
    )
    search_radius_m = (
        radius_m
        if dense_sites is None
        else radius_m + 0.75 * cell_size * METRES_PER_DEGREE
    )
    cell_heights = [2 * search_radius_m / METRES_PER_DEGREE]
    pairs = _join_candidates(
        *(side.selectExpr("*", "0 AS level") for side in (sites, targets)),
        sql_double(search_radius_m),
        cell_heights,
    )
    max_chord = sql_double(
        2 * EARTH_RADIUS * math.sin(min(radius_m / EARTH_RADIUS, math.pi) / 2)
    )
    near_cols = [f"near_{name}" for name in group_cols]
    matches = []
    while True:
        matches.append(
            pairs.filter(f"{_CHORD_LENGTH_SQL} + spread_m <= {max_chord}").select(
                *sites.columns, "n_near", *near_cols
            )
        )
        if dense_sites is None:
            break
        boundary_pairs = pairs.filter(
            f"{_CHORD_LENGTH_SQL} - spread_m <= {max_chord} AND {_CHORD_LENGTH_SQL} + spread_m > {max_chord} AND spread_m > 0"
        )
        boundary_pairs = materialise(
            boundary_pairs.selectExpr(*sites.columns, "clump AS parent", *near_cols)
        )
        if boundary_pairs.isEmpty():
            break
        cell_size /= 8
        targets, dense_sites = _aggregate_dense_sites(
            dense_sites.drop("parent").withColumnRenamed("clump", "parent"),
            cell_size,
            group_cols,
        )
        pairs = balanced_join(
            _with_geocentric_coords(boundary_pairs),
            _with_geocentric_coords(targets, "near_"),
            ["parent", *near_cols],
        )
    return reduce(DataFrame.unionByName, matches)


def compare_with_neighbours(
    centres: DataFrame, value_col: str, radius_m: float
) -> DataFrame:
    """Compare each footprint at (``x``, ``y``) with its neighbours within the radius.

    Returns its ``value_col``, ``n_neighbours``, ``n_lower`` (neighbours with a lower value) and
    ``relative_m`` (its own value minus the neighbours' mean).
    """
    return (
        find_neighbours_within_radius(materialise(centres), radius_m, [value_col])
        .groupBy(*FOOTPRINT_KEY, value_col)
        .agg(
            F.expr("sum(n_near) - 1 AS n_neighbours"),
            F.expr(f"sum(if(near_{value_col} < {value_col}, n_near, 0)) AS n_lower"),
            F.expr(
                f"try_divide(sum(n_near * ({value_col} - near_{value_col})), sum(n_near) - 1) AS relative_m"
            ),
        )
    )


def cluster_settlements(footprints: DataFrame, link_distance_m: float) -> DataFrame:
    """Return each footprint's cluster ``leader`` and ``n_members``, by single linkage within ``link_distance_m``."""
    # All centres in a cell this small are within the link distance, so cells serve as the graph nodes.
    cell_height = sql_double(0.7 * link_distance_m / METRES_PER_DEGREE)
    band = _band("y", cell_height)
    node_id = F.expr(
        f"shiftleft({band}, 32) + {_cell('x', _cells_per_band_sql(band, cell_height))}"
    )
    centres = materialise(
        footprints.select(*FOOTPRINT_KEY, *centre_columns()).withColumn("node", node_id)
    )
    coarse_cell_size = sql_double(256 * link_distance_m / METRES_PER_DEGREE)
    edges = (
        find_neighbours_within_radius(
            centres.select("x", "y", "node"), link_distance_m, ["node"]
        )
        .filter("node < near_node")
        .groupBy(col("node").alias("a"), col("near_node").alias("b"))
        .agg(
            F.expr(
                f"hash(floor(min(x) / {coarse_cell_size}), floor(min(y) / {coarse_cell_size})) AS district"
            )
        )
        .repartition("district")
    )
    labelled = centres.join(materialise(connected_components(edges)), "node", "left")
    members = labelled.selectExpr(
        *FOOTPRINT_KEY, "coalesce(component, node) AS settlement"
    )
    return with_group_leader(members, "settlement", FOOTPRINT_KEY)


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    x = np.radians(numbers(batch["x"]))
    y = np.radians(numbers(batch["y"]))
    return np.column_stack((np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)))


def _chord_to_arc_metres(unit_chord: np.ndarray) -> np.ndarray:
    return 2 * EARTH_RADIUS * np.arcsin(np.minimum(unit_chord / 2, 1))


def _add_rounding_margin(distance_m: np.ndarray) -> np.ndarray:
    """Pad a distance so that it remains an upper bound despite floating-point rounding."""
    return distance_m * (1 + 1e-7) + 1e-6


def _with_search_radius(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``radius_m`` guaranteed to contain ``k`` other rows, based on the adjacent rows in sort order."""
    window_size = max(k, _CURVE_NEIGHBOURS)
    previous_points = np.empty((0, 3))
    for batch in batches:
        points = np.vstack((previous_points, _to_unit_vectors(batch)))
        chords = np.full((2 * window_size, len(points)), 2.0)
        for lag in range(1, window_size + 1):
            chords[lag - 1, lag:] = chords[-lag, :-lag] = np.linalg.norm(
                points[lag:] - points[:-lag], axis=1
            )
        kth_chord = np.partition(chords, k - 1, axis=0)[k - 1, len(previous_points) :]
        previous_points = points[-window_size:]
        yield batch.append_column(
            "radius_m", pa.array(_add_rounding_margin(_chord_to_arc_metres(kth_chord)))
        )


def _compute_search_boxes(
    batch: pa.RecordBatch, radius_m: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each search circle's bounding box on the ``place`` grid as (has_box, column bounds, row bounds).

    Bounds are inclusive. A circle has no box if it crosses the antimeridian or a pole, or is too small
    for the grid, as happens with coincident points.
    """
    x = numbers(batch["x"])
    y = numbers(batch["y"])
    radius_deg = radius_m / METRES_PER_DEGREE + 1e-11
    lon_delta = np.degrees(
        np.arcsin(np.clip(np.sin(np.radians(radius_deg)) / np.cos(np.radians(y)), 0, 1))
    )
    has_box = (
        (abs(x) + lon_delta < 180)
        & (abs(y) + radius_deg < 90)
        & (radius_deg * SORT_CELLS_PER_DEGREE > 1)
    )
    bounds = np.where(
        has_box,
        [
            [x - lon_delta + 180, x + lon_delta + 180],
            [90 - y - radius_deg, 90 - y + radius_deg],
        ],
        0,
    )
    return has_box, *(bounds * SORT_CELLS_PER_DEGREE).astype(np.int64)


def _find_candidate_ranges(
    batch: pa.RecordBatch, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, (start, count) of four index ranges that cover all of the batch's centres within ``radius_m``.

    A search box fits in 2x2 Z-order quadrants, and each quadrant is a contiguous range of the sorted ``places``.
    """
    has_box, cols, rows = _compute_search_boxes(batch, numbers(batch["radius_m"]))
    quadrant_size = 1 << np.ceil(
        np.log2(np.maximum(cols[1] - cols[0], rows[1] - rows[0]) + 1)
    ).astype(np.int64)
    corner_keys = z_orders(
        (cols - cols % quadrant_size)[None], (rows - rows % quadrant_size)[:, None]
    )
    quadrant_keys = np.sort(corner_keys.reshape(4, -1).T)
    starts, ends = np.searchsorted(
        places, [quadrant_keys, quadrant_keys + quadrant_size[:, None] ** 2]
    )
    is_distinct = np.diff(quadrant_keys, prepend=-1) > 0
    return starts, np.where(has_box[:, None] & is_distinct, ends - starts, 0)


def _keys_differ(a: pa.RecordBatch, b: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the rows whose footprint keys differ, using SQL null semantics."""
    return numbers(
        pc.or_kleene(
            *(pc.not_equal(a[key], b[key]) for key in FOOTPRINT_KEY)
        ).fill_null(False)
    )


def _find_nearest_in_batch(batch: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Tighten ``radius_m`` to the ``k`` nearest neighbours within a batch sorted by ``place``.

    The neighbours, including ties, are added as ``near``, which is left empty if another batch might have closer ones.
    """
    sort_keys = numbers(batch["place"].fill_null(-1))
    axes = _to_unit_vectors(batch).T.copy()
    centres = batch.select([*FOOTPRINT_KEY, "x", "y"])
    targets = centres.rename_columns(
        [f"near_{name}" for name in centres.schema.names]
    ).to_struct_array()
    starts, counts = _find_candidate_ranges(batch, sort_keys)
    for chunk in slice_by_cost(counts.sum(axis=1), _COMPARISON_BATCH_SIZE):
        probes = centres[chunk]
        radius_m = numbers(batch["radius_m"][chunk]).copy()
        range_idx, target_idx = expand_ranges(
            starts[chunk].ravel(), counts[chunk].ravel()
        )
        probe_idx = range_idx // 4
        chords = np.sqrt(
            sum((axis[chunk][probe_idx] - axis[target_idx]) ** 2 for axis in axes)
        )
        pairs = np.flatnonzero(EARTH_RADIUS * chords <= radius_m[probe_idx])
        pairs = pairs[
            _keys_differ(probes.take(probe_idx[pairs]), centres.take(target_idx[pairs]))
        ]
        pairs = pairs[np.lexsort((chords[pairs], probe_idx[pairs]))]
        probe_idx, target_idx, distance_m = (
            probe_idx[pairs],
            target_idx[pairs],
            _chord_to_arc_metres(chords[pairs]),
        )

        is_kth = (
            np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) == k - 1
        )
        np.minimum.at(
            radius_m, probe_idx[is_kth], _add_rounding_margin(distance_m[is_kth])
        )
        is_near = distance_m <= radius_m[probe_idx]

        # Every Z-order key within a box lies between the keys of its first and last corners.
        has_box, *box = _compute_search_boxes(probes, radius_m)
        min_key, max_key = z_orders(*box)
        is_resolved = has_box & (sort_keys[0] < min_key) & (max_key < sort_keys[-1])
        is_resolved &= (
            np.bincount(probe_idx[is_near], minlength=len(probes)) <= k + _MAX_TIES
        )
        is_match = is_near & is_resolved[probe_idx]
        neighbours = build_list_array(
            targets.take(target_idx[is_match]), probe_idx[is_match], len(probes)
        )
        yield probes.append_column("radius_m", pa.array(radius_m)).append_column(
            "near", neighbours
        )


def _find_nearest_by_z_order(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in _with_search_radius(batches, k):
        yield from _find_nearest_in_batch(batch, k)


def nearest(footprints: DataFrame, k: int) -> DataFrame:
    """Return each footprint's ``k`` nearest neighbours at any distance: ``rank, near_file, near_idx, distance_m``.

    Sorting along the Z-order curve gives every footprint a radius that contains ``k`` neighbours. Most
    search circles fall within one batch of the sorted rows and are resolved there. For the rest, a single
    join searches exactly that radius, on a grid of matching resolution. Only a few footprints per cell
    can have a radius much larger than the cell, which limits how many probes from sparse areas scan dense ones.
    """
    centres = footprints.select(*FOOTPRINT_KEY, *centre_columns())
    keyed = centres.withColumn("place", spatial_sort_key())
    sort_cols = ["place", "x", "y", *FOOTPRINT_KEY_IDX_FIRST]
    partitioned = keyed.repartitionByRange(
        get_target_parallelism(footprints.sparkSession), *sort_cols
    )
    ordered = partitioned.sortWithinPartitions(*sort_cols)
    target_exprs = [f"{name} AS near_{name}" for name in centres.columns]
    extra_fields_ddl = f"radius_m double, near array<{centres.selectExpr(*target_exprs).schema.simpleString()}>"
    scale_sql = f"int(greatest(ceil(log(4, radius_m / {sql_double(_MIN_CELL_SIZE * METRES_PER_DEGREE)})), 0))"
    batch_results = ordered.mapInArrow(
        partial(_find_nearest_by_z_order, k=k),
        f"{centres.schema.toDDL()}, {extra_fields_ddl}",
    )
    batch_results = materialise(batch_results.withColumn("scale", F.expr(scale_sql)))
    probes = materialise(batch_results.filter("size(near) = 0").drop("near"))
    resolved_pairs = batch_results.selectExpr(*centres.columns, "inline(near)")
    if not probes.filter("x > 180 OR y < -90").isEmpty():
        # An out-of-bounds centre sorts far from its neighbours, so no in-batch result can be trusted.
        probes = batch_results.drop("near")
        resolved_pairs = resolved_pairs.limit(0)

    # Each scale is four times the previous one, so there are at most 18.
    scales = sorted(probes.agg(collect_set("scale")).first()[0]) or [0]
    probes_by_level = probes.withColumn(
        "level", array_position(lit(scales), col("scale")).cast("int") - 1
    )
    cell_heights = [_MIN_CELL_SIZE * 4**scale for scale in scales]

    # Among many coincident points, which all have the minimum radius, only the first k + 1 can be neighbours.
    duplicate_rank = row_number().over(
        Window.partitionBy("x", "y").orderBy(*FOOTPRINT_KEY)
    )
    capped_duplicates = (
        probes.filter("scale = 0")
        .withColumn("copy", duplicate_rank)
        .filter(f"copy <= {k + 1}")
        .drop("copy")
    )
    targets = (
        batch_results.drop("near")
        .filter("scale > 0")
        .unionByName(capped_duplicates)
        .selectExpr(*target_exprs)
    )

    distance_window = Window.partitionBy(*FOOTPRINT_KEY_IDX_FIRST).orderBy(
        "distance_m", "near_file", "near_idx"
    )
    return (
        _join_candidates(
            probes_by_level,
            replicate_to_search_levels(targets, probes_by_level, cell_heights),
            "radius_m",
            cell_heights,
        )
        .filter(
            f"{_CHORD_LENGTH_SQL} <= radius_m AND (idx != near_idx OR file != near_file)"
        )
        .select(*resolved_pairs.columns)
        .union(resolved_pairs)
        .withColumn("distance_m", F.expr(distance_sql("x", "y", "near_x", "near_y")))
        .select(
            *FOOTPRINT_KEY,
            row_number().over(distance_window).alias("rank"),
            "near_file",
            "near_idx",
            "distance_m",
        )
        .filter(f"rank <= {k}")
    )
