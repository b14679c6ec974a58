"""Raster-vector join: one row per shape and pixel it intersects.

Shapes are rasterised *before* the shuffle, so only a few integers per shape and block are shuffled,
never a polygon. The join is an equi-join on the block. Value lookup and aggregation then run
in a single codegen stage, so no pixel is shuffled twice.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, rank, when
from pyspark.sql.types import StructType

from groundsill.functions.batches import (
    mark_run_starts,
    build_list_array,
    numbers,
    slice_by_cost,
    expand_ranges,
    build_struct_array,
)
from groundsill.functions.blocks import BLOCK
from groundsill.functions.cover import (
    Frames,
    Runs,
    compute_coverage_runs,
    rasterise_shapes,
)
from groundsill.functions.shapes import Shapes
from groundsill.workspace import materialise

_GEOMETRY_COLUMNS = ["rings", "dimension", "frame"]
_REQUEST_SCHEMA = "block_col int, block_row int, runs array<struct<first:int, last:int, share:double>>"
_PIXEL_INDEX_SQL = f"int(origin + cell div {BLOCK} * stride + cell % {BLOCK})"

# Request statistics are stored in 2^19 buckets of 64 flags, which caps their broadcast at about 30 MB.
_BUCKET_BITS = 19
REQUESTS_PER_COPY = 2_000


class RasterPlacement(NamedTuple):
    """Assigns a batch's shapes to their rasters: ``place`` adds ``frame`` and ``columns``, and may replicate rows."""

    place: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
    columns: str


def _estimate_run_counts(
    shapes: Shapes, frames: Frames, cells_per_run: int
) -> np.ndarray:
    """Estimate the number of pixel runs for each shape."""
    west, south, east, north = shapes.bounds()
    n_cols = np.minimum((east - west) * frames.cols_per_degree(), frames.n_cols)
    n_rows = np.minimum((north - south) * frames.rows_per_degree(), frames.n_rows)
    return shapes.point_counts() + (n_rows * (4 + n_cols / cells_per_run)).astype(
        np.int64
    )


def _build_block_requests(
    runs: Runs, n_shapes: int
) -> tuple[np.ndarray, list[pa.Array]]:
    """Build one request per shape and block, with block-relative runs. A shape without runs gets one empty request."""
    run_idx, block_col = expand_ranges(
        runs.first // BLOCK, runs.last // BLOCK - runs.first // BLOCK + 1
    )
    order = np.lexsort(
        (block_col, np.cumsum(mark_run_starts(runs.shape, runs.row // BLOCK))[run_idx])
    )
    runs, block_col = runs.take(run_idx[order]), block_col[order]
    block_row, row = np.divmod(runs.row, BLOCK)
    first, last = (
        row * BLOCK + np.clip(col - block_col * BLOCK, 0, BLOCK - 1)
        for col in (runs.first, runs.last)
    )

    # Merge runs that continue on the next row, so a block inside a polygon needs only one run.
    is_request_start = mark_run_starts(runs.shape, block_row, block_col)
    is_run_start = (
        is_request_start
        | (first != np.roll(last, 1) + 1)
        | (runs.share != np.roll(runs.share, 1))
    )
    coverage = pa.array(runs.share[is_run_start], from_pandas=True)
    merged_runs = build_struct_array(
        first=first[is_run_start].astype(np.int32),
        last=last[np.roll(is_run_start, -1)].astype(np.int32),
        share=coverage,
    )

    empty_shape_idx = np.flatnonzero(np.bincount(runs.shape, minlength=n_shapes) == 0)
    shape_idx = np.concatenate((runs.shape[is_request_start], empty_shape_idx))
    sentinel_keys = np.full(len(empty_shape_idx), -1)
    block_keys = [
        pa.array(np.concatenate((key[is_request_start], sentinel_keys)), pa.int32())
        for key in (block_col, block_row)
    ]
    return shape_idx, [
        *block_keys,
        build_list_array(
            merged_runs, np.cumsum(is_request_start)[is_run_start] - 1, len(shape_idx)
        ),
    ]


def trace_pixel_runs(
    shapes: DataFrame,
    placement: RasterPlacement | None = None,
    exact_shares: bool = False,
) -> DataFrame:
    """Replace each shape with the blocks and pixel runs it intersects on its raster.

    The shape is read from ``rings`` and ``dimension``. The raster's ``frame`` is either an input column
    or added by ``placement``. All other columns are passed through.
    """
    fields = [field for field in shapes.schema if field.name not in _GEOMETRY_COLUMNS]
    fields += StructType.fromDDL(placement.columns) if placement else []
    passthrough_cols = [field.name for field in fields]

    def rasterise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            chain.from_iterable(map(placement.place, batches)) if placement else batches
        ):
            shapes_and_frames = Shapes.from_arrow(batch["rings"]), Frames.from_arrow(
                batch["frame"]
            )
            for chunk in slice_by_cost(
                _estimate_run_counts(
                    *shapes_and_frames, cells_per_run=1 if exact_shares else BLOCK
                )
            ):
                rows = batch[chunk]
                geometries = Shapes.from_arrow(rows["rings"])
                frames = Frames.from_arrow(rows["frame"])
                if exact_shares:
                    runs = compute_coverage_runs(geometries, frames)
                else:
                    runs = rasterise_shapes(
                        geometries, frames, numbers(rows["dimension"])
                    )
                shape_idx, request_arrays = _build_block_requests(runs, geometries.size)
                columns = (
                    rows.select(passthrough_cols).take(shape_idx).columns
                    + request_arrays
                )
                yield pa.record_batch(
                    columns, names=[*passthrough_cols, "block_col", "block_row", "runs"]
                )

    return shapes.mapInArrow(
        rasterise_batches, StructType([*fields, *StructType.fromDDL(_REQUEST_SCHEMA)])
    )


def match_requests_to_blocks(
    requests: DataFrame, blocks: DataFrame, raster_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Count requests per block, add ``n_copies`` to both sides, and prune unrequested blocks without shuffling them.

    Blocks are identified by hash, so collisions may retain or replicate more blocks than needed, but never fewer.
    """
    block_hash = f"hash(block_col, block_row, {', '.join(raster_key)})"
    bucket_exprs = (
        f"{block_hash} & {2**_BUCKET_BITS - 1} AS _bucket",
        f"shiftleft(1L, {block_hash} >> {_BUCKET_BITS}) AS _flag",
    )
    materialised_requests = materialise(requests)
    request_stats = broadcast(
        materialised_requests.where("block_row >= 0")
        .groupBy("block_col", "block_row", *raster_key)
        .count()
        .selectExpr(*bucket_exprs, f"int(ceil(count / {REQUESTS_PER_COPY})) AS _n")
        .groupBy("_bucket")
        .agg(
            *map(
                expr,
                (
                    "bit_or(_flag) AS _wanted",
                    "bit_or(if(_n > 1, _flag, 0)) AS _crowded",
                    "max(_n) AS _n",
                ),
            )
        )
    )
    sides = (
        materialised_requests.selectExpr("*", *bucket_exprs).join(
            request_stats, "_bucket", "left"
        ),
        blocks.selectExpr("*", *bucket_exprs)
        .join(request_stats, "_bucket")
        .where("_wanted & _flag != 0"),
    )
    output_exprs = (
        "* EXCEPT (_bucket, _flag, _wanted, _crowded, _n)",
        "if(_crowded & _flag != 0, _n, 1) AS n_copies",
    )
    return tuple(side.selectExpr(*output_exprs) for side in sides)


def join_blocks(
    requests: DataFrame,
    blocks: DataFrame,
    raster_key: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Left join each request to its block on a salted key. A negative ``block_row`` requests no block.

    ``raster_key`` lists the columns that identify a raster on both sides. Both also need ``n_copies``:
    each block is replicated that many times, and each request selects one replica by hashing its
    ``salt_by`` columns. Adaptive query execution splits any partitions that remain skewed.

    Blocks from duplicate rows need a ``delivery`` column. The lowest value is selected, reusing the join's shuffle.
    """
    join_key = ["block_col", "block_row", *raster_key, "_copy"]
    salt_hash = F.hash(*salt_by)
    # Requests without a block would all share one join key, so salt them with the full hash to avoid skew.
    salt = (
        when(F.col("block_row") < 0, salt_hash)
        .when(F.col("n_copies") > 1, pmod(salt_hash, "n_copies"))
        .otherwise(0)
    )
    salted = requests.withColumn("_copy", salt).drop("n_copies")
    replicas = blocks.selectExpr(
        "* EXCEPT (n_copies)", "explode(sequence(0, n_copies - 1)) AS _copy"
    )
    if "delivery" in blocks.columns:
        delivery_rank = rank().over(Window.partitionBy(*join_key).orderBy("delivery"))
        replicas = (
            replicas.withColumn("delivery", delivery_rank)
            .where("delivery = 1")
            .drop("delivery")
        )
    # Decoded pixels are far larger than Spark's file-based size estimate, so they must not be broadcast.
    return salted.join(replicas.hint("merge"), join_key, "left").drop("_copy")


def lookup_pixel_lists(
    requests: DataFrame, blocks: DataFrame, raster_key: Sequence[str]
) -> DataFrame:
    """Return each request with ``values``, an array of the pixel values that its runs cover in its block."""
    values_sql = f"flatten(transform(runs, run -> transform(sequence(run.first, run.last), cell -> pixels[{_PIXEL_INDEX_SQL}])))"
    joined = join_blocks(
        requests, blocks, raster_key, salt_by=requests.drop("runs").columns
    )
    return joined.select(
        *requests.drop("runs", "n_copies").columns, expr(values_sql).alias("values")
    )


def lookup_pixels(
    requests: DataFrame,
    blocks: DataFrame,
    raster_key: Sequence[str],
    whole_blocks: bool = False,
) -> DataFrame:
    """Return one row per rasterised shape and pixel, or a single row without a pixel for a shape that has none.

    The inputs are joined by :func:`join_blocks`. The result adds:

    - ``pixel_col`` and ``pixel_row`` in the raster, null in a row without a pixel;
    - ``value``, null where the raster has no data;
    - ``share``, the fraction of the pixel that the shape covers. Unless the shape was rasterised with
      ``exact_shares``, this is 1 for pixels fully inside a polygon and null on the boundary;
    - ``pixels``, ``at`` and ``stride``, for looking up neighbouring pixels.

    With ``whole_blocks``, a block fully inside the shape yields one row without a pixel, and only those
    rows carry the block's statistics (``figures``).
    """
    joined = join_blocks(
        requests, blocks, raster_key, salt_by=requests.drop("runs").columns
    )
    if whole_blocks:
        is_covered = expr(
            f"runs <=> array(named_struct('first', 0, 'last', {BLOCK**2 - 1}, 'share', 1D))"
        )
        joined = joined.withColumns(
            {
                "figures": when(is_covered, F.col("figures")),
                "runs": when(~is_covered, F.col("runs")),
            }
        )
    return (
        joined.selectExpr("*", "inline_outer(runs)")
        .selectExpr("*", "explode_outer(sequence(first, last)) AS cell")
        .selectExpr(
            "* EXCEPT (runs, first, last, cell, origin, block_col, block_row)",
            f"if(cell IS NULL, NULL, block_col * {BLOCK} + cell % {BLOCK}) AS pixel_col",
            f"int(block_row * {BLOCK} + cell div {BLOCK}) AS pixel_row",
            f"{_PIXEL_INDEX_SQL} AS at",
            f"double(pixels[{_PIXEL_INDEX_SQL}]) AS value",
        )
    )
