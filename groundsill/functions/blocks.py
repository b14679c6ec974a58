"""Split rasters into small square blocks for shuffling, joining and storage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from groundsill.functions.batches import Columns

VOID = -32768

# A block is BLOCK by BLOCK pixels. Terrain blocks also include a one-pixel halo, so that
# slope and interpolation calculations never need a neighbouring block.
BLOCK = 64
STRIDE = BLOCK + 2

_BLOCKS_PER_CHUNK = 256

# Stored pixels are packed little-endian 16-bit values, which Parquet handles many times faster than a list.
BLOCK_STATS_SCHEMA = (
    "n_data bigint, elevation_min double, elevation_max double, elevation_sum bigint"
)
STORED_BLOCK_SCHEMA = f"tile_col int, tile_row int, side int, block_col int, block_row int, packed binary, {BLOCK_STATS_SCHEMA}"


def extract_blocks(
    raster: np.ndarray, block_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (block_col, block_row, pixels) for the blocks in ``block_mask`` (default: all), padded with nodata."""
    n_blocks = -(-len(raster) // BLOCK)
    block_row, block_col = np.nonzero(
        np.ones((n_blocks, n_blocks), bool) if block_mask is None else block_mask
    )
    pixels = np.full((len(block_row), STRIDE, STRIDE), VOID, np.int16)
    for block, top, left in zip(
        pixels, (block_row * BLOCK).tolist(), (block_col * BLOCK).tolist()
    ):
        window = raster[
            max(top - 1, 0) : top + BLOCK + 1, max(left - 1, 0) : left + BLOCK + 1
        ]
        block[int(top == 0) :, int(left == 0) :][
            : window.shape[0], : window.shape[1]
        ] = window
    return block_col, block_row, pixels


def split_block_mask(block_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Split a block mask, in row-major order, into masks that each select a few megabytes of pixels."""
    chunk_ids = (
        np.cumsum(block_mask).reshape(block_mask.shape) - 1
    ) // _BLOCKS_PER_CHUNK
    return (
        block_mask & (chunk_ids == chunk_id) for chunk_id in range(chunk_ids.max() + 1)
    )


def to_pixel_lists(pixels: np.ndarray) -> pa.ListArray:
    """Convert blocks to Arrow lists, replacing nodata pixels with null."""
    flat = pixels.reshape(-1)
    list_offsets = np.arange(0, len(flat) + 1, STRIDE * STRIDE, dtype=np.int32)
    return pa.ListArray.from_arrays(list_offsets, pa.array(flat, mask=flat == VOID))


def compute_window_stats(windows: np.ndarray) -> Columns:
    """Compute the count, min, max and sum of valid pixels per window; min, max and sum are null if there are none."""
    flat = windows.reshape(len(windows), -1)
    is_nodata = flat == VOID
    n_data = flat.shape[1] - np.count_nonzero(is_nodata, axis=1)
    return {
        "n_data": n_data,
        # VOID is the int16 minimum; subtracting 1 wraps it to the maximum, so min() ignores it.
        "elevation_min": pa.array(
            (flat - np.int16(1)).min(axis=1) + np.int16(1), mask=n_data == 0
        ),
        "elevation_max": pa.array(flat.max(axis=1), mask=n_data == 0),
        "elevation_sum": pa.array(
            flat.sum(axis=1, dtype=np.int64) - VOID * (flat.shape[1] - n_data),
            mask=n_data == 0,
        ),
    }


def build_stored_blocks(elevations: np.ndarray) -> Columns:
    """Build the block columns of ``STORED_BLOCK_SCHEMA`` for a whole raster, in row-major order."""
    block_col, block_row, pixels = extract_blocks(elevations)
    packed = pa.array(
        [block.tobytes() for block in pixels.astype("<i2", copy=False)], pa.binary()
    )
    columns = {
        "side": len(elevations),
        "block_col": block_col,
        "block_row": block_row,
        "packed": packed,
    }
    return columns | compute_window_stats(pixels[:, 1:-1, 1:-1])


def unpack_blocks(packed: pa.Array) -> pa.Array:
    """Decode the ``packed`` pixels of stored blocks into lists; see :func:`to_pixel_lists`."""
    return to_pixel_lists(np.frombuffer(b"".join(packed.to_pylist()), "<i2"))
