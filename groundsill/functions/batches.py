"""NumPy views of Arrow batches, used to vectorise geometry functions over a whole batch.

Spark passes nested arrays as flat buffers plus offsets. They stay flat here: every element has a
*parent index* (the ring of a point, the shape of a ring), and parent indices are in ascending order.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Limit on intermediate array elements per step, which bounds a task's memory usage.
WORK_BUDGET = 500_000

_BATCH_BYTES = 1 << 22

# Columnar data: each name maps to an array, or to a scalar shared by all rows.
Columns = dict[str, object]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total count."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def repeat_group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges ``starts[i] .. starts[i] + counts[i] - 1`` into (range index, value) arrays."""
    range_idx = repeat_group_indices(counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - offsets(counts)[:-1])[range_idx],
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise key tuples in sorted order, returning (first index of each group, group ID of each element)."""
    order = np.lexsort(keys[::-1])
    is_first = mark_run_starts(*(key[order] for key in keys))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    return order[is_first], group_ids


def slice_by_cost(costs: np.ndarray, budget: int = WORK_BUDGET) -> Iterator[slice]:
    """Return consecutive slices that each cost about ``budget``; an item over budget ends its slice."""
    starts = np.flatnonzero(mark_run_starts(offsets(costs)[:-1] // budget)).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def expand_ranges_chunked(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of :func:`expand_ranges` in chunks of bounded size."""
    for chunk in slice_by_cost(counts):
        range_idx, values = expand_ranges(starts[chunk], counts[chunk])
        yield range_idx + chunk.start, values


def match_points_to_intervals(
    interval_group, low, high, point_group, coords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (interval, point) indices in the same group where ``low <= coords <= high``, using a single sort."""
    if not len(low) or not len(coords):
        return
    origin = min(low.min(), coords.min())
    stride = 2 * (max(high.max(), coords.max()) - origin) + 1
    sort_keys = point_group * stride + (coords - origin)
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    starts = np.searchsorted(
        sort_keys, interval_group * stride + (low - origin), "left"
    )
    ends = np.searchsorted(
        sort_keys, interval_group * stride + (high - origin), "right"
    )
    for interval_idx, rank in expand_ranges_chunked(starts, ends - starts):
        point_idx = order[rank]
        in_interval = (low[interval_idx] <= coords[point_idx]) & (
            coords[point_idx] <= high[interval_idx]
        )
        yield interval_idx[in_interval], point_idx[in_interval]


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component, given undirected edges ``(src[i], dst[i])``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null lists."""
    return numbers(lists.value_lengths().fill_null(0)).astype(np.int64)


def build_list_array(
    values: pa.Array, parent_idx: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values``, already ordered by parent index, into ``n_lists`` lists."""
    list_offsets = offsets(np.bincount(parent_idx, minlength=n_lists))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few megabytes, as estimated by ``size_of``. NaN becomes null."""
    rows = iter(rows)
    for first_row in rows:
        buffer, n_bytes = [first_row], size_of(first_row)
        while n_bytes < _BATCH_BYTES and (row := next(rows, None)) is not None:
            buffer.append(row)
            n_bytes += size_of(row)
        columns = [
            pa.array(values, field.type, from_pandas=True)
            for values, field in zip(zip(*buffer), schema)
        ]
        yield pa.record_batch(columns, schema=schema)


def columns_to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns, repeating scalars for every row and filling missing columns with null."""
    arrays = {
        name: value
        for name, value in columns.items()
        if isinstance(value, (np.ndarray, pa.Array))
    }
    n_rows = max(map(len, arrays.values()), default=1)
    return pa.record_batch(
        [
            (
                pa.array(arrays[field.name]).cast(field.type)
                if field.name in arrays
                else pa.array([columns.get(field.name)], field.type).take(
                    np.zeros(n_rows, np.int32)
                )
            )
            for field in schema
        ],
        schema=schema,
    )


def release_memory() -> None:
    """Release unused memory to the OS. An idle worker would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy also uses.
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to Python dicts one at a time. Intended for large rows, such as whole files."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
