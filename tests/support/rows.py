"""Helpers for converting rows between plain Python and Parquet or Spark, and for comparing them."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
RINGS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
_TEXT = pa.string()
_ID = pa.int64()
_NUMBER = pa.float64()
_KEY_COLUMNS = {"file": _TEXT, "idx": _ID}

COLUMNS = {
    "load_list": {"uri": _TEXT, "layer": _TEXT},
    "source_files": {"file": _TEXT, "modified_at": TIMESTAMP, "content": pa.binary()},
    "feature_lines": {
        "file": _TEXT,
        "line_no": _ID,
        "line": _TEXT,
        "sent_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
    },
    "footprints": {**_KEY_COLUMNS, "rings": RINGS},
    "footprint_edits": {
        "edit_id": _ID,
        **_KEY_COLUMNS,
        "op": _TEXT,
        "rings": RINGS,
        "edited_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
    },
    "footprint_reviews": {
        "review_id": _ID,
        **_KEY_COLUMNS,
        "is_building": pa.bool_(),
        "reviewed_at": TIMESTAMP,
    },
    "terrain_files": {"path": _TEXT, "modified_at": TIMESTAMP, "content": pa.binary()},
    "raster_regions": {
        "region_id": _ID,
        "surveyed_at": TIMESTAMP,
        **dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), _NUMBER),
        "n_cols": pa.int32(),
        "n_rows": pa.int32(),
        "nodata": pa.float32(),
        "bands": pa.list_(pa.list_(pa.float32())),
    },
    "map_features": {
        "feature_id": _ID,
        "kind": _TEXT,
        "members": pa.list_(RINGS),
        "attributes": pa.list_(
            pa.struct({"name": _TEXT, "text": _TEXT, "number": _NUMBER})
        ),
    },
    "land_zones": {"zone_id": _ID, "name": _TEXT, "rings": RINGS},
    "ground_points": {
        "point_id": _ID,
        "x": _NUMBER,
        "y": _NUMBER,
        "measured_m": _NUMBER,
        "measured_at": TIMESTAMP,
    },
}


def _make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(COLUMNS[table_name])))


def make_input_df(spark, table_name: str, rows: list[tuple]):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def damaged(files):
    """Temporarily corrupt files so a test can verify that they are not read."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def append_parquet_file(folder, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


def _to_plain_value(value):
    if isinstance(value, dict):
        return tuple(map(_to_plain_value, value.values()))
    return list(map(_to_plain_value, value)) if isinstance(value, list) else value


def read_rows(folder, table_name: str) -> list[tuple]:
    return _to_plain_value(
        pq.read_table(Path(folder, f"{table_name}.parquet"))
        .cast(pa.schema(COLUMNS[table_name]))
        .to_pylist()
    )


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, converting structs to tuples and arrays to lists."""
    return _to_plain_value(df.toArrow().to_pylist())


def is_close(a, b, tolerance: float = 1e-9) -> bool:
    if a == b:
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(is_close(x, y, tolerance) for x, y in zip(a, b))
    return (
        isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    )


def assert_rows_equal(actual, expected, n_keys: int, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. The first ``n_keys`` columns must form a unique key."""
    actual_rows, expected = (
        actual if isinstance(actual, list) else collect_rows(actual)
    ), list(expected)
    actual_by_key, expected_by_key = (
        {row[:n_keys]: row[n_keys:] for row in rows} for rows in (actual_rows, expected)
    )
    assert len(actual_by_key) == len(actual_rows) and len(expected_by_key) == len(
        expected
    ), "keys repeat"
    mismatched_keys = [
        key
        for key in actual_by_key | expected_by_key
        if not is_close(actual_by_key.get(key), expected_by_key.get(key), tolerance)
    ]
    examples = (
        f"{key}: {actual_by_key.get(key)!s:.300}, expected {expected_by_key.get(key)!s:.300}"
        for key in mismatched_keys[:5]
    )
    assert not mismatched_keys, "\n".join(
        (f"{len(mismatched_keys)} of {len(expected_by_key)} rows differ", *examples)
    )
