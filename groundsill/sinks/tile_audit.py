"""Reconcile a folder of gzipped vector tiles against the expected tiles.

Tasks hash the content of every actual and expected feature, so that only the digests are shuffled.
"""

import gzip
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from groundsill.functions.grids import tile_path
from groundsill.sinks.tile_files import existing_tiles
from groundsill.storage import READ_ERRORS, Folder, read_with_retry
from groundsill.workspace import materialise, spread

# Field numbers and geometry commands of the vector tile format.
_LAYER_FIELD_NUMBER = 3
_FEATURE, _KEY, _VALUE = 2, 3, 4
_TAGS, _TYPE, _GEOMETRY = 2, 3, 4
_MOVE_TO, _CLOSE_PATH = 1, 7

_CORRUPT_TILE_ERRORS = (
    EOFError,
    LookupError,
    TypeError,
    ValueError,
    zlib.error,
    *READ_ERRORS,
)


def _decode_varints(data: Iterator[int]) -> Iterator[int]:
    number = shift = 0
    for byte in data:
        number = number | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield number
            number = shift = 0
    if shift:
        raise EOFError("a number is cut off")


def _decode_fields(message: bytes) -> dict[int, list]:
    """Decode a protobuf message into values by field number: integers for varints, raw bytes otherwise."""
    data, fields = iter(message), defaultdict(list)
    varints = _decode_varints(data)
    for tag in varints:
        [size] = islice(varints, 1) if tag & 7 in (0, 2) else [{1: 8, 5: 4}[tag & 7]]
        value = bytes(islice(data, size)) if tag & 7 else size
        if tag & 7 and len(value) < size:
            raise EOFError("a field is cut off")
        fields[tag >> 3].append(value)
    return fields


def _decode_rings(geometry: bytes) -> list[list[tuple[int, int]]]:
    varints = _decode_varints(iter(geometry))
    rings = []
    x = 0
    y = 0
    for command in varints:
        for _ in range(0 if command & 7 == _CLOSE_PATH else command >> 3):
            zigzag_dx, zigzag_dy = islice(varints, 2)
            x = x + (zigzag_dx >> 1 ^ -(zigzag_dx & 1))
            y = y + (zigzag_dy >> 1 ^ -(zigzag_dy & 1))
            if command & 7 == _MOVE_TO:
                rings.append([])
            rings[-1].append((x, y))
    return rings


def _canonicalise_ring(ring: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Drop consecutive duplicate points and return the lexicographically smallest rotation in either direction."""
    vertices = [
        point
        for point, next_point in zip(ring, ring[1:] + ring[:1])
        if point != next_point
    ] or ring[:1]
    min_vertex = min(vertices)
    return min(
        points[k:] + points[:k]
        for points in (vertices, vertices[::-1])
        for k, point in enumerate(points)
        if point == min_vertex
    )


def compute_feature_digests(payload: bytes) -> Iterator[bytes]:
    """Yield a digest of each feature's geometry type, rings and attributes, independent of encoding and order."""
    for layer in map(_decode_fields, _decode_fields(payload)[_LAYER_FIELD_NUMBER]):
        for feature in map(_decode_fields, layer[_FEATURE]):
            tags = batched(_decode_varints(iter(b"".join(feature[_TAGS]))), 2)
            attributes = sorted(
                (layer[_KEY][key], layer[_VALUE][value]) for key, value in tags
            )
            rings = list(
                map(_canonicalise_ring, _decode_rings(b"".join(feature[_GEOMETRY])))
            )
            canonical_feature = feature[_TYPE], rings[:1], sorted(rings[1:]), attributes
            yield hashlib.blake2b(
                repr(canonical_feature).encode(), digest_size=16
            ).digest()


def _explode_feature_digests(
    tiles: DataFrame, column: str, load_payload: Callable, is_found: bool
) -> DataFrame:
    """Return one row per feature, or a single row with a null ``digest`` for an empty or ``corrupt`` tile."""

    def try_compute_digests(value) -> list[bytes] | None:
        try:
            return list(compute_feature_digests(load_payload(value)))
        except _CORRUPT_TILE_ERRORS:
            return None

    @arrow_udf("array<binary>")
    def decode(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([try_compute_digests(value.as_py())], pa.list_(pa.binary()))
                for value in values
            ]
        )

    # Materialise here so that payloads reach Python a few megabytes at a time and each file is read only once.
    decoded = materialise(tiles.select("path", decode(column).alias("digests")))
    return decoded.selectExpr(
        "path",
        f"{is_found} AS is_found",
        "digests IS NULL AS corrupt",
        "explode_outer(digests) AS digest",
    )


def audit_tiles(folder: Folder, expected: DataFrame) -> DataFrame:
    """Compare the tiles in ``folder`` with the encoded ``expected`` tiles, returning one row per tile in either.

    ``n_found`` (null if the file is missing or unreadable), ``n_expected`` and ``n_matched`` count features,
    including duplicates. ``status`` is missing, corrupt, surplus, stale or ok. The folder is not modified, and
    only its tile files are read.
    """

    def read_tile_payload(path: str) -> bytes:
        if not (content := read_with_retry(lambda: folder.get(path))):
            raise EOFError("the file is empty")
        return gzip.decompress(content)

    path = tile_path("mvt").alias("path")
    files = spread(existing_tiles(expected.sparkSession, folder).select(path), "path")
    actual_digests = _explode_feature_digests(
        files, "path", read_tile_payload, is_found=True
    )
    digest_counts = (
        actual_digests.union(
            _explode_feature_digests(
                expected.select(path, "payload"), "payload", bytes, is_found=False
            )
        )
        .groupBy("path", "digest")
        .agg(
            expr("count_if(is_found) AS found"),
            expr("count_if(NOT is_found) AS expected"),
            expr("bool_or(corrupt) AS corrupt"),
        )
    )

    def sum_feature_counts(count_expr: str) -> str:
        return f"sum(if(digest IS NULL, 0, {count_expr}))"

    status = """CASE WHEN sum(found) = 0 THEN 'missing' WHEN bool_or(corrupt) THEN 'corrupt'
                     WHEN sum(expected) = 0 THEN 'surplus' WHEN bool_or(found != expected) THEN 'stale' ELSE 'ok' END"""
    return digest_counts.groupBy("path").agg(
        expr(f"{status} AS status"),
        expr(
            f"if(sum(found) = 0 OR bool_or(corrupt), NULL, {sum_feature_counts('found')}) AS n_found"
        ),
        expr(f"{sum_feature_counts('expected')} AS n_expected"),
        expr(f"{sum_feature_counts('least(found, expected)')} AS n_matched"),
    )
