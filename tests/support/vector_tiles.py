"""A Mapbox Vector Tile (MVT) decoder and assertions on tile contents."""

import gzip
import math
import struct
from collections import namedtuple
from itertools import groupby
from pathlib import Path

from tests.support import exact
from tests.support.model import (
    group_by_key,
    combined_min_max,
    map_tiles,
    to_tile_coords,
)

TileFeature = namedtuple("TileFeature", "id dimension parts attributes")


def _read_varint(stream) -> int:
    value = 0
    for position, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * position
        if byte < 0x80:
            return value


def _decode_packed_varints(packed: bytes) -> list[int]:
    stream = iter(packed)
    return list(iter(lambda: _read_varint(stream), None))


def _decode_fields(message: bytes) -> dict:
    stream, fields = iter(message), []
    while (tag := _read_varint(stream)) is not None:
        size = {0: None, 1: 8}[tag & 7] if tag & 7 != 2 else _read_varint(stream)
        fields.append(
            (
                tag >> 3,
                (
                    _read_varint(stream)
                    if size is None
                    else bytes([next(stream) for _ in range(size)])
                ),
            )
        )
    return group_by_key(fields)


def _decode_geometry(geometry: bytes) -> list:
    integers, parts, cursor = iter(_decode_packed_varints(geometry)), [], (0, 0)
    for command in integers:
        if command & 7 == 7:
            parts[-1].append(parts[-1][0])
            continue
        assert command >> 3 > 0
        for _ in range(command >> 3):
            cursor = tuple(
                coord + (zigzag_delta >> 1 ^ -(zigzag_delta & 1))
                for coord, zigzag_delta in zip(cursor, integers)
            )
            parts += [[]] if command & 7 == 1 else []
            parts[-1].append(cursor)
    return parts


def decode(payload: bytes, layer_name: str) -> list[TileFeature]:
    (layer,) = map(_decode_fields, _decode_fields(payload)[3])
    assert (layer[1], layer[5], layer[15]) == ([layer_name.encode()], [4096], [2])
    keys = [key.decode() for key in layer.get(3, [])]
    values = [
        v[1][0].decode() if 1 in v else struct.unpack("<d", v[3][0])[0]
        for v in map(_decode_fields, layer.get(4, []))
    ]
    features = []
    for feature in map(_decode_fields, layer[2]):
        tags = _decode_packed_varints(feature.get(2, [b""])[0])
        attributes = {
            keys[key_idx]: values[value_idx]
            for key_idx, value_idx in zip(tags[::2], tags[1::2])
        }
        features.append(
            TileFeature(
                feature.get(1, [None])[0],
                feature[3][0] - 1,
                _decode_geometry(feature[4][0]),
                attributes,
            )
        )
    return features


def read_tile_files(folder, gzipped=True) -> dict[str, bytes]:
    files = {
        str(file.relative_to(folder)): file.read_bytes()
        for file in Path(folder).rglob("*.mvt")
    }
    return {
        path: gzip.decompress(content) if gzipped else content
        for path, content in files.items()
    }


def to_tile_units(parts, tile, zoom=15) -> list:
    return [
        [
            tuple(
                math.floor((v - t) * 4096)
                for v, t in zip(to_tile_coords(*p, zoom), tile)
            )
            for p in part
        ]
        for part in parts
    ]


def assert_feature_geometry(feature: TileFeature, members, tile, zoom=15) -> None:
    """Assert that the geometry matches ``members``, allowing for consecutive duplicate points and MVT winding order."""
    expected_parts = [
        (k == 0, part)
        for member in members
        for k, part in enumerate(to_tile_units(member, tile, zoom))
    ]
    for part, (is_shell, expected) in zip(feature.parts, expected_parts, strict=True):
        assert len(part) > feature.dimension
        part, expected = (
            [point for point, _ in groupby(points)] for points in (part, expected)
        )
        assert part == expected or feature.dimension == 2 and part == expected[::-1]
        assert (
            feature.dimension < 2
            or exact.ring_area(part) * (1 if is_shell else -1) >= 0
        )


def assert_building_tiles(
    payloads: dict[str, bytes], footprints: dict, model
) -> list[tuple]:
    """Assert that the payloads are the footprints' zoom-15 tiles. Return (path, n_features, n_failed, low, high) per tile."""
    keys_by_tile = group_by_key(
        (tile, key)
        for key, rings in sorted(footprints.items())
        for tile in map_tiles(rings)
    )
    assert sorted(payloads) == sorted(
        f"15/{col}/{row}.mvt" for col, row in keys_by_tile
    )
    tile_stats = []
    for tile, keys in keys_by_tile.items():
        path, summaries = "15/{}/{}.mvt".format(*tile), []
        for key, feature in zip(keys, decode(payloads[path], "buildings"), strict=True):
            rings = footprints[key]
            summary = (
                model.summaries[key]
                if model.footprints.get(key) == rings
                else model.summarise(rings)
            )
            elevation_attrs = (
                {"elevation_min": summary.low, "elevation_max": summary.high}
                if summary.values
                else {}
            )
            assert feature.dimension == 2 and feature.attributes == {
                "errors": ", ".join(summary.errors),
                **elevation_attrs,
            }
            assert_feature_geometry(feature, [rings], tile)
            summaries.append(summary)
        tile_stats.append(
            (
                path,
                len(keys),
                sum(bool(summary.errors) for summary in summaries),
                *combined_min_max(summaries),
            )
        )
    return tile_stats
