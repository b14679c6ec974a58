"""Small edge-case input tables. All data, including the malformed text and corrupt files, is synthetic."""

import gzip
import io
import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np

from tests.support.rows import append_parquet_file

NAN, INF, VOID = math.nan, math.inf, -32768

# About 13.6 m. Exactly representable as a double, so shapes can touch without rounding error.
STEP_DEGREES = 1 / 8192
MAP_TILE_DEGREES = 360 / 2**15
TOWN_LOCATION = (0.25, 0.25)


def make_timestamp(day: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def close_ring(*points):
    return [*points, points[0]]


def make_box(x, y, width=STEP_DEGREES, height=None):
    east, north = x + width, y + (height or width)
    return close_ring((x, y), (east, y), (east, north), (x, north))


def make_ring(x, y, offsets, unit=STEP_DEGREES):
    return close_ring(*((x + dx * unit, y + dy * unit) for dx, dy in offsets))


def make_random_ring(rng, x, y, radius, n_vertices):
    angles = [
        2 * math.pi * (k + 0.4 * rng.random()) / n_vertices for k in range(n_vertices)
    ]
    relative_radii = [rng.uniform(0.6, 1) for _ in angles]
    return make_ring(
        x,
        y,
        [
            (r * math.cos(angle), r * math.sin(angle))
            for r, angle in zip(relative_radii, angles)
        ],
        radius,
    )


def make_house_ring(rng, x, y):
    angle = rng.uniform(0, math.pi)
    width = rng.uniform(0.4, 1)
    depth = rng.uniform(0.4, 1)
    sine, cosine = math.sin(angle), math.cos(angle)
    corners = [(-width, -depth), (width, -depth), (width, depth), (-width, depth)]
    return make_ring(
        x, y, [(dx * cosine - dy * sine, dx * sine + dy * cosine) for dx, dy in corners]
    )


def _make_town_polygons(rng, x, y, n_polygons):
    centres = [(rng.gauss(x, 0.003), rng.gauss(y, 0.003)) for _ in range(n_polygons)]
    return [
        [
            (
                make_random_ring(rng, *centre, STEP_DEGREES, 7)
                if k % 4 == 0
                else make_house_ring(rng, *centre)
            )
        ]
        for k, centre in enumerate(centres)
    ]


def footprints():
    rng = random.Random(1)
    polygon_with_holes = [
        make_box(0.5, 0.5, 9 * STEP_DEGREES),
        make_box(0.5 + STEP_DEGREES, 0.5 + STEP_DEGREES, 3 * STEP_DEGREES),
        make_box(0.5 + 5 * STEP_DEGREES, 0.5 + 5 * STEP_DEGREES),
    ]
    boundary_polygons = [
        [make_box(-STEP_DEGREES, -STEP_DEGREES, 2 * STEP_DEGREES)],
        [make_ring(0, 0, [(-3, 1), (1, 1), (1, -3), (2, -3), (2, 2), (-3, 2)])],
        [make_box(0.0, 0.125)],
        [
            close_ring(
                (-0.0, 0.125),
                (-0.0, 0.125 + STEP_DEGREES),
                (STEP_DEGREES, 0.125 + STEP_DEGREES),
                (STEP_DEGREES, 0.125),
            )
        ],
        [make_box(-STEP_DEGREES, 0.125)],
        [make_box(0.75, -STEP_DEGREES)],
        [make_box(1 - STEP_DEGREES, 1 - STEP_DEGREES, 2 * STEP_DEGREES)],
        [make_box(1 - STEP_DEGREES, -STEP_DEGREES, 2 * STEP_DEGREES)],
        [make_box(7 * MAP_TILE_DEGREES, -STEP_DEGREES, MAP_TILE_DEGREES, STEP_DEGREES)],
        [make_box(1 / 256, 3 / 256, 1 / 128)],
        [make_box(0.47, 0.6, 0.05), make_box(0.475, 0.605, 0.04)],
        [make_random_ring(rng, 0.4961, 0.5039, 0.004, 150)],
    ]
    distant_polygons = [
        *([make_box(x, 10.5)] for x in (180 - STEP_DEGREES, -180, 30.5)),
        *(
            [make_box(x, y)]
            for x, y in (
                (5, 86),
                (5, 85.0511),
                (-170, 89.9995),
                (20, 89.9995),
                (5, -89.5),
            )
        ),
        *([make_box(x + 0.5, 2.5)] for x in range(6)),
        *([make_box(x, 38.4, 0.02)] for x in (-95.6, -95.56, -95.4, -95.3)),
        [make_ring(-95.5475, 38.3, [(-2, -2), (1, -2), (-2, 1)], 0.01)],
        [make_box(-96.2, 38.35, 0.7, 0.001)],
    ]
    neighbours = [
        polygon_with_holes,
        [make_box(0.5 + 2 * STEP_DEGREES, 0.5 + 2 * STEP_DEGREES)],
        *([make_box(0.375 + k * STEP_DEGREES, 0.25)] for k in range(20)),
        *(
            [make_box(0.625 + dx * STEP_DEGREES, 0.25 + dy * STEP_DEGREES)]
            for dx, dy in product(range(3), repeat=2)
            if (dx, dy) != (1, 1)
        ),
        [make_box(0.625 + 3 * STEP_DEGREES, 0.25 + 3 * STEP_DEGREES)],
        [make_box(0.125, 0.125, 5 * STEP_DEGREES)],
        [make_box(0.125 + STEP_DEGREES, 0.125 + STEP_DEGREES)],
        *([make_box(0.7 + 3 * k * STEP_DEGREES, 0.7)] for k in range(60)),
    ]
    files = {
        "/town.zip": _make_town_polygons(rng, *TOWN_LOCATION, 240)
        + _make_town_polygons(rng, 0, 0, 120),
        "/borders.zip?v=%20": boundary_polygons + distant_polygons,
        "/Ｎeighbours.json": neighbours,
        "/🏠 copies\u2028.json": [
            polygon_with_holes,
            [
                ring[::-1]
                for ring in (
                    polygon_with_holes[0],
                    polygon_with_holes[2],
                    polygon_with_holes[1],
                )
            ],
            [
                close_ring(
                    *polygon_with_holes[0][1:3],
                    polygon_with_holes[0][2],
                    *polygon_with_holes[0][3:],
                ),
                *polygon_with_holes[1:],
            ],
            *(
                [make_box(-0.5 + rng.random() * 1e-5, 0.5 + rng.random() * 1e-5)]
                for _ in range(70)
            ),
        ],
        "": [[make_box(-0.25, 0.75)]] * 6,
    }
    rows = [
        (file, 3 * k - 5, rings)
        for file, polygons in files.items()
        for k, rings in enumerate(polygons)
    ]
    return [*rows, ("/town.zip", 2**63 - 1, [make_box(*TOWN_LOCATION)])]


def encode_terrain(elevations) -> bytes:
    return gzip.compress(np.asarray(elevations).astype(">i2").tobytes())


def _make_hilly_terrain(west, south, grid_size):
    y, x = np.meshgrid(
        np.linspace(south + 1, south, grid_size),
        np.linspace(west, west + 1, grid_size),
        indexing="ij",
    )
    elevations = np.rint(
        14
        + 11 * np.sin(23 * x) * np.cos(17 * y)
        + 3 * np.sin(31 * y)
        - 9 * (x > 0.8) * (y > 0)
    )
    elevations[
        np.random.default_rng(grid_size).random((grid_size, grid_size)) < 0.04
    ] = VOID
    return elevations


def terrain_files():
    origin_tile = _make_hilly_terrain(0, 0, 129)
    origin_tile[58:72, 55:70], origin_tile[96, 33], origin_tile[5, 0] = (
        VOID,
        32767,
        -32767,
    )
    valid_content = encode_terrain(_make_hilly_terrain(0, 2, 9))
    files = {
        "N00/N00E000.hgt.gz": encode_terrain(origin_tile),
        "N00/N00W001.hgt.gz": encode_terrain(_make_hilly_terrain(-1, 0, 193)),
        "S01/S01E000.hgt.gz": encode_terrain(_make_hilly_terrain(0, -1, 121)),
        "N00/N00W002.hgt.gz": encode_terrain(_make_hilly_terrain(-2, 0, 64)),
        "N10/N10E179.hgt.gz": encode_terrain([[-1, 5], [30, 9]]),
        "N10/N10W180.hgt.gz": encode_terrain([[25, 6, 7]])
        + encode_terrain([[VOID, 20, 3], [11, 12, 13]]),
        "N85/N85E005.hgt.gz": encode_terrain(_make_hilly_terrain(5, 85, 17)),
        "N40/N40W080.hgt.gz": encode_terrain(np.full((5, 5), 7)),
        "N02/N02E000.hgt.gz": encode_terrain(np.full((9, 9), VOID)),
        "N00/N00E001.hgt.gz": valid_content[:-5],
        "N02/N02E001.hgt.gz": None,
        "N02/N02E002.hgt.gz": bytes(50),
        "N02/N02E003.hgt.gz": encode_terrain(np.zeros((3, 4))),
        "N02/N02E004.hgt.gz": encode_terrain([[1]]),
        "N50/N50E050.hgt.gz": b"",
    }
    invalid_paths = (
        "n00/n00e000.hgt.gz",
        "S00/S00E000.hgt.gz",
        "N00/N00W000.hgt.gz",
        "N90/N90E000.hgt.gz",
        "",
        "README",
    )
    invalid_paths += (
        "N00/N00E180.hgt.gz",
        "N01/N00E000.hgt.gz",
        "N00/N00E000.hgt.gz\n",
        "old/S01/S01W001.hgt.gz",
    )
    files |= dict.fromkeys(invalid_paths, valid_content)
    return [
        (path, make_timestamp(16 if k % 2 else 15.9), content)
        for k, (path, content) in enumerate(files.items())
    ]


def raster_regions():
    rng = random.Random(2)

    def make_region(region_id, day, x, y, size, n_cols, n_rows, n_bands=1):
        values = [
            NAN,
            None,
            INF,
            -9999,
            -0.0,
            0.0,
            *(k / 10 for k in range(-20, 40, 3)),
        ]
        bands = [rng.choices(values, k=n_cols * n_rows) for _ in range(n_bands)]
        return (
            region_id,
            day and make_timestamp(day),
            x,
            y,
            x + size,
            y + size,
            n_cols,
            n_rows,
            -9999,
            bands,
        )

    valid_regions = [
        make_region(1, 3, 0.2421875, 0.2421875, 1 / 64, 150, 70, n_bands=2),
        make_region(2, 9, 0.248046875, 0.248046875, 1 / 256, 64, 64),
        make_region(3, 9, 0.248046875, 0.248046875, 1 / 256, 64, 32),
        make_region(-4, None, 0.25, 0.25, 1 / 256, 64, 16, n_bands=3),
        make_region(5, 1, -0.0031, -0.0043, 0.0077, 23, 31),
        make_region(6, 2, 0.125 + 5 * STEP_DEGREES, 0.125, STEP_DEGREES, 1, 1),
        make_region(7, 2, 0.4613, 0.4613, 0.0811, 3, 2),
        make_region(8, 2, 30.4991, 10.4991, 0.003, 5, 5)[:8] + (None, [[7.5] * 25]),
        make_region(9, 30, 0.2451, 0.2451, 0.002, 40, 40)[:8] + (NAN, [[NAN] * 1600]),
    ]
    base_region = make_region(0, 20, 0.24, 0.24, 0.02, 2, 2)
    invalid_overrides = [
        {2: None},
        {2: 0.3},
        {4: INF},
        {5: NAN},
        {4: 0.24},
        {6: 0},
        {7: None},
        {6: -2, 7: -2},
    ]
    invalid_overrides += [
        {9: None},
        {9: []},
        {9: [None]},
        {9: [[1, 2, 3, 4], [1]]},
        {2: -1e300, 4: 1e300, 9: None},
    ]
    invalid_regions = [
        tuple({**dict(enumerate(base_region)), 0: 100 + k, **override}.values())
        for k, override in enumerate(invalid_overrides)
    ]
    return valid_regions + invalid_regions + valid_regions[:2]


def map_features():
    rng = random.Random(3)
    polyline = [
        (-0.2 + k / 150, 0.02 * math.sin(k / 3) + rng.gauss(0, 0.0004))
        for k in range(200)
    ]
    geometries = [
        *(
            ("point", [[[point]]])
            for point in (
                (0.3, 0.3),
                (0, 0),
                (180, 10.5),
                (-180, 10.5),
                (5, 86),
                (200, 0),
            )
        ),
        *(
            ("point", [[[point]]])
            for point in ((160, 1), (-96, 64), (1 / 256, 3 / 256), (1e300, 0))
        ),
        (
            "multipoint",
            [
                [[point]]
                for point in (
                    (0.3, 0.3),
                    (0.3, 0.3),
                    (0.30001, 0.3),
                    (-0.5, -0.5),
                    (1.5, 0.5),
                )
            ],
        ),
        ("line", [[polyline]]),
        ("line", [[[(-0.05, 0), (0.05, 0)]]]),
        ("line", [[[(0, -0.05), (0, 0.05), (0, 0.01)]]]),
        ("line", [[[(-1 / 32, 1 / 32), (0, 0)]]]),
        ("line", [[[(0.4, 0.4), (0.4, 0.4)]]]),
        ("line", [[[(179.97, 10.5), (180.05, 10.52)]]]),
        ("line", [[[(5.2, 85.04), (5.21, 85.07)]]]),
        ("line", [[make_box(0.6, 0.1, 0.02)]]),
        (
            "multiline",
            [[polyline[:30]], [polyline[20:60]], [[(-96.02, 30), (-95.97, 30.01)]]],
        ),
        ("polygon", [[make_box(0.1, 0.1, 0.08), make_box(0.11, 0.11, 0.06)]]),
        ("polygon", [[make_random_ring(rng, -180, 10.4, 0.03, 9)]]),
        ("polygon", [[make_box(0.3, 0.3, 1e-7)]]),
        (
            "multipolygon",
            [
                [make_box(-1 / 64, 0, 1 / 64)],
                [make_box(0, 0, 1 / 64)[::-1]],
                [make_random_ring(rng, 0.9, -0.3, 0.02, 12)],
            ],
        ),
        *((kind, [[[(0.3, 0.3)]]]) for kind in ("Point", "circle", None)),
        ("line", None),
        ("polygon", []),
    ]
    attributes = [
        None,
        [],
        [
            ("name", "first", 1),
            ("Name", None, 2.5),
            ("name", "Ünï ✓" * 60, None),
            (None, "nameless", None),
            None,
        ],
        [
            ("height", None, 3),
            ("height", None, None),
            ("", "", None),
            ("nan", None, NAN),
            ("far", None, -INF),
        ],
    ]
    rows = [
        (7 * k + (k % 2 << 40), kind, members, attributes[k % 4])
        for k, (kind, members) in enumerate(geometries)
    ]
    return rows + rows[8:14]


def land_zones():
    rng = random.Random(4)
    concave_offsets = [
        (0, 0),
        (9, 0),
        (9, 7),
        (7, 7),
        (7, 1),
        (5, 1),
        (5, 7),
        (3, 7),
        (3, 1),
        (1, 1),
        (1, 7),
        (0, 7),
    ]
    polygons = [
        [
            make_random_ring(rng, 0.1, 0.1, 0.3, 60),
            make_random_ring(rng, 0.001, 0.001, 0.004, 8),
            make_random_ring(rng, 0.12, 0.15, 0.04, 9),
        ],
        [make_box(*TOWN_LOCATION, 1 / 8)],
        [make_box(0.5 + STEP_DEGREES, 0.5 + STEP_DEGREES, 3 * STEP_DEGREES)],
        [make_box(1 / 256, 1 / 256, 4 / 128)[::-1]],
        [make_ring(0.243, 0.2415, concave_offsets, 0.002)],
        [make_random_ring(rng, 1, 0, 0.03, 11)],
        [make_box(-79.5, 40.5, 0.02)],
        [make_box(0.49, 2.49, 0.02)],
        [make_box(4.995, 85.045, 0.01)],
        [make_box(0, -0.03, 2 * MAP_TILE_DEGREES, 0.03)],
        None,
    ]
    return [
        (k - 1, (None, " Süd ", "Nord")[k % 3], rings)
        for k, rings in enumerate(polygons)
    ]


def ground_points():
    rng = random.Random(5)
    locations = [(rng.uniform(-1.2, 1.2), rng.uniform(-0.6, 1)) for _ in range(200)]
    locations += [(rng.gauss(0.25, 0.002), rng.gauss(0.25, 0.002)) for _ in range(300)]
    locations += [
        (0, 0),
        (0.25, 0.25),
        (1 / 256, 3 / 256),
        (0.5, 1),
        (63.5 / 128, 0.5),
        (0.375 + STEP_DEGREES, 0.25 + STEP_DEGREES / 2),
    ]
    locations += [
        (0.5 + k * STEP_DEGREES, 0.5 + k * STEP_DEGREES) for k in (0.5, 1, 1.5, 2.5)
    ] + [(30.5, 10.5), (-0.49995, 0.50005)]
    elevations = [rng.choice((None, NAN, INF, *range(30))) for _ in range(500)] + [
        12.5
    ] * 12
    invalid_points = [
        (*location, 1)
        for location in ((None, 0), (0, NAN), (180, 10.5), (0, -90), (INF, 0))
    ]
    points = [
        (*location, elevation) for location, elevation in zip(locations, elevations)
    ] + invalid_points
    rows = [(k, *point, make_timestamp(1 + k % 30)) for k, point in enumerate(points)]
    return rows + rows[::50]


def feature(coordinates, kind="Polygon", **properties) -> str:
    content = {
        "type": "Feature",
        "geometry": {"type": kind, "coordinates": coordinates},
        "properties": properties,
    }
    return json.dumps(content, separators=(",", ":"), ensure_ascii=False)


INVALID_POLYGONS = [
    [make_ring(0.3, 0.3, [(0, 0), (2, 2), (2, 0), (0, 2)])],
    [make_ring(0.25, 0.5, [(0, 0), (2, 0), (2, 1), (4, 1), (2, 1), (2, 2), (0, 2)])],
    [make_ring(0.25, 0.5, [(0, 0), (1, 1), (2, 2)])],
    [make_ring(0.25, 0.5, [(0, 0), (4, 0), (4, 4), (2, 0), (0, 4)])],
    [[(0.3, 0.3)] * 4],
    [make_box(0.3, 0.3), make_box(0.31, 0.31)],
    [make_box(0.3, 0.3), make_box(0.3, 0.3)],
    [make_box(0.25, 0.5, 4 * STEP_DEGREES), make_box(0.25, 0.5 + STEP_DEGREES)],
    [make_box(0.3, 0.3, 0.009), make_box(0.301, 0.301, 0.005), make_box(0.302, 0.302)],
    [make_box(0.3, 0.3, 0.002), make_box(0.301, 0.301, 0.002)],
]
MALFORMED_POLYGONS = [
    [],
    [[]],
    [None],
    [make_box(0, 0)[:-1]],
    [close_ring((0, 0), (1, 1))],
    [make_box(180, 0)],
    [make_box(0, 90 - STEP_DEGREES)],
]


def _make_edge_case_features():
    ring = make_box(0.3, 0.3)
    malformed_vertices = (
        [0.3],
        [0.3, None],
        [0.3, "0.3"],
        [0.3, True],
        [[0.3, 0.3]],
        {"x": 1},
        None,
        5,
        [0.3, ""],
        [0.3, "NaN"],
    )
    return [
        *map(
            feature,
            INVALID_POLYGONS + MALFORMED_POLYGONS + [None, "text", {}, ring, [[ring]]],
        ),
        *(feature([[vertex, *ring[1:-1], vertex]]) for vertex in malformed_vertices),
        *(
            feature([[(*point, z) for point in ring]])
            for z in (12.5, None, "high", [1])
        ),
        *(
            feature([ring], kind)
            for kind in ("polygon", "MultiLineString", None, 5, ["Polygon"])
        ),
        feature([[ring]], "MultiPolygon"),
        feature([0.3, 0.3], "Point"),
        feature([[ring[0], *ring]], name="Grüße ✓" * 99, geometry={"type": "Point"}),
        feature([close_ring((0, 0), (STEP_DEGREES, 0), (0, STEP_DEGREES))]),
        *(
            f'{{"type":"Feature","geometry":{geometry}}}'
            for geometry in ("null", '"Polygon"', "[]", "{}", '""')
        ),
        '{"type":"Feature","properties":{}}',
        f'{{"type":"Feature","id":1,"geometry":{{"coordinates":{json.dumps([ring])}, "type" : "Polygon"}}}}',
        f'{{"type":"Feature","unfit":"yes","geometry":{{"type":"Polygon","coordinates":{json.dumps([ring])}}}}}',
    ]


def _make_edge_case_lines():
    base_feature = feature([make_box(0.3, 0.3)])
    boundary_feature = feature(
        [make_box(1 - STEP_DEGREES, -STEP_DEGREES, 2 * STEP_DEGREES)]
    )
    return [
        '{"type":"FeatureCollection","features":[',
        *(f"  {text}," for text in _make_edge_case_features()),
        f"{base_feature},{boundary_feature},",
        f'{{"type":"FeatureCollection","features":[{base_feature},{base_feature},{boundary_feature}]}}',
        *(
            base_feature.replace('"type":"Feature"', type_field)
            for type_field in ('"type" :\t"Feature"', '"type":"feature"')
        ),
        *(
            base_feature.replace("0.3", number, 1)
            for number in ("NaN", "'0.3'", "00.3", "+0.3", "1e999", "3e-1")
        ),
        *(
            feature([make_box(0.3, 0.3)], note=separator)
            for separator in "\x85\u2028\u2029"
        ),
        base_feature[:-1],
        base_feature[:60],
        base_feature.replace("{}", '{"note":"raw\ttab"}'),
        base_feature.replace("{}", "{},"),
        '{"type":"Feature"}',
        "",
        "]}",
    ]


def _make_release_features(rng):
    sampled_polygons = [
        rings for _, _, rings in footprints()[::3] if abs(rings[0][0][0]) < 100
    ]
    jittered_polygons = [
        [[(x + dx, y) for x, y in ring] for ring in rings]
        for rings in sampled_polygons
        for dx in rng.choices((0, 3e-5))
    ]
    return [
        feature(rings)
        for rings in jittered_polygons + _make_town_polygons(rng, *TOWN_LOCATION, 40)
    ]


def feature_lines():
    rng = random.Random(6)
    edge_case_lines = [*_make_edge_case_lines(), None, feature([make_box(0, 0)]) + "\r"]
    files = {
        "/odd.geojson": edge_case_lines,
        "/new.json": _make_release_features(rng),
        "/no": [""],
    }
    rows = [
        (
            file,
            997 * k - 3000,
            line,
            None if k % 9 == 0 else make_timestamp(2 + k / 200),
            make_timestamp(2 + k / 200 + k % 3),
        )
        for file, lines in files.items()
        for k, line in enumerate(lines)
    ]
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def make_zip(*texts: str, method=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for k, text in enumerate(texts):
            archive.writestr(f"{9 - k}.geojson", text)
    return buffer.getvalue()


def make_feature_collection(features, line_end="\n") -> str:
    return line_end.join(
        (
            '{"type":"FeatureCollection","features":[',
            f",{line_end}".join(features),
            "]}",
        )
    )


def source_files():
    release_features = _make_release_features(random.Random(7))
    small_collection = make_feature_collection(release_features[:5])
    files = {
        "/a/first.zip": make_zip(
            make_feature_collection(release_features), small_collection
        ),
        "/a/stored.zip?key=a%20b.csv": make_zip(
            small_collection, method=zipfile.ZIP_STORED
        ),
        "/a/odd.geojson": "\n".join(_make_edge_case_lines()).encode(),
        "/a/elements.json": make_feature_collection(
            [*_make_edge_case_features(), "null", "7", "[]"], "\r\n"
        ).encode(),
        "/a/returns.json": make_feature_collection(release_features[:4], "\r").encode(),
        "/a/one-line.json": make_feature_collection(release_features[:4], "").encode(),
        "/a/indented.json": json.dumps(
            json.loads(small_collection), indent=2, sort_keys=True
        ).encode(),
        "/a/bad-bytes.json": small_collection.encode().replace(
            b"{}", b'{"name":"\xff\xc3"}'
        ),
        "/a/trailing.json": (small_collection + "]").encode(),
        "/a/single.json": release_features[0].encode(),
        "/a/none.json": make_feature_collection([]).encode(),
        "/a/cut.zip": make_zip(make_feature_collection(release_features))[:4000],
        "/a/page.zip": b"<html>Not found</html>",
        "/a/hollow.zip": make_zip(),
        "/a/empty.zip": b"",
        "/a/empty.json": b"",
        "/a/null.json": None,
        "/a/upper.ZIP": make_zip(small_collection),
        "/a/table.csv?as=.json": small_collection.encode(),
        "/unlisted.json": small_collection.encode(),
    }
    return [
        (file, make_timestamp(1 + k), content)
        for k, (file, content) in enumerate(files.items())
    ]


def load_list():
    layers = ("Velundra", "velundra", "Orbundra", " Quenundra", None)
    rows = [
        (f"https://files.example{row[0]}", layers[k % 5])
        for k, row in enumerate(source_files()[:-1])
    ]
    edge_case_uris = (None, None, "", "/unlisted.json", "a/first.zip")
    edge_case_uris += ("https://files.example", "https://files.example/gone.zip")
    return [
        *rows,
        rows[0],
        ("s3://mirror:9000/a/returns.json", "Quenundra"),
        *((uri, "Velundra") for uri in edge_case_uris),
    ]


def footprint_edits():
    rng = random.Random(8)
    existing_rows = footprints()
    half_hour = timedelta(minutes=30)
    base_time = make_timestamp(5)
    edits = [
        (*existing_rows[k % 40][:2], *change, make_timestamp(4 + k % 17 / 60))
        for k in range(70)
        for change in [
            rng.choice(
                (
                    ("delete", None),
                    ("upsert", _make_town_polygons(rng, *TOWN_LOCATION, 1)[0]),
                )
            )
        ]
    ]
    edits += [(*row[:2], "delete", [[]], base_time) for row in existing_rows[370:380]]
    edits += [
        ("/new", 1, "upsert", [make_box(1.5, 0.5)], base_time + k * half_hour)
        for k in (0, 2, 1, 3.00001)
    ]
    edits += [
        ("/new", 2, "upsert", [make_box(7, 7)], base_time),
        ("/new", 2, "delete", None, base_time),
    ]
    edits += [
        ("/new", 3, "upsert", [make_box(5, 86)], base_time),
        (*existing_rows[50][:2], "upsert", existing_rows[50][2], base_time),
    ]
    edits += [
        (*existing_rows[60][:2], op, [make_box(0, 0)], base_time)
        for op in ("DELETE", "move", None)
    ]
    invalid_geometries = [
        None,
        [make_box(NAN, 0)],
        [[None] * 4],
        *MALFORMED_POLYGONS,
        *INVALID_POLYGONS,
    ]
    edits += [
        (*existing_rows[0][:2], "upsert", rings, make_timestamp(9))
        for rings in invalid_geometries
    ]
    rows = [
        (k, *edit, edit[-1] + timedelta(days=rng.choice((0, 0, 3))))
        for k, edit in enumerate(edits)
    ]
    return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))


def footprint_reviews():
    rng = random.Random(9)
    reviews = [
        (*row[:2], (len(row[2][0]) == 5) != (rng.random() < 0.03))
        for row in footprints()[:360] * 2
    ]
    reviews += [("/town.zip", 1, None), ("/nowhere", 1, False)]
    rows = [
        (k, *review, make_timestamp(rng.randint(1, 30)))
        for k, review in enumerate(reviews)
    ]
    return rows + rows[::20]


def write_edge_case_tables(folder) -> None:
    """Write each input table as two Parquet files."""
    table_factories = (
        load_list,
        source_files,
        feature_lines,
        footprints,
        footprint_edits,
        footprint_reviews,
    )
    for factory in (
        *table_factories,
        terrain_files,
        raster_regions,
        map_features,
        land_zones,
        ground_points,
    ):
        rows = factory()
        append_parquet_file(folder, factory.__name__, rows[::2])
        append_parquet_file(folder, factory.__name__, rows[1::2])
