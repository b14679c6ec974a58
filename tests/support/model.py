"""Plain Python reference model that loads a folder's tables and computes expected results by brute force."""

import gzip
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict, namedtuple
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise, product
from statistics import fmean

import numpy as np

from tests.support import exact
from tests.support.rows import COLUMNS, read_rows

RADIUS, VOID = 6378137, -32768
FEATURE_LINE_PATTERN = re.compile(
    r'.*(\{"type":"Feature".+\}).*'.replace(".", "[^\n\r\x85\u2028\u2029]")
)
DIMENSIONS = {
    "point": 0,
    "multipoint": 0,
    "line": 1,
    "multiline": 1,
    "polygon": 2,
    "multipolygon": 2,
}

Pixel = namedtuple("Pixel", "tile col row share value")
Summary = namedtuple("Summary", "pixels values low high errors")
Region = namedtuple("Region", COLUMNS["raster_regions"])
Feature = namedtuple("Feature", "kind members attributes parts dimension")
Judged = namedtuple("Judged", "file idx line_no reason rings")


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def min_max(values) -> tuple:
    non_null = [value for value in values if value is not None]
    return min(non_null, default=None), max(non_null, default=None)


def combined_min_max(summaries) -> tuple:
    return min_max(
        value for summary in summaries for value in (summary.low, summary.high)
    )


def groups_of(nodes, edges) -> list[list]:
    """Return the connected components of the graph, each as a sorted list of nodes."""
    adjacency = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    visited = set()
    components = []
    for start in nodes:
        component, stack = [], [start]
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                component.append(node)
                stack += adjacency.get(node, [])
        components += [sorted(component)] if component else []
    return components


def tile_name(tile) -> str:
    west, south = tile[0] - 180, 89 - tile[1]
    return f"{'NS'[south < 0]}{abs(south):02d}{'EW'[west < 0]}{abs(west):03d}"


def terrain_path(tile) -> str:
    return f"{tile_name(tile)[:3]}/{tile_name(tile)}.hgt.gz"


def mercator(x, y):
    return RADIUS * math.radians(x), RADIUS * math.asinh(math.tan(math.radians(y)))


def to_tile_coords(x, y, zoom):
    """Convert longitude and latitude to fractional map tile coordinates with a north-west origin."""
    return (Fraction(x) + 180) / 360 * 2**zoom, (
        1 - Fraction(mercator(0, y)[1] / (math.pi * RADIUS))
    ) / 2 * 2**zoom


def transform_points(parts, transform):
    return [[transform(*point) for point in part] for part in parts]


def centre(rings):
    west, south, east, north = exact.envelope(rings)
    return (west + east) / 2, (south + north) / 2


def centre_tile(rings, zoom):
    tile = tuple(map(math.floor, to_tile_coords(*centre(rings), zoom)))
    return tile if 0 <= min(tile) and max(tile) < 2**zoom else None


def great_circle_distance(a, b):
    """Return the haversine distance in metres. Coordinates may be arrays."""
    sin_half_dlon = np.sin(np.radians(b[0] - a[0]) / 2)
    sin_half_dlat = np.sin(np.radians(b[1] - a[1]) / 2)
    return (
        2
        * RADIUS
        * np.arcsin(
            np.sqrt(
                sin_half_dlat**2
                + np.cos(np.radians(a[1])) * np.cos(np.radians(b[1])) * sin_half_dlon**2
            )
        )
    )


def ground_area(rings):
    return (
        exact.area(transform_points(rings, mercator))
        * math.cos(math.radians(centre(rings)[1])) ** 2
    )


def perimeter(rings):
    return float(
        sum(great_circle_distance(a, b) for ring in rings for a, b in pairwise(ring))
    )


def _snap_to_integer(value: Fraction) -> Fraction:
    return Fraction(round(value)) if abs(value - round(value)) < 1e-9 else value


def rasterize(parts, transform, n_cols, n_rows, dimension=2) -> dict:
    """Return {(col, row): coverage fraction} for a geometry. ``transform`` maps exact points to grid coordinates."""
    parts = transform_points(
        exact.exactly(parts), lambda x, y: tuple(map(_snap_to_integer, transform(x, y)))
    )
    if dimension == 2:
        return exact.polygon_cells(exact.clip(parts, 0, 0, n_cols, n_rows))
    cells = (
        exact.line_cells(parts)
        if dimension
        else {tuple(map(math.floor, part[0])) for part in parts}
    )
    return {
        (col, row): 0 for col, row in cells if 0 <= col < n_cols and 0 <= row < n_rows
    }


def map_tiles(parts, zoom=15, dimension=2):
    return rasterize(
        parts, lambda x, y: to_tile_coords(x, y, zoom), 2**zoom, 2**zoom, dimension
    )


def degree_tiles(parts, dimension=2):
    return rasterize(parts, lambda x, y: (x + 180, 90 - y), 360, 180, dimension)


def make_pixel_transform(tile, raster_size):
    half = Fraction(1, 2)
    return lambda x, y: (
        (x + 180 - tile[0]) * (raster_size - 1) + half,
        (90 - tile[1] - y) * (raster_size - 1) + half,
    )


def get_elevation(raster, col, row):
    return None if raster[row, col] == VOID else float(raster[row, col])


def fill_voids(raster):
    elevations = np.where(raster == VOID, np.nan, raster)
    voids = (
        set(map(tuple, np.argwhere(raster == VOID).tolist()))
        if (raster != VOID).any()
        else set()
    )
    for iteration in count(1):
        windows = {
            (r, c): elevations[max(r - 1, 0) : r + 2, max(c - 1, 0) : c + 2]
            for r, c in voids
        }
        fills = {
            cell: fmean(valid_values)
            for cell, window in windows.items()
            if len(valid_values := window[~np.isnan(window)])
        }
        if not fills:
            return
        for (row, col), elevation in fills.items():
            elevations[row, col] = elevation
            yield col, row, iteration, elevation
        voids -= fills.keys()


def get_region_value(region, band, col, row):
    value = region.bands[band][row * region.n_cols + col]
    return (
        value + 0.0
        if value is not None and math.isfinite(value) and value != region.nodata
        else None
    )


def make_region_transform(region):
    west, south, east, north = map(Fraction, region[2:6])
    return lambda x, y: (
        (x - west) / (east - west) * region.n_cols,
        (north - y) / (north - south) * region.n_rows,
    )


def find_intersecting_boxes(left_boxes: dict, right_boxes: dict) -> list[tuple]:
    """Return the pairs of keys whose bounding boxes overlap or touch."""
    right_keys, (west, south, east, north) = (
        list(right_boxes),
        np.array(list(right_boxes.values()), float).reshape(-1, 4).T.copy(),
    )
    return [
        (left_key, right_keys[i])
        for left_key, box in left_boxes.items()
        for i in np.flatnonzero(
            (west <= box[2]) & (south <= box[3]) & (east >= box[0]) & (north >= box[1])
        )
    ]


def envelopes(polygons: dict) -> dict:
    return {key: exact.envelope(rings) for key, rings in polygons.items()}


def iou(a, b) -> float:
    if a == b:
        return 1.0
    a, b = exact.exactly(a), exact.exactly(b)
    intersection_area = exact.overlay_area([a, b], all)
    return float(
        intersection_area / (exact.area(a) + exact.area(b) - intersection_area)
    )


def _is_valid_position(point) -> bool:
    is_numeric = (
        isinstance(point, (list, tuple))
        and len(point) >= 2
        and all(type(v) in (int, float) for v in point[:2])
    )
    return is_numeric and abs(point[0]) <= 180 and abs(point[1]) < 90


def validate_polygon(rings) -> tuple:
    """Return (rejection reason, rings). The reason is None for a valid polygon."""
    if not (
        isinstance(rings, list)
        and rings
        and all(isinstance(ring, list) and len(ring) >= 4 for ring in rings)
    ):
        return "malformed", None
    if not all(
        all(map(_is_valid_position, ring)) and ring[0][:2] == ring[-1][:2]
        for ring in rings
    ):
        return "malformed", None
    rings = [[(float(point[0]), float(point[1])) for point in ring] for ring in rings]
    return None if exact.is_valid(exact.exactly(rings)) else "invalid", rings


def judge_feature(feature) -> tuple:
    geometry = feature.get("geometry") if isinstance(feature, dict) else None
    if not isinstance(geometry, dict) or geometry.get("type") != "Polygon":
        return "not_polygon", None
    return validate_polygon(geometry.get("coordinates"))


# int() rejects NaN and Infinity, which are not valid JSON.
JSON_DECODER = json.JSONDecoder(parse_constant=int)


def validate_lines(file, numbered_lines) -> list[Judged]:
    matches = [
        (number, match[1])
        for number, line in numbered_lines
        if (match := FEATURE_LINE_PATTERN.fullmatch(line or ""))
    ]
    results = []
    for idx, (line_no, text) in enumerate(matches, 1):
        try:
            outcome = judge_feature(JSON_DECODER.raw_decode(text)[0])
        except ValueError:
            outcome = "bad_json", None
        results.append(Judged(file, idx, line_no, *outcome))
    return results


def get_accepted_footprints(results) -> dict:
    return {(row.file, row.idx): row.rings for row in results if row.reason is None}


def file_format(file):
    path = (file or "").partition("?")[0]
    return (
        "zip"
        if path.endswith(".zip")
        else "text" if path.endswith((".json", ".geojson")) else None
    )


def file_from_uri(uri):
    match = re.fullmatch(r"\w+://[^/]*(/.*)", uri or "")
    return match and match[1]


def _text(file, content):
    if content is None or file_format(file) is None:
        return None
    try:
        if file_format(file) == "zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.infolist()[0])
    except (zipfile.BadZipFile, IndexError, zlib.error):
        return None
    return content.decode(errors="replace")


def _decode_raster(content):
    try:
        values = np.frombuffer(gzip.decompress(content or b""), ">i2")
        return (
            values.reshape([math.isqrt(len(values))] * 2).astype(int)
            if len(values) >= 4
            else None
        )
    except (OSError, EOFError, ValueError, zlib.error):
        return None


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name) -> list[tuple]:
        return read_rows(self.folder, table_name)

    def distinct_rows(self, table_name, n_keys=1) -> list[tuple]:
        return list({row[:n_keys]: row for row in self.rows(table_name)}.values())

    @cached_property
    def footprints(self) -> dict:
        return dict(sorted((row[:2], row[2]) for row in self.rows("footprints")))

    @cached_property
    def zones(self) -> dict:
        return {
            zone_id: rings
            for zone_id, _, rings in self.rows("land_zones")
            if rings is not None
        }

    @cached_property
    def features(self) -> dict:
        return {
            key: Feature(
                kind,
                members,
                attributes,
                [part for member in members for part in member],
                DIMENSIONS[kind],
            )
            for key, kind, members, attributes in self.rows("map_features")
            if members and kind in DIMENSIONS
        }

    @cached_property
    def points(self) -> list[tuple]:
        """Ground points with valid coordinates, with non-finite heights replaced by None."""
        return [
            (
                point_id,
                x,
                y,
                height if height is not None and math.isfinite(height) else None,
                timestamp,
            )
            for point_id, x, y, height, timestamp in self.distinct_rows("ground_points")
            if None not in (x, y) and abs(x) < 180 and abs(y) < 90
        ]

    @cached_property
    def tile_of_path(self) -> dict:
        return {terrain_path(tile): tile for tile in product(range(360), range(180))}

    @cached_property
    def terrain(self) -> dict:
        """The decoded raster for each tile that has a file, or None if the file is unreadable."""
        valid_path_rows = (
            row for row in self.rows("terrain_files") if row[0] in self.tile_of_path
        )
        return {
            self.tile_of_path[path]: _decode_raster(content)
            for path, _, content in valid_path_rows
        }

    @cached_property
    def rasters(self) -> dict:
        return {
            tile: raster for tile, raster in self.terrain.items() if raster is not None
        }

    def locate(self, x, y):
        """Return the raster containing a point and the point's pixel coordinates, or (None, 0, 0) if there is none."""
        tile = math.floor(x) + 180, 90 - math.ceil(y)
        raster = self.rasters.get(tile)
        return (
            (None, 0, 0)
            if raster is None
            else (
                raster,
                *make_pixel_transform(tile, len(raster))(Fraction(x), Fraction(y)),
            )
        )

    def terrain_at(self, x, y):
        raster, col, row = self.locate(x, y)
        return None if raster is None else get_elevation(raster, int(col), int(row))

    def summarise(self, *members, dimension=2) -> Summary:
        pixels, errors = [], []
        for tile in {
            tile for member in members for tile in degree_tiles(member, dimension)
        }:
            if tile not in self.rasters:
                errors.append(
                    f"TILE_{'UNREADABLE' if tile in self.terrain else 'MISSING'}:{tile_name(tile)}"
                )
                continue
            raster, cells = self.rasters[tile], {}
            for member in members:
                cells |= rasterize(
                    member,
                    make_pixel_transform(tile, len(raster)),
                    *raster.shape,
                    dimension,
                )
            pixels += [
                Pixel(tile, *cell, coverage, get_elevation(raster, *cell))
                for cell, coverage in cells.items()
            ]
        values = [pixel.value for pixel in pixels if pixel.value is not None]
        return Summary(pixels, values, *min_max(values), sorted(errors))

    @cached_property
    def summaries(self) -> dict:
        return {key: self.summarise(rings) for key, rings in self.footprints.items()}

    @cached_property
    def zone_summaries(self) -> dict:
        return {zone_id: self.summarise(rings) for zone_id, rings in self.zones.items()}

    @cached_property
    def tile_members(self) -> dict:
        return group_by_key(
            (tile, key)
            for key, rings in self.footprints.items()
            for tile in map_tiles(rings)
        )

    @cached_property
    def feature_tiles(self) -> dict:
        return {
            key: {
                tile
                for member in feature.members
                for tile in map_tiles(member, 15, feature.dimension)
            }
            for key, feature in self.features.items()
        }

    @cached_property
    def extents(self) -> dict:
        """Region extents with finite bounds and positive width and height."""
        boxes = {
            row[0]: row[2:6]
            for row in self.rows("raster_regions")
            if None not in row[2:6]
        }
        finite_boxes = {
            key: box for key, box in boxes.items() if np.isfinite(box).all()
        }
        return {
            key: box
            for key, box in finite_boxes.items()
            if box[0] < box[2] and box[1] < box[3]
        }

    @cached_property
    def regions(self) -> dict:
        """Regions with a valid extent, positive dimensions and bands of the matching size."""
        return {
            region.region_id: region
            for region in map(Region._make, self.rows("raster_regions"))
            if region.region_id in self.extents
            and region.bands
            and min(region.n_cols or 0, region.n_rows or 0) > 0
            if all(
                len(band or ()) == region.n_cols * region.n_rows
                for band in region.bands
            )
        }

    @cached_property
    def region_values(self) -> dict:
        """Per-band pixel values under each footprint, excluding nodata, for each valid region its envelope intersects."""
        values_by_footprint = {key: {} for key in self.footprints}
        for key, region_id in find_intersecting_boxes(
            envelopes(self.footprints), {k: self.extents[k] for k in self.regions}
        ):
            region = self.regions[region_id]
            cells = rasterize(
                self.footprints[key],
                make_region_transform(region),
                region.n_cols,
                region.n_rows,
            )
            bands = (
                [get_region_value(region, band, *cell) for cell in cells]
                for band in range(len(region.bands))
            )
            values_by_footprint[key][region_id] = [
                [value for value in band if value is not None] for band in bands
            ]
        return values_by_footprint

    @cached_property
    def judged_lines(self) -> list[Judged]:
        lines_by_file = group_by_key(
            (row[0], row[1:3]) for row in self.distinct_rows("feature_lines", 2)
        )
        return [
            result
            for file, lines in lines_by_file.items()
            for result in validate_lines(file, sorted(lines))
        ]

    @cached_property
    def texts(self) -> dict:
        """The decoded text of each source file, or None if it cannot be read."""
        return {
            file: _text(file, content) for file, _, content in self.rows("source_files")
        }

    @cached_property
    def judged_files(self) -> dict:
        lines_by_file = {
            file: re.split("\r\n|\r|\n", text or "")
            for file, text in self.texts.items()
        }
        return {
            file: validate_lines(file, enumerate(lines_by_file[file], 1))
            for file in lines_by_file
        }

    def file_status(self, file) -> str:
        if file_format(file) is None:
            return "bad_uri" if file is None else "bad_format"
        return (
            "missing"
            if file not in self.texts
            else "unreadable" if self.texts[file] is None else "ok"
        )

    def listed(self, layers=()) -> list[Judged]:
        files = {
            file_from_uri(uri)
            for uri, layer in self.rows("load_list")
            if not layers or layer in layers
        }
        return [result for file in files for result in self.judged_files.get(file, [])]

    @cached_property
    def usable_edits(self) -> list[tuple]:
        """Deduplicated deletes and valid upserts, in the order they are applied."""
        edits = sorted(
            self.distinct_rows("footprint_edits"), key=lambda edit: (edit[5], edit[0])
        )
        return [
            e
            for e in edits
            if e[3] == "delete"
            or e[3] == "upsert"
            and validate_polygon(e[4])[0] is None
        ]

    @cached_property
    def edited(self) -> dict:
        """The (rings, edit_id) of each footprint after all edits are applied."""
        latest_versions = {key: (rings, None) for key, rings in self.footprints.items()}
        for edit_id, file, idx, op, rings, *_ in self.usable_edits:
            latest_versions[file, idx] = (rings, edit_id) if op == "upsert" else None
        return {key: version for key, version in latest_versions.items() if version}
