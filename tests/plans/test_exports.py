import json
import zipfile
from collections import Counter

import pytest
from pyarrow.fs import LocalFileSystem

from groundsill import storage
from groundsill.plans import exports as plans
from groundsill.sinks.tables import BatchTable
from tests.support import exact
from tests.support.model import get_accepted_footprints, group_by_key, validate_lines
from tests.support.rows import assert_rows_equal, collect_rows
from tests.support.vector_tiles import (
    assert_building_tiles,
    assert_feature_geometry,
    decode,
    read_tile_files,
)


def bundles(folder) -> dict[str, dict[str, bytes]]:
    archives = {
        str(file.relative_to(folder)): zipfile.ZipFile(file)
        for file in folder.rglob("*.zip")
    }
    return {
        path: {name: archive.read(name) for name in archive.namelist()}
        for path, archive in archives.items()
    }


def test_elevation_tiles_job(spark, tables, model, tmp_path):
    manifest_df = plans.elevation_tiles_job(spark, tables, tmp_path.as_uri())
    assert_rows_equal(
        manifest_df,
        assert_building_tiles(
            read_tile_files(tmp_path), get_accepted_footprints(model.listed()), model
        ),
        1,
    )
    assert (tmp_path / "_SUCCESS").exists()


def test_layer_tiles_job(spark, tables, model, tmp_path):
    manifest_df = plans.layer_tiles_job(spark, tables, str(tmp_path))
    selected_footprints = get_accepted_footprints(
        model.listed(("Velundra", "Orbundra", "Quenundra"))
    )
    assert_rows_equal(
        manifest_df,
        assert_building_tiles(
            read_tile_files(tmp_path, gzipped=False), selected_footprints, model
        ),
        1,
    )


def test_tile_payload_table(spark, tables, model):
    rows = collect_rows(plans.tile_payload_table(spark, tables))
    expected = [
        (15, *tile, keys, len(keys)) for tile, keys in model.tile_members.items()
    ]
    assert_rows_equal([row[:-1] for row in rows], expected, 3)
    assert_building_tiles(
        {"{}/{}/{}.mvt".format(*row): row[-1] for row in rows}, model.footprints, model
    )


def test_tile_bundle_job(spark, tables, model, tmp_path):
    def z_order(tile):
        return sum(
            (tile[axis] >> bit & 1) << 2 * bit + axis
            for bit in range(15)
            for axis in (0, 1)
        )

    entries_df = plans.tile_bundle_job(spark, tables, str(tmp_path))
    tiles_by_bundle = group_by_key(
        (f"8/{t[0] // 128}/{t[1] // 128}.zip", t)
        for t in sorted(model.tile_members, key=z_order)
    )
    expected = [
        (
            "15/{}/{}.mvt".format(*tile),
            path,
            position,
            z_order(tile),
            len(model.tile_members[tile]),
        )
        for path, tiles in tiles_by_bundle.items()
        for position, tile in enumerate(tiles, 1)
    ]
    assert_rows_equal(entries_df, expected, 1)
    archives = bundles(tmp_path)
    assert {path: list(tiles) for path, tiles in archives.items()} == group_by_key(
        (row[1], row[0]) for row in expected
    )
    assert_building_tiles(
        {name: tiles[name] for tiles in archives.values() for name in tiles},
        model.footprints,
        model,
    )


@pytest.fixture
def bucket(tmp_path, monkeypatch):
    """Fake an S3 bucket that stores each object as a local file, with its headers in a JSON sidecar file."""

    class FakeS3Client:
        def upload_fileobj(self, body, _, key, **kwargs):
            (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / key).write_bytes(body.read())
            (tmp_path / f"{key}.json").write_text(json.dumps(kwargs["ExtraArgs"]))

    monkeypatch.setattr(storage, "_s3_client", lambda _: FakeS3Client())
    monkeypatch.setattr(
        storage,
        "_connect",
        lambda scheme, host, path: (LocalFileSystem(), f"{tmp_path}{path}"),
    )
    return tmp_path


def test_object_store_publish(spark, tables, model, bucket):
    objects = collect_rows(
        plans.object_store_publish(spark, tables, "s3://made-up-maps/v1")
    )
    tiles = read_tile_files(bucket / "v1/tiles")
    archives = bundles(bucket / "v1/bundles")
    assert_building_tiles(tiles, model.footprints, model)
    assert {
        name: entries[name] for entries in archives.values() for name in entries
    } == tiles
    expected = [(f"tiles/{path}", "gzip", "public-read") for path in tiles]
    expected += [(f"bundles/{path}", None, "public-read") for path in archives]
    headers_by_key = {
        key: json.loads((bucket / f"v1/{key}.json").read_text()) for key, *_ in expected
    }
    assert [
        (key, headers.get("ContentEncoding"), headers.get("ACL"))
        for key, headers in headers_by_key.items()
    ] == expected
    assert_rows_equal([(row[1], *row[-2:]) for row in objects], expected, 1)


@pytest.mark.parametrize("left_over", ["15", "_SUCCESS"])
@pytest.mark.parametrize(
    "job",
    [
        "elevation_tiles_job",
        "tile_bundle_job",
        "object_store_publish",
        "feature_pyramid_job",
        "geojson_export",
    ],
)
def test_rejects_non_empty_output_folder_before_reading_tables(
    spark, tmp_path, job, left_over
):
    (tmp_path / left_over).touch()
    with pytest.raises(FileExistsError):
        getattr(plans, job)(spark, "/no/such/tables", str(tmp_path))


def test_tile_export_resume(spark, tables, model, tmp_path):
    rows = collect_rows(plans.tile_export_resume(spark, tables, str(tmp_path)))
    assert_rows_equal(
        [row[:-1] for row in rows],
        assert_building_tiles(read_tile_files(tmp_path), model.footprints, model),
        1,
    )
    assert sorted({row[-1] for row in rows}) == [1, 2][: len(rows)]


def get_effective_attributes(feature) -> dict:
    entries = (
        entry for entry in feature.attributes or [] if entry and entry[0] is not None
    )
    last_value_by_name = {
        name: number if text is None else text for name, text, number in entries
    }
    return {
        name: repr(value)
        for name, value in last_value_by_name.items()
        if value is not None
    }


def test_feature_pyramid_job(spark, tables, model, tmp_path):
    manifest_df = plans.feature_pyramid_job(spark, tables, str(tmp_path))
    entries = {
        ((15 - zoom_offset, col >> zoom_offset, row >> zoom_offset), key)
        for key, tiles in model.feature_tiles.items()
        for col, row in tiles
        for zoom_offset in range(6)
    }
    files = read_tile_files(tmp_path, gzipped=False)
    expected = []
    for (zoom, *tile), keys in group_by_key(sorted(entries)).items():
        path = "{}/{}/{}.mvt".format(zoom, *tile)
        decoded_features = decode(files.pop(path), "features")
        assert [feature.id for feature in decoded_features] == keys
        for feature in decoded_features:
            source = model.features[feature.id]
            assert feature.dimension == source.dimension
            assert {
                name: repr(value) for name, value in feature.attributes.items()
            } == get_effective_attributes(source)
            assert_feature_geometry(feature, source.members, tile, zoom)
        dimension_counts = Counter(feature.dimension for feature in decoded_features)
        expected.append(
            (
                path,
                zoom,
                dimension_counts[0],
                dimension_counts[1],
                dimension_counts[2],
                sum(len(feature.attributes) for feature in decoded_features),
            )
        )
    assert_rows_equal(manifest_df, expected, 1)
    assert not files
    excluded_ids = {
        row[:1]
        for row in model.rows("map_features")
        if not model.feature_tiles.get(row[0])
    }
    assert_rows_equal(
        BatchTable(spark, f"{tmp_path}/_tables/left_out").read().select("feature_id"),
        excluded_ids,
        1,
    )


def test_geojson_export(spark, tables, model, tmp_path):
    folder = tmp_path / "export"
    expected = [
        (*key, model.footprints[key], ", ".join(s.errors), s.low, s.high)
        for key, s in model.summaries.items()
    ]
    assert_rows_equal(
        plans.geojson_export(spark, tables, str(folder)), expected, 2, tolerance=0
    )
    lines_by_partition = group_by_key(
        (file.parent, line)
        for file in folder.glob("*/part-*")
        for line in file.read_text().splitlines()
    )
    n_accepted = [
        len(get_accepted_footprints(validate_lines("", enumerate(lines))))
        for lines in lines_by_partition.values()
    ]
    assert sorted(n_accepted) == sorted(
        Counter(file for file, _ in model.footprints).values()
    )


def test_spatial_store(spark, tables, model):
    query_bbox = exact.envelope(exact.exactly([[(-95.5475, 38.3), (-95.3, 38.4525)]]))
    expected = []
    for key, rings in model.footprints.items():
        if overlap_area := exact.area(exact.clip(exact.exactly(rings), *query_bbox)):
            expected.append(
                (*key, rings, overlap_area == exact.area(exact.exactly(rings)))
            )
    assert_rows_equal(plans.spatial_store(spark, tables), expected, 2, tolerance=0)
