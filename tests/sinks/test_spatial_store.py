import pyarrow.parquet as pq

from groundsill.sinks.spatial_store import MapWindow, SpatialStore
from tests.support.odd_tables import STEP_DEGREES, make_box
from tests.support.rows import make_input_df, collect_rows


def test_limits_rows_per_file_and_prunes_files_far_from_window(spark, tmp_path):
    city = [
        ("/city", idx, [make_box(50.5 + idx * STEP_DEGREES, 50.5)])
        for idx in range(200)
    ]
    near = [
        ("/near", 1, [make_box(0.5, 0.5)]),
        ("/near", 2, [make_box(-3, 0.5, 3.5, STEP_DEGREES)]),
        ("/near", 3, [make_box(0.6, 0.5)]),
    ]
    store = SpatialStore(spark, str(tmp_path), rows_per_file=20)
    store.write(make_input_df(spark, "footprints", city + near))
    for file in tmp_path.rglob("*.parquet"):
        source_files = pq.ParquetFile(file).read(["file"])["file"].to_pylist()
        assert len(source_files) <= 20
        if set(source_files) == {"/city"}:
            # Corrupt the file so the query fails if it is not pruned.
            file.write_bytes(b"no longer Parquet")
    result_df = store.fetch(MapWindow(0.4, 0.4, 0.6, 0.6)).select("idx", "inside")
    assert sorted(collect_rows(result_df)) == [(1, True), (2, False)]
