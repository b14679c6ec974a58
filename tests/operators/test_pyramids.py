from groundsill.operators.pyramids import to_ancestor_tiles
from tests.support.rows import collect_rows


def test_parent_tile_features_are_deduplicated_only_with_distinct_by(spark):
    tile_features_df = spark.createDataFrame(
        [(3, col, 5, 9) for col in (4, 5, 6)],
        "zoom int, tile_col int, tile_row int, id int",
    )
    assert sorted(collect_rows(to_ancestor_tiles(tile_features_df))) == [
        (2, 2, 2, 9),
        (2, 2, 2, 9),
        (2, 3, 2, 9),
    ]
    assert sorted(
        collect_rows(to_ancestor_tiles(tile_features_df, distinct_by=["id"]))
    ) == [(2, 2, 2, 9), (2, 3, 2, 9)]
