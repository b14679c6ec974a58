import random
from collections import Counter

from groundsill.operators.histograms import (
    compact_histograms,
    merge_compact_histograms,
    merge_summaries,
)
from tests.support.rows import assert_rows_equal, collect_rows


def test_merge_summaries_sums_counts_and_unions_errors_in_either_order(spark):
    schema = "id int, histogram array<struct<elevation:double, n:bigint>>, errors array<string>"
    left_df = spark.createDataFrame(
        [(1, [(0.0, 2), (5.0, 1)], ["b"]), (2, [], ["a"]), (3, [], [])], schema
    )
    right_df = spark.createDataFrame(
        [(1, [(-1.5, 1), (-0.0, 3)], ["a", "b", "c"]), (2, [(7.0, 1)], [])], schema
    )
    expected = [
        (1, [(-1.5, 1), (0, 5), (5, 1)], 7, -1.5, 5, ["a", "b", "c"]),
        (2, [(7, 1)], 1, 7, 7, ["a"]),
        (3, [], 0, None, None, []),
    ]
    for inputs in ((left_df, right_df), (right_df, left_df)):
        assert_rows_equal(merge_summaries(*inputs, keys=["id"]), expected, 1)


def test_merged_compact_histograms_match_direct_aggregation(spark):
    rng = random.Random(1)
    pixel_counts = Counter(
        (part, float(round(rng.gauss(300 * part, 40 * part))))
        for part in (1, 2, 3)
        for _ in range(2000)
    )
    rows = [(0, *key, n) for key, n in pixel_counts.items()]
    counts_df = spark.createDataFrame(
        rows, "zone int, part int, elevation double, n bigint"
    )
    merged_df = merge_compact_histograms(
        compact_histograms(counts_df, ["zone", "part"]), ["zone"]
    )
    assert_rows_equal(
        merged_df, collect_rows(compact_histograms(counts_df, ["zone"])), 1
    )
