from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np

from groundsill.operators.reports import sample_by_status
from groundsill.plans import reports as plans
from tests.support.model import group_by_key, combined_min_max
from tests.support.rows import assert_rows_equal, collect_rows


def status(summary):
    return "failed" if summary.errors else "ok" if summary.values else "blank"


def group_summaries_with_total(model):
    return group_by_key(
        (group, summary)
        for (file, _), summary in model.summaries.items()
        for group in (file, None)
    )


def test_file_elevation_report(spark, tables, model):
    expected = []
    for file, summaries in ({None: []} | group_summaries_with_total(model)).items():
        counts = [
            list(map(status, summaries)).count(name)
            for name in ("ok", "blank", "failed")
        ]
        reliefs = [
            summary.high - summary.low for summary in summaries if summary.values
        ]
        expected.append(
            (
                file,
                len(summaries),
                *counts,
                *combined_min_max(summaries),
                fmean(reliefs) if reliefs else None,
            )
        )
    assert_rows_equal(plans.file_elevation_report(spark, tables), expected, 1)


def test_steepest_footprints(spark, tables, model):
    sloped = [
        (key, s)
        for key, s in model.summaries.items()
        if status(s) == "ok" and s.high > s.low
    ]
    sloped.sort(key=lambda entry: (entry[1].low - entry[1].high, entry[0]))
    rows_by_file = group_by_key(
        (file, (idx, s.low, s.high, s.high - s.low)) for (file, idx), s in sloped
    )
    expected = [
        (file, rank, *row)
        for file, rows in rows_by_file.items()
        for rank, row in enumerate(rows[:20], 1)
    ]
    assert_rows_equal(plans.steepest_footprints(spark, tables), expected, 2)


def test_approx_elevation_quantiles(spark, tables, model):
    minima = {
        file: np.array([s.low for s in group if s.values])
        for file, group in group_summaries_with_total(model).items()
    }
    rows = collect_rows(plans.approx_elevation_quantiles(spark, tables))
    groups = product(
        (file for file in minima if len(minima[file])), (5, 25, 50, 75, 95)
    )
    assert_rows_equal(
        [row[:3] for row in rows],
        [(file, percentile, len(minima[file])) for file, percentile in groups],
        2,
    )
    for file, percentile, _, value in rows:
        assert value in minima[file]
        assert (
            100 * (minima[file] < value).mean() <= percentile + 1
            and 100 * (minima[file] <= value).mean() >= percentile - 1
        )


def test_review_sample(spark, tables, model):
    stratum_sizes = Counter(
        (file, status(summary)) for (file, _), summary in model.summaries.items()
    )
    rows = collect_rows(plans.review_sample(spark, tables))
    statuses = {row[:2]: status(model.summaries[row[:2]]) for row in rows}
    assert_rows_equal(
        rows,
        [(*key, name, stratum_sizes[key[0], name]) for key, name in statuses.items()],
        2,
    )
    assert Counter((row[0], row[2]) for row in rows) == {
        stratum: min(size, 10) for stratum, size in stratum_sizes.items()
    }


def test_sample_is_uniform_and_independent_of_row_order(spark):
    columns = (
        "string(id % 30) AS file",
        "id div 30 AS idx",
        "1D AS elevation_min",
        "array() AS errors",
    )
    ranges_df = spark.range(3_000).selectExpr(*columns)
    first, second = (
        sorted(collect_rows(sample_by_status(df, 10, 0)))
        for df in (ranges_df, ranges_df.repartition(7).sort("idx"))
    )
    assert first == second and len(first) == 300
    assert 0.35 <= fmean(idx < 50 for _, idx, *_ in first) <= 0.65
