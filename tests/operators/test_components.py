import random
from itertools import pairwise

from groundsill.operators.components import connected_components
from tests.support.model import group_by_key, groups_of
from tests.support.rows import collect_rows


def test_finds_chain_and_star_components_too_large_for_one_task(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-300, 300), 600))) + [
        (1000, 1000 + k) for k in range(400)
    ]
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a bigint, b bigint"
    )
    components = group_by_key(
        (component, node)
        for node, component in sorted(collect_rows(connected_components(edges_df, 50)))
    )
    assert sorted(components.values()) == sorted(
        groups_of({node for edge in edges for node in edge}, edges)
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a bigint, b bigint")
    ).isEmpty()
