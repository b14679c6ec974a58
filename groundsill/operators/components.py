"""Connected components by iterative graph contraction.

Each task contracts the edges in its partition to one root per local component. Only nodes shared by
several partitions produce new edges, between their roots, and the process repeats on that much smaller
graph. Roots are chosen in a new pseudo-random order on each iteration, so even a very long chain
shrinks by a constant factor per pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from groundsill.functions.batches import label_components, numbers
from groundsill.workspace import materialise

LINKS_PER_TASK = 1_000_000


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to its local root, treating each chunk of about ``limit`` edges as a separate partition."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < limit
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        endpoints = np.concatenate(
            [numbers(batch[column]) for column in "ab" for batch in buffered]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        order = np.argsort(_hash_nodes(nodes, seed))
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints]
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(len(nodes), *np.split(endpoints, 2))
                ],
            }
        )


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash each node to a pseudo-random rank that is consistent across tasks."""
    hashes = nodes.astype(np.uint64)
    for multiplier in (
        np.random.default_rng(seed).integers(2**63, size=2, dtype=np.uint64) * 2 + 1
    ):
        hashes = (hashes ^ hashes >> 32) * multiplier
    return hashes


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has bigint columns ``a`` and ``b``.

    ``component`` is the id of one node in the component. The first contraction uses the input's existing
    partitioning, so colocating nearby edges in the same partition improves performance.
    """

    def contract_edges(df: DataFrame, seed: int) -> DataFrame:
        kernel = partial(_find_local_roots, seed=seed, limit=4 * edges_per_task)
        return df.select("a", "b").mapInArrow(kernel, "node bigint, component bigint")

    levels = []
    while True:
        local_components = materialise(contract_edges(edges, seed=len(levels)))
        n_tasks = -(-local_components.count() // edges_per_task)
        if n_tasks <= 1:
            break
        roots = materialise(
            local_components.groupBy("node").agg(
                collect_set("component").alias("roots")
            )
        )
        levels.append(roots.selectExpr("node", "array_min(roots) AS component"))
        edges = roots.selectExpr("array_min(roots) AS a", "explode(roots) AS b").filter(
            "a != b"
        )
        edges = edges.union(edges.select("b", "a")).distinct().repartition(n_tasks, "a")

    components = contract_edges(local_components.toDF("a", "b").coalesce(1), seed=0)
    for level in reversed(levels):
        merged = level.join(components.toDF("component", "merged"), "component", "left")
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components
