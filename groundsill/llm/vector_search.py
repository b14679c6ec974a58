"""Exact top-k search by integer inner product, with a KD-tree for each shard of the vectors.

Within a box, no vector scores higher than the corner that the query points to. A search opens nodes
in the order of that bound and stops once none can beat the k-th best so far. Each query first searches
one home shard. The k-th best from there goes with it to all other shards, and prunes them from the start.

Matches are ordered as pairs (negative score, id), so that less is better and ties need no extra rule.
"""

import heapq
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    floor,
    isnan,
    row_number,
    transform,
    when,
)

from groundsill.functions.batches import list_lengths, numbers
from groundsill.skew import deduplicate
from groundsill.workspace import materialise, spread

Match = tuple[int, int]

_INT64_LIMITS = np.iinfo(np.int64)
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())]
)


def quantise(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    unusable = exists(embedding, lambda x: x.isNull() | isnan(x) | (F.abs(x) == inf))
    return when(
        ~unusable, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )


class KdTree:
    """Splits at the median of the widest axis, with a tight bounding box and the least id at every node.

    ``points`` are whole numbers, as doubles if their products are exact that way and else as Python integers.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        order = np.arange(len(ids))
        self._spans = [(0, len(ids))]
        self._children = []
        self._least_id = []
        boxes = []
        for start, end in self._spans:
            members = order[start:end]
            own = points[members]
            low, high = own.min(axis=0), own.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            self._least_id.append(int(ids[members].min()))
            self._children.append(
                ()
                if end - start <= leaf_size
                else (len(self._spans), len(self._spans) + 1)
            )
            if self._children[-1]:
                # Ties are split by id, so that all but the first of a crowd of equal vectors can be pruned.
                order[start:end] = members[
                    np.lexsort(
                        (ids[members], own[:, np.argmax(high - low)].astype(float))
                    )
                ]
                self._spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        self._ids = ids[order]
        self._points = points[order]
        self._boxes = np.stack(boxes)
        self.leaves_opened = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int, bar: Match = (inf, inf)
    ) -> list[Match]:
        """The best ``k`` matches that are better than ``bar``, without the vector ``skip_id``."""
        bounds = (
            -_clip_to_int64(
                self._boxes
                @ np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
            )
        ).tolist()
        best = []
        frontier = [((bounds[0], self._least_id[0]), 0)]
        while frontier and frontier[0][0] < bar:
            _, node = heapq.heappop(frontier)
            for child in self._children[node]:
                heapq.heappush(
                    frontier, ((bounds[child], self._least_id[child]), child)
                )
            if not self._children[node] and (
                found := self._scan(node, query, k, skip_id, bar)
            ):
                best = sorted(best + found)[:k]
                bar = best[-1] if len(best) == k else bar
        return best

    def _scan(
        self, leaf: int, query: np.ndarray, k: int, skip_id: int, bar: Match
    ) -> list[Match]:
        self.leaves_opened += 1
        span = slice(*self._spans[leaf])
        scores = _clip_to_int64(self._points[span] @ query)
        if scores.max() < -bar[0]:
            return []
        good = (scores >= -bar[0]) & (self._ids[span] != skip_id)
        matches = sorted(zip((-scores[good]).tolist(), self._ids[span][good].tolist()))[
            :k
        ]
        return [(int(loss), vec_id) for loss, vec_id in matches if (loss, vec_id) < bar]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The vectors of both sides, padded with zeros to one width, in a type that multiplies them exactly."""
    lists = [column.combine_chunks() for column in columns]
    width = max(1, *(int(list_lengths(side).max()) for side in lists))
    matrices, reach = [np.zeros((len(side), width), np.int64) for side in lists], width
    for matrix, side in zip(matrices, lists):
        matrix[np.arange(width) < list_lengths(side)[:, None]] = numbers(side.flatten())
        reach *= max(1, int(matrix.max()), -int(matrix.min()))
    return [matrix.astype(float if reach < 2**53 else object) for matrix in matrices]


def _search_shard(
    vectors: pa.Table, visits: pa.Table, k: int, leaf_size: int
) -> pa.Table:
    rows = []
    if len(vectors) and len(visits):
        points, queries = _to_padded_matrices(vectors["vector"], visits["query"])
        tree = KdTree(vectors["vec_id"].to_numpy(), points, leaf_size)
        for query, visit in zip(
            queries, visits.select(["query_id", "kth"]).to_pylist()
        ):
            query_id, kth = visit["query_id"], visit["kth"]
            bar = (-kth["score"], kth["vec_id"]) if kth else (inf, inf)
            rows += [
                (query_id, -loss, vec_id)
                for loss, vec_id in tree.search(query, k, query_id, bar)
            ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, 3).T), schema=_MATCH_SCHEMA
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    whole = typed.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return materialise(deduplicate(whole, ["vec_id"], first_by=["vector"]))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 1 << 16,
    block_rows: int = 1 << 14,
    leaf_size: int = 256,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both inputs have a ``vec_id`` and a ``vector`` of whole numbers; further columns are ignored. A query
    never finds its own id, and gets fewer rows if there are fewer candidates. Ties go to the smaller id.
    A task holds one shard of about ``shard_rows`` vectors and one block of about ``block_rows`` queries.

    Rows with a null id, vector or component take no part. An id counts once, with its least vector. The
    shorter of two vectors is padded with zeros, and a score beyond 64 bits is the nearest bigint.
    """
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries).toDF(
        "query_id", "query"
    )
    n_shards = max(
        ceil(vectors.count() / shard_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    n_queries = max(1, queries.count())
    kernel = partial(_search_shard, k=k, leaf_size=leaf_size)

    def search(visits: DataFrame, n_blocks: int) -> DataFrame:
        shards = vectors.selectExpr(
            "*",
            f"pmod(hash(vec_id), {n_shards}) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
        blocks = visits.selectExpr(
            "*", f"int(pmod(xxhash64(query_id), {n_blocks})) AS block"
        )
        left, right = (
            spread(side, "shard", "block").groupBy("shard", "block")
            for side in (shards, blocks)
        )
        return left.cogroup(right).applyInArrow(
            lambda shard, block: kernel(shard, block),
            "query_id bigint, score bigint, vec_id bigint",
        )

    def ranked(matches: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    home = f"pmod(hash(query_id), {n_shards})"
    at_home = queries.selectExpr(
        "*",
        "cast(NULL AS struct<score:bigint, vec_id:bigint>) AS kth",
        f"{home} AS shard",
    )
    first = materialise(search(at_home, ceil(n_queries / n_shards / block_rows)))
    bars = (
        ranked(first)
        .filter(col("rank") == k)
        .selectExpr("query_id", "struct(score, vec_id) AS kth")
    )
    abroad = queries.join(bars, "query_id", "left").selectExpr(
        "*", f"explode(array_remove(sequence(0, {n_shards - 1}), {home})) AS shard"
    )
    return ranked(first.union(search(abroad, ceil(n_queries / block_rows))))
