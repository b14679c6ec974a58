"""Near-duplicate detection with SimHash fingerprints and an exact, tiled comparison.

Distinct fingerprints are grouped into tiles by popcount (number of set bits). Fingerprints whose
popcounts differ by more than the Hamming radius can't match, so those tile pairs are never
generated. All other pairs are compared exhaustively with NumPy's XOR and bit count.

The comparison is quadratic, so a large corpus is first partitioned into fixed-size shards under several
bit masks, such that any two matching fingerprints share a shard. Sharding affects cost but not results.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from groundsill.functions.batches import label_components, numbers
from groundsill.llm.frames import salt, with_kernel_columns
from groundsill.operators.components import connected_components
from groundsill.skew import broadcast_if_small, with_group_leader, deduplicate
from groundsill.workspace import materialise, spread

SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 1 << 13
SHARD_SIZE = 1 << 17

_FINGERPRINT_BITS = 64
_SHINGLES_PER_CHUNK = 1 << 16
_PAIRS_PER_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column containing the SimHash of the full ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` forms a single shingle; null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> dict[str, object]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [fingerprint(text or b"", shingle_words) for text in encoded]
        }

    return with_kernel_columns(documents, "text", "fingerprint bigint", lambda: kernel)


def build_shard_masks(n_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    When split into ``radius + k`` bit blocks, such fingerprints match in at least k. Each combination of k
    blocks yields a mask, using just enough of their bits to partition the corpus into shards of ``shard_size``.
    If replication would cost more than sharding saves, the only mask is 0, giving a single shard.
    """
    n_mask_bits = (n_fingerprints // shard_size).bit_length()
    n_matching_blocks = next(
        (
            k
            for k in range(1, _FINGERPRINT_BITS)
            if k * (_FINGERPRINT_BITS // (radius + k)) >= n_mask_bits
        ),
        _FINGERPRINT_BITS,
    )
    n_blocks = radius + n_matching_blocks
    if (
        n_blocks > _FINGERPRINT_BITS
        or comb(n_blocks, n_matching_blocks) >= 2**n_mask_bits
    ):
        return [0]
    blocks = [range(offset, _FINGERPRINT_BITS, n_blocks) for offset in range(n_blocks)]
    mask_bits = [
        sorted(bit for block in selected_blocks for bit in block)[:n_mask_bits]
        for selected_blocks in combinations(blocks, n_matching_blocks)
    ]
    return [
        sum(-(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
        for bits in mask_bits
    ]


def compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that form the same connected components as all pairs within ``radius``.

    There are always fewer edges than fingerprints in the two tiles combined.
    """
    nodes = np.concatenate([left, right])
    root = np.arange(len(nodes))
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(right))
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    xor_buffer = np.empty((min(chunk_size, len(left)), len(right)), np.uint64)
    for start in range(0, len(left), chunk_size):
        chunk = rows[start : start + chunk_size]
        distance = np.bitwise_count(
            np.bitwise_xor(chunk, columns, out=xor_buffer[: len(chunk)])
        )
        if distance.min() <= radius:
            row, column = np.divmod(np.flatnonzero(distance <= radius), len(right))
            root = label_components(
                len(root), root[start + row], root[len(left) + column]
            )[root]
    has_edge = nodes != nodes[root]
    return nodes[has_edge], nodes[root[has_edge]]


def _compare_tile_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            a, b = compare_tiles(numbers(left.values), numbers(right.values), radius)
            if len(a):
                yield pa.record_batch({"a": a, "b": b})


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int, shard_size: int
) -> DataFrame:
    """Group distinct fingerprints into tiles and return each candidate ``left, right`` tile pair once."""
    masks = lit(build_shard_masks(fingerprints.count(), radius, shard_size)).cast(
        "array<bigint>"
    )
    bucket_keys = ["mask", "shard", "ones"]
    sharded = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("*", "fingerprint & mask AS shard", "bit_count(fingerprint) AS ones")
    n_tiles = ceil(count("*") / tile_size).alias("n_tiles")
    tile_counts = broadcast_if_small(
        materialise(sharded.groupBy(*bucket_keys).agg(n_tiles))
    )
    tiles = materialise(
        sharded.join(tile_counts, bucket_keys)
        .groupBy(*bucket_keys, expr("pmod(xxhash64(fingerprint), n_tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("right"))
    )
    probe_tiles = (
        tiles.withColumnsRenamed(
            {"ones": "own_ones", "tile": "own_tile", "right": "left"}
        )
        .withColumn("ones", expr(f"explode(sequence(own_ones, own_ones + {radius}))"))
        .join(tile_counts, bucket_keys)
        .withColumn(
            "tile",
            expr("explode(sequence(if(ones = own_ones, own_tile, 0), n_tiles - 1))"),
        )
    )
    # The comparisons are CPU-bound, so partitions must not be coalesced just because their input is small.
    join_keys = [*bucket_keys, "tile"]
    return (
        spread(probe_tiles, *join_keys)
        .join(spread(tiles, *join_keys).hint("merge"), join_keys)
        .select("left", "right")
    )


def cluster_fingerprints(
    df: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add a ``group`` column holding a representative fingerprint of each row's connected component.

    ``df`` should be narrow and materialised. Fingerprints are deduplicated before comparison and joined
    back on a salted key, so large groups of exact or near duplicates don't skew a single task.
    """
    salted = df.withColumn("salt", salt(df, *df.columns))
    keys = materialise(salted.select("fingerprint", "salt").distinct())
    pairs = build_tile_pairs(
        materialise(keys.select("fingerprint").distinct()),
        radius,
        tile_size,
        shard_size,
    )
    components = connected_components(
        pairs.mapInArrow(
            partial(_compare_tile_batches, radius=radius), "a bigint, b bigint"
        )
    )
    groups = keys.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    ).selectExpr("fingerprint", "salt", "coalesce(component, fingerprint) AS group")
    return salted.join(groups, ["fingerprint", "salt"]).drop("salt")


def _materialise_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Materialise without ``text``, adding the partition id as ``origin`` so salting can split rows that share an id."""
    return materialise(
        fingerprints.drop("text").withColumn("origin", spark_partition_id())
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the
    minimum ``doc_id`` in the row's connected component. Null and empty texts have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved. A null ``doc_id`` is used as the
    ``component_id`` only if all ids in the component are null. Other columns are ignored.
    """
    fingerprints = _materialise_fingerprints(
        with_fingerprint(documents.select("doc_id", "text"), shingle_words)
    )
    clustered = cluster_fingerprints(fingerprints, radius).withColumn(
        "nameless", isnull("doc_id")
    )
    with_leaders = with_group_leader(
        materialise(clustered), "group", ["nameless", "doc_id", "origin"]
    )
    return with_leaders.selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`find_near_duplicates` group, with all its columns.

    Ties are broken by a hash of the whole row. The texts are shuffled once.
    """
    row_hash = xxhash64("text", struct("*").dropFields("text").cast("string"))
    row_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", row_hash.alias("digest")
    )
    keyed = documents.select(
        row_key.alias("identity"), "text", struct("*").alias("row")
    )
    fingerprints = _materialise_fingerprints(
        with_fingerprint(keyed.drop("row"), shingle_words)
    )
    leaders = (
        cluster_fingerprints(fingerprints, radius)
        .groupBy("group")
        .agg(F.min("identity").alias("identity"))
    )
    return (
        deduplicate(keyed.drop("text"), ["identity"])
        .join(leaders, "identity", "semi")
        .select("row.*")
    )
