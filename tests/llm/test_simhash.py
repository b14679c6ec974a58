"""Tests for SimHash clustering, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from groundsill.llm.simhash import (
    compare_tiles,
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicates,
    build_shard_masks,
    build_tile_pairs,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_clusters(fingerprints, radius=4):
    clusters = []
    for candidate in set(fingerprints):
        matching = [
            cluster
            for cluster in clusters
            if any(
                ((candidate ^ member) % 2**64).bit_count() <= radius
                for member in cluster
            )
        ]
        clusters = [cluster for cluster in clusters if cluster not in matching] + [
            frozenset({candidate}.union(*matching))
        ]
    return set(clusters)


def generate_fingerprint_chains(n_chains, seed):
    """Generate random walks that flip 1 to 6 bits per step, covering direct matches, near misses and transitive matches."""
    rng = random.Random(seed)
    fingerprints = [0, -1, 15, 31]
    for _ in range(n_chains):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.append(to_signed_int64(bits))
    return fingerprints


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS) + 2))
def test_fingerprint_matches_reference(number):
    text = [*EDGE_CASE_TEXTS, "a b c d e", generate_text(70_000, 1)][number]
    assert fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**7, 10**9, 10**11, 10**13])
@pytest.mark.parametrize("radius", [0, 4, 7])
def test_fingerprints_within_radius_share_a_shard_at_any_scale(n_fingerprints, radius):
    masks = build_shard_masks(n_fingerprints, radius, shard_size=2**17)
    rng = random.Random(0)
    mask_bits = [
        bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)
    ] or range(64)
    for _ in range(500):
        difference = sum(1 << bit for bit in rng.sample(mask_bits, radius))
        assert any(difference & mask == 0 for mask in masks)
    assert all(
        n_fingerprints >> (mask % 2**64).bit_count() <= 2**17 * (radius + 1)
        for mask in masks
    )


def test_edge_count_is_linear_for_dense_cluster():
    cluster = np.array([1 << a | 1 << b for a in range(60) for b in range(a)])
    members, roots = compare_tiles(cluster, cluster, radius=4)
    assert (
        len(members) < 2 * len(cluster)
        and set(roots) == {cluster[0]}
        and set(members) == set(cluster[1:])
    )


def test_tiles_are_paired_once_and_only_within_popcount_radius(spark):
    fingerprints = [
        (1 << popcount) - 1 << shift for popcount in range(1, 20) for shift in range(6)
    ]
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint")
    pair_counts = Counter()
    for left, right in build_tile_pairs(
        df, radius=4, tile_size=2, shard_size=1_000
    ).collect():
        pair_counts.update({frozenset((a, b)) for a in left for b in right})
    assert pair_counts == {
        frozenset((a, b)): 1
        for a in fingerprints
        for b in fingerprints
        if abs(a.bit_count() - b.bit_count()) <= 4
    }


@pytest.mark.parametrize("shard_size", [10_000, 20])
def test_clusters_match_reference_with_and_without_sharding(spark, shard_size):
    fingerprints = generate_fingerprint_chains(60, seed=3)
    assert (len(build_shard_masks(len(fingerprints), 4, shard_size)) > 1) == (
        shard_size == 20
    )
    df = spark.createDataFrame(
        list(enumerate(fingerprints + fingerprints[:1] * 200)),
        "id int, fingerprint bigint",
    )
    clustered = cluster_fingerprints(df, tile_size=16, shard_size=shard_size).collect()
    assert len(clustered) == len(fingerprints) + 200
    cluster_ids = {row.group for row in clustered}
    actual = {
        frozenset(row.fingerprint for row in clustered if row.group == cluster_id)
        for cluster_id in cluster_ids
    }
    assert actual == reference_clusters(fingerprints)


@pytest.fixture(scope="module")
def corpus(spark):
    long_text = generate_text(3_000, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        long_text.upper().replace("É", "é"),
        generate_text(60, 6),
        generate_text(60, 7),
    ]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    rows += [
        rows[-1],
        (rows[-1][0], generate_text(60, 8)),
        (None, long_text),
        (None, generate_text(60, 9)),
        (None, generate_text(60, 9)),
    ]
    colliding_columns = dict.fromkeys(
        ["fingerprint", "group", "salt", "identity", "row", "_copy"], expr("map(1, 2)")
    )
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        colliding_columns
    )


def test_assigns_min_doc_id_of_cluster_to_every_row(corpus):
    rows = [(row.doc_id, reference_fingerprint(row.text)) for row in corpus.collect()]
    min_doc_ids = {
        bits: min(
            (
                doc_id
                for doc_id, other in rows
                if other in cluster and doc_id is not None
            ),
            default=None,
        )
        for cluster in reference_clusters(bits for _, bits in rows)
        for bits in cluster
    }
    assert Counter(map(tuple, find_near_duplicates(corpus).collect())) == Counter(
        (*row, min_doc_ids[row[1]]) for row in rows
    )


def test_deduplication_keeps_one_row_per_cluster(corpus):
    rows = corpus.collect()
    deduplicated_df = drop_near_duplicates(corpus)
    expected = [
        min(
            (row for row in rows if reference_fingerprint(row.text) in cluster),
            key=lambda row: row.doc_id or 10**6,
        )
        for cluster in reference_clusters(
            reference_fingerprint(row.text) for row in rows
        )
    ]
    assert deduplicated_df.columns == corpus.columns and sorted(
        map(repr, deduplicated_df.collect())
    ) == sorted(map(repr, expected))
    assert len(expected) == len(rows) - 7


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicates(corpus.limit(0)).count() == 0
