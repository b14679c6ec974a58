"""Tests for the DataFrame and text utilities shared by the operators."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit

from groundsill.llm.frames import stratified_sample, stored, with_kernel_columns
from groundsill.llm.texts import EncodingCache, Words
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df


def test_words_respect_text_boundaries_in_sliced_batch():
    words = Words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    strings = words.strings().to_pylist()
    words_per_text = [
        strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [
        [word.decode() for word in (text or "").encode().split()]
        for text in EDGE_CASE_TEXTS
    ]
    indices = np.arange(len(strings))
    assert [
        EDGE_CASE_TEXTS[k][start:end]
        for k, start, end in zip(words.owner, *words.spans(indices, indices))
    ] == strings


def test_encoding_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [word.upper().encode() for word in words]

    cache = EncodingCache(encode, capacity=400)
    for words in (["a", "bb", "a"], ["bb", "c"], ["a"]):
        data, bounds = cache.joined(pa.array(words), np.array([0, len(words)]))
        assert (data.tobytes(), bounds.tolist()) == (
            "".join(words).upper().encode(),
            [0, len(data)],
        )
    assert cache_misses == ["a", "bb", "c", "a"]


def test_encoding_cache_has_low_memory_overhead_per_word():
    words = pa.array([f"w{i}" for i in range(100_000)])
    cache = EncodingCache(lambda new_words: [word[-4:].encode() for word in new_words])
    cache.joined(words[:1], np.array([0, 1]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    cache.joined(words, np.array([0, len(words)]))
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 40 * len(words)


def test_stored_uses_small_arrow_batches_for_long_texts(spark):
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 500000)"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    batch_sizes = [row.n for row in stored(sizes_df, "sizes").collect()]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 10


def test_filter_on_kernel_columns_runs_kernel_once_without_shuffle(spark):
    df = make_documents_df(spark, ["a", "bcd"]).withColumns(
        {"SIZE": lit("clash"), "odd `name.": lit(1)}
    )
    sized_df = with_kernel_columns(
        df, "text", "size int", lambda: lambda texts: {"size": pc.utf8_length(texts)}
    )
    filtered_df = sized_df.filter("size > 1")
    assert [row.asDict() for row in filtered_df.collect()] == [
        {"doc_id": 1, "text": "bcd", "odd `name.": 1, "size": 3}
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_kernel_receives_invalid_utf8_as_replacement_characters(spark):
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        with_kernel_columns(
            df, "text", "seen string", lambda: lambda texts: {"seen": texts}
        )
        .first()
        .seen
        == "a\ufffdb"
    )


def test_stratified_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id % 2000 AS key", "if(id < 7, 'rare', if(id > 9, 'usual', NULL)) AS label"
    )
    sample = sorted(
        stratified_sample(df, "label", "key", 300).select("label", "key").collect()
    )
    assert [key for label, key in sample if label == "rare"] == list(range(7))
    assert 250 <= len(set(sample)) == len(sample) <= 307
    assert (
        sorted(
            stratified_sample(df.repartition(7), "label", "key", 300)
            .select("label", "key")
            .collect()
        )
        == sample
    )


def test_duplicate_keys_do_not_reduce_sample_size(spark):
    df = spark.range(20_000).selectExpr(
        "string(if(id < 2000, id, 0)) AS key", "'usual' AS label"
    )
    skewed_sample, distinct_sample = (
        stratified_sample(input_df, "label", "key", 300).collect()
        for input_df in (df, df.distinct())
    )
    assert len(skewed_sample) == 300
    assert {row.key for row in skewed_sample} == {row.key for row in distinct_sample}
    assert {row.population for row in skewed_sample} == {20_000}
