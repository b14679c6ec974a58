"""Tests for suffix-array repetition metrics, checked against brute-force n-gram counting."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from groundsill.llm.repetition import (
    build_lcp_array,
    with_repetition_metrics,
    measure_repetition,
    build_suffix_array,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngrams(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def brute_force_repetition_stats(text, min_repeat_words):
    text = text or ""
    matches = list(WORD_PATTERN.finditer(text))
    words = [match[0] for match in matches]
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))

    def count_covered_words(size):
        return len(
            {
                start + k
                for start in find_repeated_ngrams(words, size)
                for k in range(size)
            }
        )

    spans = []
    for word_index in find_repeated_ngrams(words, min_repeat_words):
        start, end = (
            matches[word_index].start(),
            matches[word_index + min_repeat_words - 1].end(),
        )
        spans.append(
            {
                "start": (
                    spans.pop()["start"]
                    if spans and start < spans[-1]["end"]
                    else start
                ),
                "end": end,
            }
        )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": count_covered_words(3),
        "covered_fraction": count_covered_words(min_repeat_words) / max(1, len(words)),
        "longest_repeat": next(
            size
            for size in range(len(words) + 1)
            if not find_repeated_ngrams(words, size + 1)
        ),
        "repeat_spans": spans,
    }


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected_lcp


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "é ", "b\n", "#", " ", "\n"])).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_batch_metrics_match_per_text_brute_force(texts):
    metrics = pa.table(
        measure_repetition(pa.array(texts, pa.string()), min_repeat_words=2)
    )
    assert metrics.to_pylist() == [
        brute_force_repetition_stats(text, 2) for text in texts
    ]


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(80, 1), generate_text(80, 1)]
    df = make_documents_df(spark, texts, ids=[None] * len(texts)).withColumns(
        {"kept": lit("x"), "N_Words": lit("y")}
    )
    results = with_repetition_metrics(df).collect()
    assert [row.text for row in results] == texts
    for row in results:
        assert (
            brute_force_repetition_stats(row.text, 8).items()
            <= row.asDict(recursive=True).items()
        )
    assert [row.kept for row in results] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert with_repetition_metrics(df.limit(0)).count() == 0


def test_each_threshold_rejects_independently(spark):
    def make_repeated_text(repeat_length, n_unique_words):
        passage = [f"p{k}" for k in range(repeat_length)]
        return " ".join(passage + [f"w{k}" for k in range(n_unique_words)] + passage)

    cases = {
        make_repeated_text(0, 49): (True, False),
        make_repeated_text(0, 50): (False, True),
        make_repeated_text(35, 130): (False, True),
        make_repeated_text(36, 128): (False, False),
        make_repeated_text(50, 100): (False, False),
        make_repeated_text(51, 98): (True, False),
        make_repeated_text(200, 5_000): (False, True),
        make_repeated_text(201, 5_000): (False, False),
    }
    results = with_repetition_metrics(make_documents_df(spark, list(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in results} == cases


def test_long_texts_are_measured_without_truncation(spark):
    passage = " ".join(f"p{k}" for k in range(300))
    texts = ["again " * 300_000, f"{passage} {generate_text(400_000, 2)} {passage}"]
    results = (
        with_repetition_metrics(make_documents_df(spark, texts))
        .select("n_words", "longest_repeat", "kept")
        .collect()
    )
    assert results == [(300_000, 299_999, False), (400_600, 300, False)]
