"""Tests for lossless sequence packing and Hilbert curve ordering."""

import struct
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from groundsill.llm.packing import (
    _make_tokeniser_kernel,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from tests.llm.samples import EDGE_CASE_TEXTS, WORDS, make_documents_df, generate_text

FRAGMENTS = [*"aZ7.,!'s \n\xa0\u0301éİΣ😀", "<|endoftext|>"]


def unpack_token_ids(row):
    return struct.unpack(f"<{len(row.ids) // 4}I", row.ids)


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("name", "end_id", "wordwise", "allow_special"),
    [("word_bpe_49k.json", 1, True, True), ("byte_bpe_50k.json", 70_000, False, False)],
)
def test_packing_fills_sequences_and_round_trips_every_document(
    spark, tokenizer_dir, name, end_id, wordwise, allow_special
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 1),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "another text"),
        *[(-5, "a crowd of copies")] * 30,
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumns(
        {"ids": lit(1), "row": lit("x")}
    )
    options = {
        "sequence_length": 64,
        "wordwise": wordwise,
        "allow_special": allow_special,
    }
    pieces = collect_sorted_pieces(
        pack_documents(df, tokenizer_dir / name, end_id, **options)
    )

    position, restored = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 64
        ) and 0 < piece.length <= 64 - piece.offset
        position += piece.length
        prefix_ids = restored.pop()[2] if piece.start else ()
        assert (piece.start, piece.length) == (
            len(prefix_ids),
            len(unpack_token_ids(piece)),
        )
        restored.append(
            (piece.doc_id, piece.doc_tokens, prefix_ids + unpack_token_ids(piece))
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    tokenizer.encode_special_tokens = not allow_special
    expected = [
        (k, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for k, text in rows
    ]
    assert Counter(restored) == Counter(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert all(
        first.curve_key <= second.curve_key for first, second in pairwise(pieces)
    )


@pytest.fixture(scope="module")
def kernels(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    return [
        _make_tokeniser_kernel(
            tokenizer_json, np.dtype("<u2"), 1, 4, wordwise, allow_special=True
        )
        for wordwise in (True, False)
    ]


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=400)
def test_wordwise_encoding_matches_full_text_encoding(kernels, texts):
    wordwise_result, full_text_result = (
        pa.table(kernel(pa.array(texts))) for kernel in kernels
    )
    assert wordwise_result == full_text_result


def test_packing_clusters_documents_by_topic_regardless_of_partitioning(
    spark, tokenizer_dir
):
    df = make_documents_df(
        spark, [generate_text(400, seed, WORDS[seed % 6 :: 100]) for seed in range(120)]
    )
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_documents(
                input_df, tokenizer_dir / "word_bpe_49k.json", end_id=1, wordwise=True
            )
        )
        for input_df in (df, df.repartition(3))
    )
    assert pieces == repartitioned_pieces
    assert len(list(groupby(piece.doc_id % 6 for piece in pieces))) <= 30


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_dir / "word_bpe_49k.json", end_id=1
        ).count()
        == 0
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 11, [7]), (0, 0, 10, [5, 6]), (1, 0, 12, [1, 2, 3, 4])]
    pieces_df = spark.createDataFrame(
        [
            (*metadata, len(ids), struct.pack(f"<{len(ids)}I", *ids))
            for *metadata, ids in rows
        ],
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=300, sequence_length=6).collect()
    )
    assert [
        (unpack_token_ids(row), row.n_tokens, row.doc_ids, row.offsets)
        for row in sequences
    ] == [
        ((5, 6, 7, 300, 300, 300), 3, [10, 11], [0, 2]),
        ((1, 2, 3, 4), 4, [12], [0]),
    ]
