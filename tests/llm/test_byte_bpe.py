"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from groundsill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, serialise_model
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def codec(rank_file):
    return ByteBpe.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def encoder(codec):
    return codec.encoder()


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    texts=st.lists(
        st.text() | st.text(" \n\t\u00a0\u2003\u3000\x85\x1c'sltre1.é日"),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encoder(pa.array(texts))["ids"].to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_round_trips_edge_case_long_and_duplicate_rows_with_column_name_collisions(
    spark, codec, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(400_000, 1),
        "xy" * 10_000,
    ]
    documents_df = make_documents_df(spark, texts).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    result = codec.decode(codec.encode(documents_df)).select("ids", "decoded").toArrow()
    assert result["ids"].to_pylist() == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert codec.decode(codec.encode(documents_df.limit(0))).count() == 0


def test_decode_handles_edge_case_token_ids(spark):
    id_rows = [
        (None,),
        ([],),
        ([0xC3],),
        ([97, None],),
        ([-1],),
        ([256],),
        ([104, 105],),
    ]
    decoded = (
        ByteBpe(serialise_model(BYTE_VOCABULARY))
        .decode(spark.createDataFrame(id_rows, "ids array<int>"))
        .collect()
    )
    assert [row.decoded for row in decoded] == [
        b"",
        b"",
        b"\xc3",
        None,
        None,
        None,
        b"hi",
    ]


def test_merges_lowest_rank_first_and_never_splits_in_vocabulary_pre_tokens():
    model = serialise_model(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    assert SentencePieceProcessor(model_proto=model).get_score(257) == -257
    ids = ByteBpe(model).encoder()(pa.array(["abc", "aaa", "xyz", "xyzz"]))["ids"]
    assert ids.to_pylist() == [[97, 256], [258, 97], [259], [120, 121, 122, 122]]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCABULARY | {b"ab": 300}])
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)
