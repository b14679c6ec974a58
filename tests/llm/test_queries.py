"""Tests for the built-in queries and the corpus pipeline, using small synthetic tables with injected test cases."""

import base64
import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from groundsill.llm import queries
from groundsill.llm.frames import stored
from tests.llm.samples import generate_text, make_vocabulary

OTHER_WORDS = make_vocabulary("th ing ea wh st ou", 500)
LONG_TEXT = generate_text(3_000, 500)
INJECTED_TEXTS = {
    200: None,
    201: "",
    202: generate_text(40, 1) * 5,
    203: LONG_TEXT,
    204: LONG_TEXT,
    205: LONG_TEXT + " more",
    206: f"{generate_text(80, 501)} 4111111111111111 jo.doe@example.com",
}
TOXIC_DOC_IDS = set(range(0, 200, 5))


def make_corpus_tables():
    texts = {
        k: generate_text(90, k, OTHER_WORDS) if k % 2 else generate_text(90, k)
        for k in range(200)
    }
    texts |= {k: f"{texts[k]}. You grubnik!" for k in TOXIC_DOC_IDS} | INJECTED_TEXTS
    unused_columns = {"source": None, "n_chars": 0, "score": "x"}
    documents = [
        {
            "doc_id": k,
            "text": text,
            "lang": "en" if k in range(1, 200, 2) else "fr",
            **unused_columns,
        }
        for k, text in [*texts.items(), (1, texts[1]), (None, generate_text(70, 502))]
    ]
    vectors = [
        *np.random.default_rng(0).normal(size=(160, 8)).tolist(),
        None,
        [float("nan")] * 8,
        [None] * 8,
    ]
    return {
        "documents": pa.Table.from_pylist(documents),
        "labels": pa.table(
            {
                "doc_id": range(200),
                "toxic": [int(k in TOXIC_DOC_IDS) for k in range(200)],
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(163),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
        "pages": pa.table(
            {
                "page_id": [4, 3, 2, 1],
                "url": ["a", "b", None, "d"],
                "html": ["é", "é", None, ""],
            }
        ),
    }


def write_tables(folder, n_rows=None):
    for name, table in make_corpus_tables().items():
        pq.write_table(table[:n_rows], folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(autouse=True)
def key(configure):
    configure({queries.SECRET_CONFIG_KEY: "a key for tests"})


def expected_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def index_by_doc_id(result_df):
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        make_corpus_tables()["documents"]["doc_id"].to_pylist()
    )
    return {row.doc_id: row for row in rows}


def test_toxicity_training_excludes_held_out_labels(spark, tmp_path):
    folder = write_tables(tmp_path)
    corrupted_labels = [
        int((k in TOXIC_DOC_IDS) != (expected_fold(k, 5) == 0)) for k in range(200)
    ]
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    for doc_id, row in index_by_doc_id(queries.toxicity_scores(spark, folder)).items():
        assert row.held_out == (expected_fold(doc_id, 5) == 0)
        assert row.predicted == (
            doc_id in TOXIC_DOC_IDS
        ) and row.score == pytest.approx(row.predicted, abs=0.01)


def test_document_languages(spark, folder):
    rows = index_by_doc_id(queries.document_languages(spark, folder))
    assert [rows[k].lang_pred for k in range(202)] == ["fr", "en"] * 100 + ["und"] * 2
    assert all(
        row.held_out == (expected_fold(doc_id, 4) == 2) for doc_id, row in rows.items()
    )


def test_nearest_embeddings_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.register("embeddings", make_corpus_tables()["embeddings"])
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert len(expected) == 20
    assert sorted(
        map(tuple, queries.nearest_embeddings(spark, folder).collect())
    ) == sorted(expected)


def test_archived_pages(spark, folder):
    empty_digest, accent_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("", "é")
    )
    assert sorted(queries.archived_pages(spark, folder).collect()) == [
        (1, 0, empty_digest, "response", None),
        (2, 0, empty_digest, "revisit", 1),
        (3, 2, accent_digest, "response", None),
        (4, 2, accent_digest, "revisit", 3),
    ]


def test_near_duplicate_groups(spark, folder):
    rows = index_by_doc_id(queries.near_duplicate_groups(spark, folder))
    assert {
        k: row.component_id for k, row in rows.items() if row.component_id != k
    } == {201: 200, 204: 203, 205: 203}
    assert rows[200].fingerprint == "0" * 16
    assert all(
        row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows.values()
    )


def test_byte_bpe_round_trip(spark, folder, tokenizer_dir):
    rows = index_by_doc_id(queries.byte_bpe_round_trip(spark, folder, tokenizer_dir))
    for doc_id, text in INJECTED_TEXTS.items():
        assert (
            rows[doc_id].decoded_sha256
            == hashlib.sha256((text or "").encode()).hexdigest()
        )
    assert (rows[200].n_tokens, rows[200].ids_sha256) == (
        0,
        hashlib.sha256().hexdigest(),
    )


def test_repetition_verdicts(spark, folder):
    rows = index_by_doc_id(queries.repetition_verdicts(spark, folder))
    assert {k for k, row in rows.items() if not row.kept} == {200, 201, 202}


def test_pseudonymised_documents(spark, folder):
    rows = index_by_doc_id(queries.pseudonymised_documents(spark, folder))
    assert {k: row.n_pseudonyms for k, row in rows.items() if row.n_pseudonyms} == {
        206: 2
    }


def test_warns_when_secret_key_is_missing(spark, configure):
    configure({queries.SECRET_CONFIG_KEY: ""})
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(spark)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, folder, tokenizer_dir
):
    docs_df, results = spark.read.parquet(f"{folder}/documents.parquet"), []
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, folder), name)
        results.append(docs_df.collect())
        id_counts.append(Counter(row.doc_id for row in results[-1]))
    *_, deduplicated, pseudonymised, pieces = results
    assert all(
        rows[0].__fields__ == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in results[:-1]
    )
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [TOXIC_DOC_IDS, {200, 201, 202}, {1, 204, 205}, set(), set()]
    [pii_row] = set(pseudonymised) - set(deduplicated)
    assert (
        pii_row.doc_id == 206
        and "4111111111111111" not in pii_row.text
        and "jo.doe" not in pii_row.text
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    tokens = {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        for row in pseudonymised
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens.values()))
    for piece in pieces:
        expected_ids = tokens[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *expected_ids)
        )


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, n_rows=0)).count() == 0


def test_main_writes_sequences_with_only_last_padded(spark, tmp_path, tokenizer_dir):
    corpus_pipeline.main(
        [write_tables(tmp_path, n_rows=40), str(tmp_path / "sequences")]
    )
    *full, last = (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("sequence_id").collect()
    )
    assert (
        full
        and all(row.n_tokens == len(row.ids) / 4 == 2048 for row in full)
        and last.sequence_id == len(full)
    )
