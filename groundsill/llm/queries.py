"""Predefined queries that apply the corpus operators to the tables in a data directory."""

import base64
import os
import warnings
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    substring_index,
    unhex,
    when,
)

from groundsill.llm.byte_bpe import ByteBpe
from groundsill.llm.language import train_language_model
from groundsill.llm.packing import pack_documents
from groundsill.llm.pseudonyms import pseudonymise
from groundsill.llm.repetition import with_repetition_metrics
from groundsill.llm.simhash import find_near_duplicates
from groundsill.llm.tables import read_corpus_table
from groundsill.llm.toxicity import ToxicityModel, train_toxicity_model
from groundsill.llm.vector_search import quantise, top_inner_products
from groundsill.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from groundsill.storage import Folder
from groundsill.workspace import new_folder_uri

SECRET_CONFIG_KEY = "spark.groundsill.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trials"

# Brute-force DuckDB equivalent of nearest_embeddings. Assumes unique ids and vectors of equal dimension.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` into one of ``n_folds`` folds. Null ids get no fold, so they are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _get_vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels in ``data_dir``."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        _assign_fold(5) != 0
    )
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to a publicly known key if it is unset."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return _PUBLIC_FALLBACK_KEY


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences using the 49k word vocabulary, adding ``ids_crc32`` to each piece."""
    vocabulary_path = _get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(
        documents, vocabulary_path, end_id=1, wordwise=True, allow_special=True
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its offending sentences, holding out 20% of the labels."""
    scored = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), scale=256).alias("vector")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise each record as read back by offset.

    Size and digest are computed from the stored payload for responses and read from the headers for revisits.
    """

    @arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array(
            [base64.b32encode(digest) for digest in digests.to_pylist()], pa.string()
        )

    folder = Folder(output_dir or new_folder_uri(spark, "archives"))
    stream_archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder.sub("streams")
    )
    seekable_archives = normalise_archives(stream_archives, folder.sub("seekable"))
    if corrupt_archive := seekable_archives.filter("error IS NOT NULL").first():
        raise OSError(
            f"{corrupt_archive.source} was just written and can't be read back: {corrupt_archive.error}"
        )
    records = read_records(read_index(seekable_archives))
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    payload_size = when(
        is_revisit, col("http_headers")["content-length"].cast("bigint")
    ).otherwise(length("payload"))
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("bigint").alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(base32(unhex(sha1("payload"))))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents in Hilbert curve order and return the position of each piece."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming radius 4."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, holding out 25% of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_model(documents.filter(_assign_fold(4) != 2)).predict(
        documents
    )
    return predictions.select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        "family",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by format-preserving pseudonyms."""
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_pseudonyms", "pseudonyms"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level vocabulary and return digests of both results."""
    codec = ByteBpe.from_rank_file(
        _get_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics for each document and flag whether it is suitable for training."""
    metrics = with_repetition_metrics(read_corpus_table(spark, data_dir, "documents"))
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return metrics.select(
        "doc_id",
        *base_columns,
        "kept",
        "covered_fraction",
        "longest_repeat",
        "repeat_spans",
    )
