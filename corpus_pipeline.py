"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema; any extra columns in ``docs`` are dropped, regardless of name.
Empty input produces empty output, and nulls in ``lang``, ``source`` and ``n_chars`` are preserved.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from groundsill.llm.frames import stored
from groundsill.llm.packing import assemble_sequences
from groundsill.llm.pseudonyms import pseudonymise
from groundsill.llm.queries import (
    get_pseudonym_key,
    toxicity_model,
    build_training_pieces,
)
from groundsill.llm.repetition import with_repetition_metrics
from groundsill.llm.simhash import drop_near_duplicates
from groundsill.llm.tables import conform_to_schema, read_corpus_table
from groundsill.storage import Folder
from groundsill.workspace import validate_output_folder


def _conform_documents(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, "documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicate rows get the same prediction."""
    return _conform_documents(
        toxicity_model(spark, sf_dir)
        .score(_conform_documents(docs))
        .filter("predicted = 0")
    )


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than 50 words, including null and empty texts."""
    return _conform_documents(
        with_repetition_metrics(_conform_documents(docs)).filter("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and exact or near-duplicate texts, keeping one row with the lowest ``doc_id`` per group."""
    return drop_near_duplicates(_conform_documents(docs), shingle_words=4, radius=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII and recompute non-null ``n_chars`` for the affected documents. No rows are dropped."""
    pseudonymised_df = pseudonymise(_conform_documents(docs), get_pseudonym_key(spark))
    updated_n_chars = expr(
        "if(size(pseudonyms) > 0 AND n_chars IS NOT NULL, length(text), n_chars)"
    )
    return _conform_documents(pseudonymised_df.withColumn("n_chars", updated_n_chars))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2,048-token sequences. A null text yields only the end-of-document token."""
    return build_training_pieces(_conform_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_repetitive),
    ("simhash_near_dedup", drop_copies),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write its sequences, padded with id 0, as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", type=Folder, help="a new folder or bucket prefix")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    validate_output_folder(spark, options.output, fresh=True)
    assemble_sequences(run(spark, options.tables), pad_id=0).write.parquet(
        options.output.uri, mode="append"
    )


if __name__ == "__main__":
    main()
