"""Schemas and reader for the corpus tables, each a Parquet file or directory at ``{data_dir}/{table_name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table_name])
        )
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, dropping any columns that are not in its schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )
