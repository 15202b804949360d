"""Schemas and helpers for the Parquet tables of a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table. `SCHEMAS` lists the ones the queries use."""
    return spark.read.parquet(get_table_path(folder, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds` folds; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
