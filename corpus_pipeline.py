"""Preprocess raw documents into packed training sequences.

The stages run in order: toxicity filtering, language filtering, near-deduplication, benchmark
decontamination and sequence packing. Every stage is a function of (spark, docs, sf_dir), where
`sf_dir` is the directory containing the `labels` and `benchmark` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.decontamination import drop_contaminated
from linemill.llm.language import drop_unidentified_languages, fit_language_filters
from linemill.llm.near_duplicates import drop_near_duplicates
from linemill.llm.packing import pack_documents
from linemill.llm.queries import BYTE_END_ID, BYTE_TOKENIZER, TOXICITY_THRESHOLD
from linemill.llm.tables import read_corpus_table
from linemill.llm.tokenizing import tokenizer_path
from linemill.llm.toxicity import drop_toxic, fit_toxicity
from linemill.session import build_session
from linemill.sources.scratch import ScratchTable

# Require only a clear majority of the text to be in one language, to tolerate long quotations.
MIN_LANGUAGE_SCORE = 0.55


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus languages."""
    return drop_unidentified_languages(
        docs, fit_language_filters(docs), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return segments with token IDs and their CRC32."""
    segments = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=BYTE_END_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    current_table = None
    for name, stage in filters:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir), name)
        docs = current_table.rows
        if previous_table:
            previous_table.delete()
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
