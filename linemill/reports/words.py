"""Word counts and derived text reports."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import folder_of
from linemill.functions.numbers import integer_divide
from linemill.functions.times import is_before
from linemill.functions.words import (
    alphanumeric_tokens,
    word_bigrams,
    pieces,
    split_lines,
    words,
)
from linemill.operators.aggregates import with_group_total
from linemill.operators.graphs import page_rank
from linemill.operators.joins import lookup_join
from linemill.operators.ordering import sort_rows, top_rows
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.session import settings, get_shuffle_partitions
from linemill.sources.scratch import checkpoint, checkpoint_with_metrics

# Indexing turns each word into a row with its file path, about 20 times the size of the input text.
_INDEXED_BYTES_PER_TASK = 4 * 1024 * 1024
_MOST_INDEX_TASKS = 100_000
# Keep adjacent lines of a large file in one partition so partial aggregation merges repeated words.
_LINE_IDS_PER_RUN = 256


def tokenize(lines: DataFrame) -> DataFrame:
    """Return (line_id, pos, word) for every token of every line, including empty tokens."""
    tokens = lines.select("line_id", F.posexplode(pieces("line")).alias("pos", "word"))
    return tokens.withColumn("pos", F.col("pos") + 1)


def occurrences(
    lines: DataFrame, *kept: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Explode lines into one row per word, with the `kept` columns followed by `word`."""
    tokenizer = pieces if keep_empty else words
    selected = lines.select(*kept, "line")
    return selected.withColumn("word", F.explode(tokenizer("line"))).drop("line")


def word_counts(
    lines: DataFrame, *group_cols: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Return (word, cnt), optionally grouped by `group_cols`."""
    tokens = occurrences(lines, *group_cols, keep_empty=keep_empty)
    return tokens.groupBy(tokens.columns).agg(F.count("*").alias("cnt"))


def explode_document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Explode each document into one row per `line`."""
    return documents.select(F.explode(split_lines(text)).alias("line"))


def count_normalized_words(lines: DataFrame) -> DataFrame:
    """Return (word, cnt, n_files), ignoring case and punctuation."""
    tokens = lines.select(
        "file_path", F.explode(alphanumeric_tokens("line")).alias("run")
    )
    return tokens.groupBy(F.lower("run").alias("word")).agg(
        F.count("*").alias("cnt"), F.count_distinct("file_path").alias("n_files")
    )


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort (word, cnt) by descending frequency, adding `pos` and `running_cnt`."""
    sums = {"pos": F.lit(1), "running_cnt": F.col("cnt")}
    return scan_in_order(counts, _frequency_sort_keys(), ScanSpec(running_sums=sums))


def get_top_words_per_folder(
    lines: DataFrame, *, limit: int = 20, n_stop_words: int = 100
) -> DataFrame:
    """Return top words per folder as (folder, pos, word, cnt), excluding the overall top words."""
    counts = checkpoint(word_counts(lines, folder_of("file_path").alias("folder")))
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    stop_words = totals.orderBy(_frequency_sort_keys()).limit(n_stop_words)
    filtered_counts = counts.join(F.broadcast(stop_words), "word", "left_anti")
    top = top_rows(filtered_counts, _frequency_sort_keys(), limit, keys=["folder"])
    return top.select("folder", "pos", "word", "cnt")


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Return (first_word, second_word) for each pair of consecutive words in a line."""
    return lines.select(words("line").alias("words")).select(
        F.inline(word_bigrams("words"))
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return each bigram's `cnt` and its `share` of the bigrams with the same first word."""
    counts = (
        extract_bigrams(lines)
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("cnt"))
    )
    with_totals = with_group_total(counts, "first_word", F.sum("cnt").alias("total"))
    return with_totals.select(
        *counts.columns, (F.col("cnt") / F.col("total")).alias("share")
    )


def compute_word_centrality(lines: DataFrame, *, steps: int = 10) -> DataFrame:
    """Return (word, score) by running PageRank on the word adjacency graph."""
    return page_rank(extract_bigrams(lines).toDF("a", "b"), steps=steps).toDF(
        "word", "score"
    )


def inverted_index(lines: DataFrame, *, ids_per_row: int | None = None) -> DataFrame:
    """Build an index of (word, file_path, cnt, line_ids, n_files), sorted by word and file.

    Each row lists all lines of one file that contain the word. For very large files, set
    `ids_per_row` to split each posting list into one row per range of that many line ids.

    The input size is measured first to choose the number of tasks. The session's shuffle settings
    are overridden to match for the duration of the call.
    """
    n_tasks, large_file_hashes = _plan_index_partitions(lines)
    chunk_keys = [] if ids_per_row is None else [integer_divide("line_id", ids_per_row)]
    is_large = F.xxhash64("file_path").isin(large_file_hashes)
    # Partitioning by file lets each task build complete postings without another shuffle.
    postings = _build_postings(
        lines.where(~is_large).repartition(n_tasks, "file_path"), chunk_keys
    )
    if large_file_hashes:
        line_block = integer_divide("line_id", _LINE_IDS_PER_RUN)
        large_file_lines = lines.where(is_large).repartition(
            n_tasks, "file_path", line_block
        )
        postings = postings.union(_build_postings(large_file_lines, chunk_keys))

    n_files = F.count_distinct("file_path") if chunk_keys else F.count("*")
    with settings(lines.sparkSession, _build_index_conf(n_tasks)):
        index = with_group_total(postings, "word", n_files.alias("n_files"))
        return sort_rows(index, ["word", "file_path", F.get("line_ids", 0)])


def file_keywords(lines: DataFrame, *, limit: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF as (file_path, pos, word, cnt, n_files, weight).

    The weight is `cnt * ln(total files / n_files)`. Weights are rounded to six decimals for
    ranking, and ties are broken by word in ascending order.
    """
    counts = checkpoint(word_counts(lines, "file_path"))
    files_per_word = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    total_files = counts.agg(F.count_distinct("file_path")).scalar()
    weighted = lookup_join(counts, files_per_word, "word").withColumn(
        "weight", F.col("cnt") * F.log(total_files / F.col("n_files"))
    )
    top = top_rows(
        weighted, [F.round("weight", 6).desc(), "word"], limit, keys=["file_path"]
    )
    return top.select("file_path", "pos", "word", "cnt", "n_files", "weight")


def compare_periods(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return (word, earlier_cnt, later_cnt, ratio) for lines written before and since `cutoff`.

    The ratio is the word's relative frequency in the later period divided by that in the earlier
    one. It is null for words that occur in only one period.
    """
    is_earlier = F.col("is_earlier")
    earlier = F.col("earlier_cnt")
    later = F.col("later_cnt")
    counts = (
        occurrences(lines, is_before("file_time", cutoff).alias("is_earlier"))
        .groupBy("word")
        .agg(
            F.count_if(is_earlier).alias("earlier_cnt"),
            F.count_if(~is_earlier).alias("later_cnt"),
        )
    )
    growth = counts.agg(F.try_divide(F.sum(later), F.sum(earlier))).scalar()
    return counts.withColumn(
        "ratio", F.when((earlier > 0) & (later > 0), later / earlier / growth)
    )


def _plan_index_partitions(lines: DataFrame) -> tuple[int, list[int]]:
    """Return the index task count and the path hashes of files too large for one task.

    There are fewer such files than tasks. Both values affect only partitioning, never the result.
    """
    sizes = lines.groupBy(F.xxhash64("file_path").alias("code")).agg(
        F.sum(F.octet_length("line")).alias("n_bytes")
    )
    sizes, metrics = checkpoint_with_metrics(
        sizes, n_bytes=F.zeroifnull(F.sum("n_bytes"))
    )
    tasks_needed = min(
        math.ceil(metrics["n_bytes"] / _INDEXED_BYTES_PER_TASK), _MOST_INDEX_TASKS
    )
    n_tasks = max(tasks_needed, get_shuffle_partitions(lines.sparkSession))
    large_files = sizes.where(F.col("n_bytes") > metrics["n_bytes"] / n_tasks)
    return n_tasks, [row.code for row in large_files.collect()]


def _build_postings(lines: DataFrame, chunk_keys: list[Column]) -> DataFrame:
    return (
        occurrences(lines, "file_path", "line_id")
        .groupBy("word", "file_path", *chunk_keys)
        .agg(
            F.count("*").alias("cnt"),
            F.sort_array(F.collect_set("line_id")).alias("line_ids"),
        )
        .select("word", "file_path", "cnt", "line_ids")
    )


def _build_index_conf(n_tasks: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_INDEXED_BYTES_PER_TASK),
        # With this many groups, hash aggregation falls back to two sorts that each store the keys
        # twice. Sort-based aggregation stores each row only once.
        "spark.sql.execution.useObjectHashAggregateExec": "false",
    }


def _frequency_sort_keys() -> list[Column]:
    return [F.desc("cnt"), F.asc("word")]
