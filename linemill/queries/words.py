"""Word-level queries over free text."""

from pyspark.sql import DataFrame, SparkSession

from linemill.plans.frequency_list import publish_frequency_list
from linemill.queries import sql_views as views
from linemill.queries.periods import MIDYEAR
from linemill.reports import words
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, overwrite_table


def tokenize_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each line into one row per word, with its position in the line."""
    return words.tokenize(read_table(spark, sf_dir, "text_lines"))


TOKENIZE_WORDS_SQL = f"""
    SELECT line_id, generate_subscripts(pieces, 1)::INT AS pos, unnest(pieces) AS word
    FROM (SELECT line_id, {views.LINE_TOKENS} AS pieces FROM text_lines)"""


def word_count_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in a table with one multiline document per row."""
    lines = words.explode_document_lines(read_table(spark, sf_dir, "documents"))
    return words.word_counts(lines, keep_empty=True)


WORD_COUNT_DOCUMENTS_SQL = rf"""
    WITH lines AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents)
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest({views.LINE_TOKENS}) AS word FROM lines) GROUP BY word"""


def word_count_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences and distinct files per word, ignoring case and punctuation."""
    return words.count_normalized_words(read_table(spark, sf_dir, "text_lines"))


# DuckDB lowercases per character, so handle the final sigma and dotted capital I first.
WORD_COUNT_NORMALIZED_SQL = r"""
    WITH runs AS (
        SELECT file_path, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS run
        FROM text_lines)
    SELECT run.regexp_replace('([\p{Lu}\p{Ll}]\p{Mn}*)Σ(\p{Mn}*($|[\p{Nd}\p{Lo}]))', '\1ς\2', 'g')
              .replace('İ', 'i' || chr(775)).lower() AS word,
           count(*) AS cnt, count(DISTINCT file_path) AS n_files
    FROM runs GROUP BY 1"""


def word_frequency_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with a running total of occurrences."""
    lines = read_table(spark, sf_dir, "text_lines")
    ranking = publish_frequency_list(
        lines, get_output_path(spark, "word_frequency_ranking")
    )
    return ranking.select("word", "cnt", "pos", "running_cnt")


WORD_FREQUENCY_RANKING_SQL = f"""
    SELECT word, cnt, row_number() OVER by_count AS pos,
           (sum(cnt) OVER by_count)::BIGINT AS running_cnt
    FROM (SELECT word, count(*) AS cnt FROM {views.WORDS} GROUP BY word)
    WINDOW by_count AS (ORDER BY cnt DESC, word)"""


def top_words_per_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each folder's 20 most frequent words, excluding the global top 100 as stop words."""
    return words.get_top_words_per_folder(read_table(spark, sf_dir, "text_lines"))


TOP_WORDS_PER_FOLDER_SQL = f"""
    WITH stop AS (SELECT word FROM {views.WORDS} GROUP BY 1 ORDER BY count(*) DESC, word LIMIT 100)
    SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, word))::INT AS pos,
           word, cnt
    FROM (SELECT folder, word, count(*) AS cnt
          FROM {views.WORDS} ANTI JOIN stop USING (word) GROUP BY ALL)
    QUALIFY pos <= 20"""


def word_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bigrams and compute the probability of the second word given the first."""
    return words.count_bigrams(read_table(spark, sf_dir, "text_lines"))


WORD_PAIR_COUNTS_SQL = f"""
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY first_word) AS share
    FROM (SELECT first_word, second_word, count(*) AS cnt FROM {views.WORD_PAIRS} GROUP BY ALL)"""


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an inverted index mapping each word to its files and lines, sorted by word."""
    index = words.inverted_index(read_table(spark, sf_dir, "text_lines"))
    return overwrite_table(index, get_output_path(spark, "inverted_index"))


INVERTED_INDEX_SQL = f"""
    SELECT word, file_path, count(*) AS cnt, list_sort(list(DISTINCT line_id)) AS line_ids,
           count(*) OVER (PARTITION BY word) AS n_files
    FROM {views.WORDS} GROUP BY word, file_path"""


def file_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five keywords per file by TF-IDF."""
    return words.file_keywords(read_table(spark, sf_dir, "text_lines"))


FILE_KEYWORDS_SQL = f"""
    WITH counts AS (
        SELECT file_path, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_files
        FROM {views.WORDS} GROUP BY file_path, word),
    weighted AS (
        SELECT *, cnt * ln((SELECT count(DISTINCT file_path) FROM counts) / n_files) AS weight
        FROM counts)
    SELECT file_path, (row_number() OVER by_weight)::INT AS pos, word, cnt, n_files, weight
    FROM weighted
    WINDOW by_weight AS (PARTITION BY file_path ORDER BY round(weight, 6) DESC, word)
    QUALIFY pos <= 5"""


def word_count_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare word frequencies between the first and second halves of the year."""
    return words.compare_periods(read_table(spark, sf_dir, "text_lines"), MIDYEAR)


WORD_COUNT_COMPARISON_SQL = f"""
    SELECT *, CASE WHEN earlier_cnt > 0 AND later_cnt > 0
                   THEN (later_cnt / sum(later_cnt) OVER ())
                        / (earlier_cnt / sum(earlier_cnt) OVER ()) END AS ratio
    FROM (SELECT word, count(*) FILTER (file_time < TIMESTAMPTZ '{MIDYEAR}') AS earlier_cnt,
                 count(*) - earlier_cnt AS later_cnt
          FROM {views.WORDS} GROUP BY word)"""


def word_graph_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute centrality in the word adjacency graph using ten PageRank iterations."""
    return words.compute_word_centrality(read_table(spark, sf_dir, "text_lines"))


WORD_GRAPH_RANK_SQL = f"""
    WITH RECURSIVE pairs AS (FROM {views.WORD_PAIRS} WHERE first_word <> second_word),
    edges AS MATERIALIZED (
        SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS part
        FROM (FROM pairs UNION ALL SELECT second_word, first_word FROM pairs) AS t(a, b)
        GROUP BY a, b),
    size AS MATERIALIZED (SELECT count(DISTINCT a) AS n FROM edges),
    scores(step, word, score) AS (
        SELECT DISTINCT 0, a, 1 / (FROM size) FROM edges
        UNION ALL
        SELECT step + 1, b, 0.15::DOUBLE / (FROM size) + 0.85 * sum(score * part)
        FROM scores JOIN edges ON word = a WHERE step < 10 GROUP BY step, b)
    SELECT word, score FROM scores WHERE step = 10"""
