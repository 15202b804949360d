"""Predefined queries that run each operator with production settings on a directory of tables.

Each query takes (spark, sf_dir). Where an operator returns token ids, the query returns their
checksum. Models are trained with one fold of the documents excluded and flagged as `held_out`, so
the results also show how well each model performs on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.decontamination import find_contamination
from linemill.llm.language import fit_language_filters, identify_languages
from linemill.llm.near_duplicates import cluster_near_duplicates
from linemill.llm.packing import pack_documents
from linemill.llm.pitman_yor import fit_language_model, score_texts
from linemill.llm.sharding import assign_shards
from linemill.llm.tables import in_fold, read_corpus_table
from linemill.llm.token_files import read_token_files, write_token_files
from linemill.llm.tokenizing import tokenizer_path
from linemill.llm.top_k import quantize, top_inner_products
from linemill.llm.toxicity import fit_toxicity, score_toxicity
from linemill.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
TOXICITY_THRESHOLD = 0.3

_N_SHARDS = 40
_RECORD_OVERHEAD = 16


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram match with a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place:place + size - 1] AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS _(place)
    WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT row_no, unnest(list_transform(range(1, len(words) - size + 2),
        lambda place: {'place': place, 'passage': words[place:place + size - 1]}), max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE item_id IS NULL
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE item_id IS NULL
"""


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    chunks = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=BYTE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th id, with vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id, q.vector
           ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id)::INTEGER AS rank,
       c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4).alias("held_out")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "toxic_spans")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model fit on the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7).alias("held_out")
    model = fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(docs).select("doc_id", "class_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and the fraction of its n-grams that match it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3).alias("held_out")
    predictions = identify_languages(docs, fit_language_filters(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(content).alias("text_crc32"),
        # A hash collision is harmless: the colliding texts just share a shard.
        F.xxhash64(content).alias("text_hash"),
    )
    sharded = assign_shards(
        records, _N_SHARDS, group=F.col("text_hash"), size=F.col("size")
    )
    policy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", policy, "shard", "slot", grown_shard
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and summarize each document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = new_scratch_path(spark, "tokens")
    write_token_files(docs, tokenizer_path(WORD_TOKENIZER), folder, end_id=WORD_END_ID)
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
