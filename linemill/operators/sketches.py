"""Sketches and Bloom filters that approximate results which would otherwise need a large shuffle."""

import math
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.session import get_filter_limit
from linemill.sources.scratch import checkpoint

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# This many samples per level keep a quantile's rank error within about 0.1% of the row count.
_KLL_SIZE = 4096
# A frequent-items sketch that tracks n items overcounts by at most 3.5/n of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 128

_JOIN_SKETCH_ROWS = 5
_JOIN_SKETCH_WIDTH = 1 << 20
_DOMINANT_KEY_ONE_IN = 1000

_FILTER_BITS_PER_KEY = 11
_FILTER_WORDS_PER_KEY = 3
_FILTER_WORDS_PER_BLOCK = 64
_FILTER_BLOCK_BYTES = 8 * _FILTER_WORDS_PER_BLOCK + 64
_FILTER_SCHEMA = "n_blocks int, block int, bits array<bigint>"


def build_distinct_sketches(df: DataFrame, key: str, value: str) -> DataFrame:
    """Build a HyperLogLog sketch of each key's values, returning (key, n_values, sketch)."""
    return df.groupBy(key).agg(
        F.count(value).alias("n_values"),
        F.hll_sketch_agg(value, _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame, key: str) -> DataFrame:
    """Return (key, n_values, distinct_estimate) from sketches, plus a total row with a null key."""
    return sketches.rollup(key).agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_frequent_values(df: DataFrame, value: str, *, one_in: int = 1000) -> DataFrame:
    """Return (value, cnt_estimate, n_values) for values with a frequency of at least 1/`one_in`.

    There are no false negatives. Estimates never undercount, and overcount by less than half the
    threshold, so no value below half the threshold is reported.
    """
    max_items_tracked = F.lit(math.ceil(4 * _FREQUENT_ITEMS_ERROR * one_in))
    partial_sketches = _build_group_sketches(
        df,
        value,
        F.call_function("approx_top_k_accumulate", F.col(value), max_items_tracked),
    )
    merged_df = _merge_group_sketches(
        partial_sketches,
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in))
    return merged_df.select(
        F.inline(top_k).alias(value, "cnt_estimate"), "n_values"
    ).where(F.col("cnt_estimate") * one_in >= F.col("n_values"))


def estimate_quantiles(df: DataFrame, value: str, n_ranges: int) -> DataFrame:
    """Estimate the quantiles that split a bigint column into ranges with similar row counts.

    Return (cut_no, cut, n_values), where each cut point is a value from the input. Spark's
    `percentile_approx` works on doubles and would lose precision beyond 53 bits.
    """
    if n_ranges < 2:
        raise ValueError("cut points need at least two ranges")
    partial_sketches = _build_group_sketches(
        df, value, F.kll_sketch_agg_bigint(value, _KLL_SIZE)
    )
    merged_df = _merge_group_sketches(
        partial_sketches, F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    )
    ranks = F.lit([i / n_ranges for i in range(1, n_ranges)])
    quantiles = merged_df.select(
        F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)), "n_values"
    )
    return quantiles.select(
        (F.col("pos") + 1).alias("cut_no"), F.col("col").alias("cut"), "n_values"
    )


def estimate_join_size(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row (n_left, n_right, pairs_estimate) for an inner join that has not been run.

    Each input is read once into a sketch of fixed size: five rows of a million counters, to one of
    which a key adds 1 or -1 per row. Different keys cancel out in the product of two such rows, so
    the median product estimates the pairs (Cormode and Garofalakis, 2005). Its standard error is
    about a thousandth of the geometric mean of the two inputs' self-join sizes.

    A key that dominates `right` would multiply the noise in its counters. Such keys are noted while
    `right` is read, and `left` keeps all other keys out of their counters. So pass the more skewed
    input second.
    """
    key_hash = F.xxhash64(key).alias("code")
    n_rows = F.count("*").alias("n_rows")
    top_k_args = F.lit(_DOMINANT_KEY_ONE_IN), F.lit(8 * _DOMINANT_KEY_ONE_IN)
    top_k = F.call_function("approx_top_k", F.col("code"), *top_k_args).alias(
        "commonest"
    )
    left_observation = Observation()
    right_observation = Observation()
    right_sketch = _sum_sketch_counters(
        _build_sketch_updates(
            right.select(key_hash).observe(right_observation, n_rows, top_k)
        )
    )

    n_right = right_observation.get["n_rows"]
    frequent_items = right_observation.get["commonest"]
    heavy_hitters = [
        item
        for item, count in frequent_items
        if count * _DOMINANT_KEY_ONE_IN >= n_right
    ]
    heavy_hitters_df = left.sparkSession.createDataFrame(
        pa.table({"code": pa.array(heavy_hitters, pa.int64())})
    )
    reserved_counters = (
        _build_sketch_updates(heavy_hitters_df)
        .groupBy("row", "cell")
        .agg(F.collect_set("code").alias("owners"))
    )
    left_sketch = _sum_sketch_counters(
        _build_sketch_updates(left.select(key_hash).observe(left_observation, n_rows))
        .join(F.broadcast(reserved_counters), ["row", "cell"], "left")
        .where(F.isnull("owners") | F.array_contains("owners", F.col("code")))
    )

    inner_products = (
        left_sketch.join(
            right_sketch.withColumnRenamed("total", "other"), ["row", "cell"]
        )
        .groupBy("row")
        .agg(F.sum(F.col("total").cast("double") * F.col("other")).alias("pairs"))
    )
    return inner_products.agg(
        F.lit(left_observation.get["n_rows"]).cast("bigint").alias("n_left"),
        F.lit(n_right).cast("bigint").alias("n_right"),
        F.greatest(F.median("pairs"), F.lit(0)).cast("bigint").alias("pairs_estimate"),
    )


def _build_sketch_updates(key_hashes: DataFrame) -> DataFrame:
    """Expand each key hash into one counter update (code, row, cell, sign) per join sketch row."""
    exploded_df = key_hashes.withColumn(
        "row", F.explode(F.lit(list(range(_JOIN_SKETCH_ROWS))))
    )
    sign = F.when(F.xxhash64("row", "code") < 0, -1).otherwise(1)
    return exploded_df.withColumns(
        {"cell": hash_bucket(_JOIN_SKETCH_WIDTH, "row", "code"), "sign": sign}
    )


def _sum_sketch_counters(updates: DataFrame) -> DataFrame:
    """Sum updates into sparse counters (row, cell, total), always including cell 0 of each row."""
    sketch_rows = updates.sparkSession.range(_JOIN_SKETCH_ROWS, numPartitions=1)
    updates = updates.select("row", "cell", "sign").union(
        sketch_rows.selectExpr("int(id)", "0", "0")
    )
    return checkpoint(updates.groupBy("row", "cell").agg(F.sum("sign").alias("total")))


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the keys, using 11 bits per distinct key.

    The filter is a table of small blocks rather than a single bit array, so it is built in parallel
    and has no size limit. A key sets two bits in each of three 64-bit words of one block.
    """
    n_keys = df.agg(F.approx_count_distinct(key, 0.02)).first()[0]
    n_blocks = n_keys * _FILTER_BITS_PER_KEY // (64 * _FILTER_WORDS_PER_BLOCK) + 1
    probes = (
        F.struct(word.alias("word"), mask.alias("mask"))
        for word, mask in _bloom_probes(key)
    )
    masks_by_word = F.map_from_entries(F.collect_list(F.struct("word", "mask")))
    word_indices = F.sequence(F.lit(0), F.lit(_FILTER_WORDS_PER_BLOCK - 1))
    bits = F.transform(
        word_indices, lambda i: F.zeroifnull(F.try_element_at("set_words", i))
    )
    return (
        df.select(hash_bucket(n_blocks, key).alias("block"), F.inline(F.array(*probes)))
        .groupBy("block", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("block")
        .agg(masks_by_word.alias("set_words"))
        .select(F.lit(n_blocks).alias("n_blocks"), "block", bits.alias("bits"))
    )


def write_bloom_filter(df: DataFrame, key: str, folder: str) -> None:
    """Write the result of `build_bloom_filter` as Parquet, overwriting `folder`."""
    build_bloom_filter(df, key).write.mode("overwrite").parquet(folder)


def read_bloom_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Bloom filter written by `write_bloom_filter`."""
    return spark.read.schema(_FILTER_SCHEMA).parquet(folder)


def apply_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Keep the rows whose key passes the Bloom filter. The false positive rate is about 0.6%.

    The rows are never shuffled. A filter larger than the session's limit is broadcast one shard at
    a time, with one scan of `df` per shard.
    """
    n_blocks = bloom_filter.agg(F.max("n_blocks")).first()[0] or 1
    n_shards = math.ceil(
        n_blocks / max(get_filter_limit(df.sparkSession) // _FILTER_BLOCK_BYTES, 1)
    )
    blocks = bloom_filter.select(
        F.col("block").alias("_block"), F.col("bits").alias("_bits")
    )
    probe_df = df.withColumn("_block", hash_bucket(n_blocks, key))
    probe_hits = (
        F.get("_bits", word).bitwiseAND(mask) == mask
        for word, mask in _bloom_probes(key)
    )
    might_contain = reduce(and_, probe_hits)

    def apply_shard(shard: int) -> DataFrame:
        shard_blocks = blocks.where(F.col("_block") % n_shards == shard)
        return (
            probe_df.join(F.broadcast(shard_blocks), "_block")
            .where(might_contain)
            .select(df.columns)
        )

    shard_results = (checkpoint(apply_shard(shard)) for shard in range(1, n_shards))
    return reduce(DataFrame.union, shard_results, apply_shard(0))


def _bloom_probes(key: str) -> list[tuple[Column, Column]]:
    """Return a key's (word index, bit mask) probes within its block, all derived from one hash."""
    key_hash = F.xxhash64(F.xxhash64(key))

    def hash_slice(index: int) -> Column:
        return F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")

    def bit_mask(index: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), hash_slice(index))

    probe_offsets = range(0, 3 * _FILTER_WORDS_PER_KEY, 3)
    return [
        (hash_slice(i), bit_mask(i + 1).bitwiseOR(bit_mask(i + 2)))
        for i in probe_offsets
    ]


def _build_group_sketches(df: DataFrame, value: str, sketch_agg: Column) -> DataFrame:
    """Build a partial sketch per group of partitions, so no task merges every partition's sketch."""
    grouped_df = df.select(
        value, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
    )
    return grouped_df.groupBy("_group").agg(
        sketch_agg.alias("sketch"), F.count(value).alias("n_values")
    )


def _merge_group_sketches(partial_sketches: DataFrame, merge_agg: Column) -> DataFrame:
    """Merge partial sketches into a single row, or no rows if they are all empty."""
    non_empty = partial_sketches.where(F.col("n_values") > 0).groupBy(F.lit(True))
    return non_empty.agg(merge_agg.alias("sketch"), F.sum("n_values").alias("n_values"))
