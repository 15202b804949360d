"""Cluster exact and near-duplicate documents.

Identical texts are deduplicated by digest. Locality-sensitive hashing (LSH) over bands of
BagMinHash signatures puts similar texts in the same bucket, where the overlap of their shingle
multisets is verified exactly. A task emits one edge per text rather than every matching pair;
clusters are the connected components of the resulting graph.

Large buckets are split into blocks, which are first searched independently. Blocks differ between
bands, so this pass alone connects a group of near duplicates. The large buckets are then merged by
dominant cluster. Each text still outside that cluster is compared with all texts in those buckets,
unless it provably shares too few shingles to match any. As a result, bucket sizes are not capped
and no match within a bucket is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.llm import arrays, bag_minhash
from linemill.llm.shingles import Shingles
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    map_sorted_groups,
    sanitized_text,
    with_batch_results,
)
from linemill.operators.aggregates import with_group_total
from linemill.operators.graphs import component_roots
from linemill.operators.joins import Lookup, lookup_join, semi_join
from linemill.session import get_shuffle_partitions
from linemill.sources.scratch import ScratchTable, checkpoint


@dataclass(frozen=True)
class MatchConfig:
    """Settings for near-duplicate matching.

    Two texts match if the weighted Jaccard similarity of their shingles is at least `threshold`.
    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** n_bands:
    three in a million at 0.8 and less than one in a trillion at 0.9. A block holds about
    `block_texts` texts or `block_shingles` shingles; these two affect performance, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_texts: int = 512
    block_shingles: int = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, class_id, class_size) per row; `class_id` is the cluster's lowest `doc_id`.

    Words are compared ignoring case and ASCII punctuation. A text shorter than a shingle matches
    only texts with the same words, and a text with no words matches only exact duplicates. Null
    text is treated as empty. Duplicate rows count as ordinary duplicates. A cluster whose ids are
    all null has a null `class_id`. Other columns are ignored.
    """
    doc_digests, members = _cluster_documents(docs, matching)
    return members.join(doc_digests, "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the lowest `doc_id`, preserving all columns."""
    _, members = _cluster_documents(docs, matching)
    rows = members.join(
        docs.select("doc_id", _text_digest(), F.struct("*").alias("row")), "left"
    )
    singletons = rows.where(F.isnull("class_size"))
    representatives = rows.where(
        F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    return singletons.union(representatives.dropDuplicates(["digest"])).select("row.*")


def _cluster_documents(
    docs: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, Lookup]:
    """Return all (doc_id, digest) rows and a lookup of (class_id, class_size, leads) by digest.

    The lookup excludes singleton clusters.
    """
    texts = docs.select("doc_id", sanitized_text(), _text_digest())
    schema = "size bigint, buckets array<bigint>"
    bucketed = with_batch_results(
        texts, partial(_compute_lsh_buckets, matching), schema, slice_bytes=MIB // 8
    )
    signatures = ScratchTable(bucketed.drop("text"), "signatures").rows
    roots = _find_cluster_roots(
        signatures.drop("doc_id").distinct(), texts.select("digest", "text"), matching
    )

    digest_counts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    with_roots = checkpoint(_with_root(digest_counts, roots))
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    clusters = with_roots.groupBy("root").agg(
        representative.alias("leader"), F.sum("n").alias("class_size")
    )
    members = lookup_join(
        with_roots, clusters.where(F.col("class_size") > 1), "root"
    ).select(
        "digest",
        F.col("leader.doc_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("leader.digest")).alias("leads"),
    )
    return signatures.select("doc_id", "digest"), Lookup(members, "digest")


def _find_cluster_roots(
    signatures: DataFrame, texts: DataFrame, matching: MatchConfig
) -> Lookup:
    """Return (digest, root) for each distinct text connected to one with a lower digest."""
    assignments = checkpoint(_assign_bucket_blocks(signatures, matching))
    candidates = ScratchTable(
        semi_join(texts, assignments, "digest").distinct(), "candidates"
    )

    def build_root_lookup(edges: DataFrame) -> Lookup:
        return Lookup(component_roots(edges).toDF("digest", "root"), "digest")

    tile_id = F.xxhash64("bucket", "block").alias("tile")
    blocks = assignments.select("digest", tile_id, F.lit(True).alias("seeks"))
    roots = build_root_lookup(_find_similarity_links(blocks, candidates.rows, matching))

    large_buckets = assignments.where(F.col("n_blocks") > 1)
    if not large_buckets.isEmpty():
        sizes = large_buckets.select("digest", "size").distinct()
        eligible = _filter_by_shingle_overlap(
            lookup_join(candidates.rows, sizes, "digest"), matching
        )
        tiles = _build_minority_tiles(
            _find_dominant_cluster_candidates(
                _with_root(large_buckets, roots), eligible, matching.threshold
            )
        )
        roots = build_root_lookup(
            _find_similarity_links(tiles, candidates.rows, matching).union(roots.rows)
        )
    candidates.delete()
    return roots


def _assign_bucket_blocks(signatures: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return (bucket, digest, size, load, n_blocks, block) for buckets with more than one text.

    `load` is the fraction of a block that a text occupies. Buckets containing the same texts are
    deduplicated.
    """
    shingle_load = F.col("size") / matching.block_shingles
    load = F.greatest(shingle_load, F.lit(1 / matching.block_texts))
    bucket = F.explode("buckets").alias("bucket")
    entries = signatures.select(bucket, "digest", "size", load.alias("load"))
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("n_texts"),
            F.bit_xor(F.xxhash64("digest")).alias("content"),
            F.sum("load").alias("load"),
        )
        .where(F.col("n_texts") > 1)
        .groupBy("n_texts", "content")
        .agg(F.min("bucket").alias("bucket"), F.ceil(F.max("load")).alias("n_blocks"))
    )
    assignments = lookup_join(entries, buckets.select("bucket", "n_blocks"), "bucket")
    return assignments.withColumn(
        "block", hash_bucket(F.col("n_blocks"), "digest", "bucket")
    )


def _find_dominant_cluster_candidates(
    assignments: DataFrame, eligible: DataFrame, threshold: float
) -> DataFrame:
    """Return (main, digest, root, load) for `eligible` texts, once per dominant cluster (`main`).

    Buckets with the same dominant cluster form one group. A text is pruned if its similarity upper
    bound against the shortest text in the group is below `threshold`.
    """
    cluster_sizes = assignments.groupBy("bucket", "root").count()
    dominant_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    members = lookup_join(assignments, dominant_clusters, "bucket").select(
        "main", "digest", "root", "load"
    )
    members = members.distinct().join(eligible, "digest")
    with_min_size = with_group_total(members, "main", F.min("size").alias("shortest"))
    max_similarity = F.col("shared") / (
        F.col("size") + F.col("shortest") - F.col("shared")
    )
    return with_min_size.where(max_similarity >= threshold)


def _build_minority_tiles(candidates: DataFrame) -> DataFrame:
    """Return (digest, tile, seeks), pairing each block of a group with each of its minority blocks.

    Minority blocks hold the texts outside the group's dominant cluster.
    """
    is_minority = F.col("root") != F.col("main")
    block_counts = candidates.groupBy("main").agg(
        F.ceil(F.sum("load")).alias("n_blocks"),
        F.ceil(F.sum(F.when(is_minority, F.col("load")))).alias("n_stray_blocks"),
    )
    members = lookup_join(
        candidates, block_counts.where(F.col("n_stray_blocks") > 0), "main"
    )

    def replicate_to_tiles(
        rows: DataFrame, hash_col: str, explode_col: str, is_probe: bool
    ) -> DataFrame:
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{explode_col}s").cast("int") - 1)
        )
        rows = rows.withColumns(
            {
                hash_col: hash_bucket(F.col(f"n_{hash_col}s"), "digest"),
                explode_col: other_blocks,
            }
        )
        tile_id = F.xxhash64("main", "block", "stray_block")
        return rows.select(
            "digest", tile_id.alias("tile"), F.lit(is_probe).alias("seeks")
        )

    probes = replicate_to_tiles(
        members.where(is_minority), "stray_block", "block", is_probe=True
    )
    return probes.union(
        replicate_to_tiles(members, "block", "stray_block", is_probe=False)
    )


def _filter_by_shingle_overlap(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return (digest, size, shared) for texts whose shared shingle fraction reaches `threshold`.

    A shingle is shared if it occurs in another text. Texts below the threshold cannot match any
    other, so this prunes texts that collide only because of common boilerplate.
    """

    def extract_shingles(batch: pa.Array) -> Columns:
        shingles = Shingles.of(batch, matching.shingle_words)
        values = shingles.occurrences().view(np.int64)
        return {"shingles": pa.ListArray.from_arrays(shingles.offsets, values)}

    with_shingles = with_batch_results(
        texts, extract_shingles, "shingles array<bigint>"
    )
    unique_shingle_counts = (
        with_shingles.select("digest", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_owners"), F.min("digest").alias("digest"))
        .where(F.col("n_owners") == 1)
        .groupBy("digest")
        .count()
    )
    return (
        texts.join(unique_shingle_counts, "digest", "left")
        .select(
            "digest", "size", (F.col("size") - F.zeroifnull("count")).alias("shared")
        )
        .where(F.col("shared") / F.col("size") >= matching.threshold)
    )


def _find_similarity_links(
    tiles: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return edges (a, b) connecting each probe text (`seeks`) to its matches in the same tile."""
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    rows = tiles.join(texts, "digest").repartition(n_partitions, "tile")
    sorted_rows = rows.sortWithinPartitions("tile", "digest")
    edges = map_sorted_groups(
        sorted_rows, "tile", partial(_link_tile, matching), "a binary, b binary"
    )
    return ScratchTable(edges, "links").rows


def _link_tile(matching: MatchConfig, _: int, batches: Batches) -> Iterator[Columns]:
    tile = pa.concat_batches(list(batches))
    probe_indices = np.flatnonzero(tile["seeks"])
    similarities = Shingles.of(tile["text"], matching.shingle_words).similarities(
        probe_indices
    )
    adjacency = np.eye(len(tile), dtype=bool)
    adjacency[probe_indices] |= similarities >= matching.threshold
    adjacency |= adjacency.T

    indices = labels = np.arange(len(tile), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, len(tile)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    non_roots = np.flatnonzero(labels < indices)
    if len(non_roots):
        yield {
            "a": tile["digest"].take(non_roots),
            "b": tile["digest"].take(labels[non_roots]),
        }


def _compute_lsh_buckets(matching: MatchConfig, texts: pa.Array) -> Columns:
    shingles = Shingles.of(texts, matching.shingle_words)
    n_hashes = matching.n_bands * matching.band_size
    signatures = bag_minhash.signatures(*shingles.bags(), n_hashes).view(np.uint64)
    salted = arrays.mix64(
        signatures + np.arange(n_hashes, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    buckets = salted.reshape(-1, matching.band_size).sum(axis=1).view(np.int64)
    offsets = np.arange(len(texts) + 1) * matching.n_bands
    return {
        "size": shingles.counts,
        "buckets": pa.ListArray.from_arrays(offsets, buckets),
    }


def _with_root(rows: DataFrame, roots: Lookup) -> DataFrame:
    return roots.join(rows, "left").withColumn("root", F.coalesce("root", "digest"))


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32)).alias("digest")
