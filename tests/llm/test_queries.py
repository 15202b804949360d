"""Test the predefined queries and the corpus pipeline on supplied, edge-case and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linemill.llm import queries
from linemill.llm.tables import SCHEMAS, read_corpus_table
from linemill.sources.tables import overwrite_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_fold,
    ids_to_bytes,
    plain_ids,
    run_sql,
    read_table_rows,
)
from tests.made_up import write_tables
from tests.support import get_data_folder, collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.packed_sequences: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.duplicate_classes: "doc_id:bigint,class_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


@pytest.fixture(scope="module")
def larger():
    """Return the folder of a supplied dataset large enough for model training."""
    return get_data_folder("sf0.01")


def test_empty_input_returns_no_rows_with_expected_schema(spark, supplied, tmp_path):
    tables = {name: pq.read_table(f"{supplied}/{name}.parquet")[:0] for name in SCHEMAS}
    folder = write_tables(tmp_path, tables)

    def check_query(query):
        result = query(spark, folder)
        assert result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )
        assert result.collect() == []

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(check_query, EXPECTED_SCHEMAS))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["overlap", "nearest"],
)
def test_queries_match_reference_sql_with_nulls_and_duplicates(
    spark, supplied, tmp_path, query, sql
):
    def add_edge_case_rows(table: pa.Table) -> pa.Table:
        rows = table[:3].to_pylist()
        rows += [{**row, name: None} for row, name in zip(rows, table.column_names)]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    tables = {
        name: add_edge_case_rows(pq.read_table(f"{supplied}/{name}.parquet"))
        for name in SCHEMAS
    }
    folder = write_tables(tmp_path, tables)
    assert Counter(collect_sorted_rows(query(spark, folder))) == Counter(
        run_sql(folder, sql)
    )


def test_packed_piece_checksums_match_reference(spark, supplied):
    texts = dict(read_table_rows(supplied, "documents", "doc_id", "text"))
    lengths = Counter()
    for piece in queries.packed_sequences(spark, supplied).collect():
        ids = [*plain_ids(queries.BYTE_TOKENIZER, texts[piece.doc_id]), 1]
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[piece.start :][: piece.length])
        )
        lengths[piece.doc_id, len(ids)] += piece.length
    assert len(lengths) == len(texts) and all(
        n_tokens == total for (_, n_tokens), total in lengths.items()
    )


def test_stored_token_checksums_match_reference(spark, supplied):
    rows = sorted(read_table_rows(supplied, "documents", "doc_id", "text"))
    ids = {
        doc_id: [*plain_ids(queries.WORD_TOKENIZER, text), 2] for doc_id, text in rows
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids_to_bytes(ids[doc_id])))
        for doc_id, start in zip(ids, starts)
    ]
    assert collect_sorted_rows(queries.stored_token_ids(spark, supplied)) == expected


def test_shards_are_balanced_and_colocate_duplicates(spark, larger):
    texts = dict(read_table_rows(larger, "documents", "doc_id", "text"))
    shard_sizes, group_sizes = Counter(), Counter()
    for doc in queries.balanced_shards(spark, larger).collect():
        content = texts[doc.doc_id].encode()
        assert (doc.size, doc.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shard_sizes[doc.shard] += doc.size
        group_sizes[content, doc.shard] += doc.size
    assert len(group_sizes) == len(set(texts.values())) and len(shard_sizes) == 40
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_toxicity_accuracy_on_held_out_texts(spark, larger):
    labels = dict(read_table_rows(larger, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, larger).collect()
    assert all(doc.held_out == (get_fold(doc.doc_id, 4) == 2) for doc in scored)
    test_docs = [doc for doc in scored if doc.held_out and doc.doc_id in labels]
    assert fmean(doc.predicted == labels[doc.doc_id] for doc in test_docs) >= 0.95


def test_language_id_accuracy_on_held_out_texts(spark, larger):
    languages = dict(read_table_rows(larger, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, larger).collect()
    assert all(doc.held_out == (get_fold(doc.doc_id, 3) == 1) for doc in predictions)
    assert (
        fmean(
            doc.lang_pred == languages[doc.doc_id]
            for doc in predictions
            if doc.held_out
        )
        >= 0.99
    )


def test_language_model_outperforms_unigram_on_held_out_texts(spark, larger):
    scored = queries.language_model_scores(spark, larger).collect()
    assert all(doc.held_out == (get_fold(doc.doc_id, 7) == 2) for doc in scored)
    assert scored[0].train_tokens == sum(
        doc.n_tokens for doc in scored if not doc.held_out
    )
    assert fmean(doc.score > doc.base_score for doc in scored if doc.held_out) >= 0.95


def test_each_filter_stage_drops_its_injected_document(spark, larger, tmp_path):
    texts = dict(read_table_rows(larger, "documents", "doc_id", "text"))
    labels = read_table_rows(larger, "labels", "doc_id", "toxic")
    clean_words = next(
        texts[doc_id]
        for doc_id, toxic in labels
        if not toxic and len(texts[doc_id]) > 3000
    ).split()
    [(benchmark_text,), *_] = read_table_rows(larger, "benchmark", "text")
    # Synthetic documents based on the supplied texts: one for each filter to drop, and one to keep.
    valid_text = " ".join(reversed(clean_words))
    injected_rows = {
        "toxicity": (5001, "you stupid worthless idiot"),
        "language_id": (5002, "qzxj wvkq jxzq kqwv"),
        "near_dedup": (5003, f"{valid_text} more"),
        "decontamination": (5004, " ".join([*clean_words[::2], benchmark_text])),
    }
    edge_case_rows = [
        (doc_id if doc_id is None else 6000 + doc_id % 100, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    extra_docs = documents(
        spark, [(5000, valid_text), *injected_rows.values(), *edge_case_rows]
    )
    docs = read_corpus_table(spark, larger, "documents").unionByName(extra_docs, True)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    tracked_ids = {5000, *(doc_id for doc_id, _ in injected_rows.values())}
    for name, stage in filter_stages:
        input_docs, docs = docs, overwrite_table(
            stage(spark, docs, larger), str(tmp_path / name)
        )
        output_ids = {doc.doc_id for doc in docs.select("doc_id").collect()}
        assert (
            docs.dtypes == input_docs.dtypes and docs.count() > 0.8 * input_docs.count()
        )
        assert tracked_ids - output_ids == {injected_rows[name][0]}
        tracked_ids &= output_ids
    assert {
        piece.doc_id for piece in pack(spark, docs, larger).select("doc_id").collect()
    } == output_ids
