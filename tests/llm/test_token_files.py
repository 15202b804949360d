"""Round-trip tests for token files, covering full reads and random access."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from linemill.errors import CorruptInputError, OutputOverlapError
from linemill.llm import addressable_codes as codes
from linemill.llm.queries import WORD_TOKENIZER
from linemill.llm.token_files import (
    TokenFile,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from linemill.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    ids_to_bytes,
    sort_by_id,
    plain_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


def write(spark, rows, output_dir, **options):
    docs = documents(spark, rows)
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return write_token_files(docs, tokenizer, str(output_dir), end_id=2, **options)


@pytest.mark.parametrize("n_numbers, n_bits", [(1, 1), (64, 9), (65, 8), (200_000, 32)])
def test_addressable_codes_support_random_access(n_numbers, n_bits):
    rng = np.random.default_rng(0)
    numbers = (2 ** rng.uniform(0, n_bits, n_numbers) - 1).astype(np.uint32)
    levels = codes.encode(numbers)
    positions = rng.permutation(n_numbers)
    assert np.array_equal(codes.decode(levels), numbers)
    assert np.array_equal(codes.decode_at(levels, positions), numbers[positions])


def test_corpus_round_trip(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n * 7 % 300, n)) for n in range(200)
    ]
    index = write(
        spark, rows, tmp_path, range_bytes=100_000, file_tokens=10_000
    ).collect()
    stored_docs = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda doc: doc.start
    )

    expected = [
        (n, ids_to_bytes([*plain_ids(WORD_TOKENIZER, t), 2]))
        for n, t in sort_by_id(rows)
    ]
    assert [doc.doc_id for doc in stored_docs] == [doc_id for doc_id, _ in expected]
    assert Counter((doc.doc_id, bytes(doc.ids)) for doc in stored_docs) == Counter(
        expected
    )
    *starts, total = accumulate((doc.n_tokens for doc in stored_docs), initial=0)
    assert [doc.start for doc in stored_docs] == starts

    ids = np.frombuffer(b"".join(doc.ids for doc in stored_docs), "<u4")
    files = [
        TokenFile.parse(path.read_bytes()) for path in sorted(tmp_path.glob("*.dac"))
    ]
    assert len(files) == len(index) > 5
    assert np.array_equal(np.concatenate([file.ids() for file in files]), ids)
    assert sum(file.n_bytes for file in index) < 1.5 * total

    positions = [None, -1, 0, 0, total - 1, total, *range(5, total, 9973)]
    tokens_df = read_tokens_at(
        spark.createDataFrame(pa.table({"position": positions})), str(tmp_path)
    )
    assert collect_sorted_rows(tokens_df) == [
        (n, ids[n]) for n in sorted(set(positions) - {None, -1, total})
    ]


def test_empty_input_writes_empty_index_and_rejects_overwrite(spark, tmp_path):
    assert write(spark, [], tmp_path).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(OutputOverlapError):
        write(spark, [(1, "text")], tmp_path)


@pytest.mark.parametrize("kept", [slice(8, None), slice(-8), slice(-1), slice(0)])
def test_rejects_truncated_file(kept):
    content = TokenFile.of(
        pa.array([1]), np.array([3]), np.arange(3, dtype=np.uint32)
    ).to_bytes()
    with pytest.raises(CorruptInputError):
        TokenFile.parse(content[kept])
