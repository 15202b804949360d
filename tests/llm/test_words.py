"""Tests for the vectorized helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from linemill.llm import packed, tokenizing
from linemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linemill.llm.tasks import rebatch_by_text_bytes
from linemill.llm.tokenizing import Encoder, tokenizer_path
from linemill.llm.words import Words
from tests.llm.support import plain_ids, generate_text

EDGE_CASE_CHARS = "abAZ09 \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_CHARS += ".,!'stéÀ\u0301Σİ中\U0001f600\0"
TEXTS = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=40) | st.text(max_size=30), max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    pattern = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")
    expected = [match for text in texts for match in pattern.finditer(text)]
    words = Words(pa.array(texts, pa.string()))
    indices = np.arange(len(words))
    spellings = words.spellings(indices).to_pylist()
    assert spellings == [match[0].encode().lower() for match in expected]
    assert words.counts.tolist() == [len(pattern.findall(text)) for text in texts]
    assert list(zip(*words.char_spans(indices, indices).values())) == [
        m.span() for m in expected
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(spellings)) == len(set(zip(hashes, spellings)))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_PIECES", 300)
    encoder = Encoder.from_file(tokenizer_path(name))

    @given(TEXTS)
    @settings(deadline=None, max_examples=400)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string())).with_end_ids(1)
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]
        assert actual == [[*plain_ids(name, text), 1] for text in texts]

    assert_ids_match()


def test_rejects_tokenizer_incompatible_with_whitespace_splitting():
    tokenizer = Tokenizer(models.BPE({"_": 0}, []))
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="beyond the next white space"):
        Encoder(tokenizer.to_str())


@pytest.mark.parametrize("values", [[], [0, 70_000], [-1, 2**62], [0.5, -1e300]])
def test_packed_array_round_trip(values):
    array = np.array(values)
    assert packed.unpack(pa.scalar(packed.pack(array)), array.dtype).tolist() == values


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": [generate_text(n % 50, n) for n in range(300)]})
    sizes = [
        [len(b) for b in rebatch_by_text_bytes(table.to_batches(n), 2000)]
        for n in (1, 7, 300)
    ]
    assert sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 300
