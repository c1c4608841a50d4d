"""Test that byte-level BPE matches tiktoken's token IDs and decodes back to the original bytes."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_edge_case_ids
from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    merge_bytes,
)
from tidetable.llm.jobs import RANKS_FILE
from tidetable.llm.vocabulary import (
    ID_TYPE,
    SPLIT_PATTERN,
    read_ranks,
    resolve_tokenizer_file,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aeht' 1\n"),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tied_ranks_merge_leftmost_pair_first():
    assert merge_bytes(b"aaab", {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}) == [2, 3]


def test_edge_cases(spark, codec, expected_ids):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    encoded = encode_documents(documents(spark, rows), codec)
    assert_rows(
        encoded,
        [
            (doc_id, len(expected_ids(text)) // 4, expected_ids(text))
            for doc_id, text in rows
        ],
    )
    assert_rows(
        decode_documents(encoded, codec),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )


def test_empty_input_and_null_token_ids(spark, codec):
    assert_rows(encode_documents(documents(spark, []), codec, round_trip=True), [])
    assert_rows(
        decode_documents(frame(spark, "doc_id long, ids binary", [(1, None)]), codec),
        [(1, b"")],
    )


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        codec.decode(pa.array([np.array([10**6], ID_TYPE).tobytes()]))
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
