"""Tests that sequence packing emits every token exactly once, in order, using minimum-cost splits."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import group_by_key
from tidetable.llm.jobs import TOKENIZER_FILE
from tidetable.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from tidetable.llm.vocabulary import (
    ID_TYPE,
    read_tokenizer_json,
    resolve_tokenizer_file,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_file(TOKENIZER_FILE)


def assert_packed(chunks, texts, tokenizer, window):
    chunks = sorted(
        chunks.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == np.concatenate(encoded).astype(ID_TYPE).tobytes()
    )
    assert all(chunk.doc_tokens == len(encoded[chunk.doc_id]) for chunk in chunks)
    for key_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        for group in group_by_key(chunks, lambda chunk: chunk[key_col]).values():
            ends = np.cumsum([len(chunk.ids) // 4 for chunk in group])
            assert [
                chunk[offset_col] + chunk.length for chunk in group
            ] == ends.tolist()
    assert max(chunk.offset + chunk.length for chunk in chunks) <= window
    return chunks


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_brute_force_minimum(seed):
    rng, window = random.Random(seed), 10
    offsets = np.cumsum([0, *rng.choices(range(1, 8), k=9)]).tolist()
    penalties = {offset: rng.choice([0, 3, 12]) for offset in offsets}

    def cost(splits):
        lengths = [end - start for start, end in pairwise(splits)]
        padding = sum(window - length for length in lengths)
        return (
            padding + sum(map(penalties.get, splits))
            if max(lengths) <= window
            else np.inf
        )

    all_splits = (
        [0, *inner, offsets[-1]]
        for size in range(9)
        for inner in combinations(offsets[1:-1], size)
    )
    assert cost(find_optimal_splits(offsets, list(penalties.values()), window)) == min(
        map(cost, all_splits)
    )


@pytest.mark.parametrize("parse_special", [False, True])
def test_handles_edge_cases(spark, path, parse_special):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = not parse_special
    packed_df = pack_documents(
        documents(spark, with_edge_case_ids(EDGE_CASE_TEXTS)),
        path,
        parse_special=parse_special,
    )
    assert_packed(packed_df, EDGE_CASE_TEXTS, tokenizer, 1024)


def test_multiple_runs_pack_densely_and_prefer_sentence_boundaries(spark, path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(path))
    texts = [generate_prose(rng, rng.randint(1, 40)) for _ in range(400)]
    docs = documents(spark, enumerate(texts))
    packed_df = pack_documents(docs, path, window=512, docs_per_run=100)
    chunks = assert_packed(packed_df, texts, tokenizer, 512)
    assert_rows(
        pack_documents(docs.repartition(5), path, window=512, docs_per_run=100),
        packed_df,
    )

    non_final_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length < chunk.doc_tokens
    ]
    last_chars = [
        tokenizer.decode(np.frombuffer(chunk.ids, ID_TYPE).tolist())[-1]
        for chunk in non_final_chunks
    ]
    assert sum(char in ".\n" for char in last_chars) > 0.95 * len(non_final_chunks)

    sequences = sorted(collect_rows(build_padded_sequences(packed_df, window=512)))
    assert {len(ids) for _, ids, _ in sequences} == {4 * 512}
    assert b"".join(ids[: 4 * length] for _, ids, length in sequences) == b"".join(
        chunk.ids for chunk in chunks
    )
    assert sum(length for *_, length in sequences) > 0.96 * 512 * len(sequences)


def test_empty_input(spark, path):
    assert_rows(pack_documents(documents(spark, []), path), [])


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer_json(resolve_tokenizer_file("word_bpe_49k.json"))
