"""Tests for Hilbert curve ordering, tokenization and sequence packing."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastemill.llm import tokenizing
from tastemill.llm.hilbert import hilbert_keys
from tastemill.llm.packing import pack_documents, assemble_sequences
from tastemill.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_edge_case_rows,
)


def reference_token_ids(
    texts: list[str | None], tokenizer_path: str
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    encoder = Encoder(vocabulary_path(name))
    edge_cases = [*EDGE_CASE_TEXTS[1:], "e ́é ΟΔΟΣ   J̌<|ENDOFTEXT|> 's\u0085's"]
    batches = [[prose(1), *edge_cases], [""], [*edge_cases, prose(2), prose(1)]]
    actual = []
    for texts in batches:
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual += [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == reference_token_ids(sum(batches, []), vocabulary_path(name))


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rows = with_edge_case_rows([prose(i % 20, 30 * (i % 20)) for i in range(30)])
    chunks_df = pack_documents(
        make_documents_df(spark, rows), vocabulary_path(), length=256
    ).cache()
    unpacked, position = [], 0
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 256) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(chunk.tokens) // 2 <= 256 - chunk.offset
        if chunk.start == 0:
            unpacked.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(unpacked[-1][2])
        unpacked[-1][2].extend(np.frombuffer(chunk.tokens, "<u2").tolist())
        position += chunk.length

    token_ids = reference_token_ids([text for _, text in rows], vocabulary_path())
    expected = Counter(
        (doc_id, len(tokens) + 1, *tokens, 1)
        for (doc_id, _), tokens in zip(rows, token_ids)
    )
    assert (
        Counter((doc_id, count, *tokens) for doc_id, count, tokens in unpacked)
        == expected
    )
    stream = b"".join(
        row.tokens
        for row in assemble_sequences(chunks_df).orderBy("sequence_id").collect()
    )
    assert np.frombuffer(stream, "<u2").tolist() == [
        token for *_, tokens in unpacked for token in tokens
    ]
    chunks_df.unpersist()


def test_packing_clusters_documents_by_topic_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    topics = [prose(topic, 6).split() for topic in range(10)]
    docs_df = make_documents_df(
        spark, [(i, " ".join(rng.choice(topics[i % 10], 300))) for i in range(200)]
    )
    ordered_dfs = [
        pack_documents(docs_df.repartition(n), vocabulary_path())
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        for n in (1, 3)
    ]
    doc_ids, repartitioned_ids = (
        df.select("doc_id").toArrow()["doc_id"].to_numpy() for df in ordered_dfs
    )
    assert (doc_ids == repartitioned_ids).all() and np.mean(
        np.diff(doc_ids % 10) == 0
    ) > 0.7


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), vocabulary_path())
        ).collect()
        == []
    )
