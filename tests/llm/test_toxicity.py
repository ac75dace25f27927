"""Tests for the conditional random field (CRF) and toxicity scoring, using made-up toxic words."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import crf, toxicity
from tests.llm.helpers import make_documents_df, prose, table, with_edge_case_rows

TOXIC_WORDS = ["grxblat", "grxblip", "Snörkq", "qwzzt"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


@pytest.mark.parametrize("cohesion", [-1.5, 0.0, 2.0])
def test_forward_backward_matches_enumeration(cohesion):
    lengths = [1, 7, 2, 9, 1, 8] * 4
    sequence_scores = [
        np.random.default_rng(seed).normal(0, 2, n) for seed, n in enumerate(lengths)
    ]
    marginals, expected_pairs, log_z = [], 0.0, 0.0
    for scores in sequence_scores:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + cohesion * adjacent_pairs)
        marginals.extend(weights @ tags / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()
        log_z += np.log(weights.sum())
    is_sequence_start = np.concatenate([np.arange(n) == 0 for n in lengths])
    actual = crf.forward_backward(
        np.concatenate(sequence_scores), is_sequence_start, cohesion
    )
    assert actual[0] == pytest.approx(marginals) and actual[1:] == pytest.approx(
        (expected_pairs, log_z)
    )


def test_crf_tags_depend_on_adjacent_tokens(spark):
    examples = [
        ("you absolute grxblat", [(4, 20)]),
        ("an absolute delight", []),
        ("so grxblat", [(3, 10)]),
    ]
    rows = [(doc_id, *examples[doc_id % 3]) for doc_id in range(90)] + [
        (90, None, None)
    ]
    schema = "doc_id long, text string, spans array<struct<start: long, end: long>>"
    crf_model = toxicity.train_crf(spark.createDataFrame(rows, schema))
    docs_df = make_documents_df(
        spark, [(0, "an Absolute grxblat!"), (1, "you absolute delight")]
    )
    assert crf_model.cohesion > 0
    spans = dict(toxicity.tag(docs_df, crf_model).select("doc_id", "spans").collect())
    assert spans == {0: [(3, 19)], 1: []}


def test_scores_held_out_documents_and_locates_toxic_spans(spark):
    texts = [make_toxic_text(i) if i % 6 == 2 else prose(i, 60) for i in range(360)]
    duplicated_text = make_toxic_text(999) + " harmlessness"
    texts += [f"{duplicated_text} {n}" for n in range(40)]
    texts += ["😀 é, SNÖRKQ!", f"{prose(998, 20_000)} qwzzt", "such harmlessness"]
    rows = with_edge_case_rows(texts)
    labels = [
        (doc_id, int(doc_id % 6 == 2 or doc_id >= 360))
        for doc_id in [*range(2, 240), *range(360, 400)]
    ]
    labels_df = make_labels_df(
        spark, [*labels, labels[0], (2, 0), (None, 1), (240, None)]
    )
    docs_df = make_documents_df(spark, rows)
    predictions = toxicity.score(docs_df, toxicity.train(docs_df, labels_df)).collect()

    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    toxic_ids = {*range(2, 360, 6), *range(360, 402)}
    assert {row.doc_id for row in predictions if row.score >= 0.5} == toxic_ids
    spans = {row.doc_id: row.spans for row in predictions}
    assert spans[400] == [(5, 11)] and spans[401] == [
        (len(texts[401]) - 5, len(texts[401]))
    ]


def test_handles_empty_labels_and_documents(spark):
    model = toxicity.train(make_documents_df(spark, []), make_labels_df(spark, []))
    assert toxicity.score(make_documents_df(spark, [(1, None)]), model).collect() == [
        (1, 0.5, [])
    ]
    assert toxicity.score(make_documents_df(spark, []), model).collect() == []
