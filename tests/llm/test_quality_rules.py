"""Tests for text metrics, the label model and quality filtering, using synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm.quality_rules import (
    RULES,
    Rule,
    drop_rejected,
    fit_label_model,
    evaluate_quality,
)
from tests.llm.helpers import (
    make_documents_df,
    sort_rows,
    prose,
    split_words,
    with_edge_case_rows,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_low_quality_text(seed: int) -> str:
    words = prose(seed).split()
    variants = [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 90,
    ]
    return variants[seed % 4]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\t", "# "], k=n)) for n in range(0, 120, 3)
    ]
    nine_words = "a b c d e f g h i "
    texts += [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\r\nx\n",
        nine_words * 2 + prose(1, 42),
        nine_words * 2 + prose(1, 41),
    ]
    rows = with_edge_case_rows([*texts, prose(2, 19), prose(2, 20)])
    actual = (
        evaluate_quality(make_documents_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.8, 0.7, 0.55])
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = spark.createDataFrame(pa.table({"votes": votes.tolist()}))
    model = fit_label_model(votes_df, 5, shrinkage=0)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    regularized = fit_label_model(votes_df, 5).accuracies
    assert (np.diff(regularized) < 0).all() and 0.55 < regularized[
        -1
    ] < 0.7 < 0.85 < regularized[0] < 0.95


def test_drops_only_low_quality_documents_despite_noisy_rule(spark):
    clean_rows = [(doc_id, prose(doc_id)) for doc_id in range(100)]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *((doc_id, make_low_quality_text(doc_id)) for doc_id in range(90, 120)),
            (None, None),
        ],
    )
    noisy_rule = Rule("careless", bad="word_chars % 2 = 0")
    filtered_df = drop_rejected(docs_df, [*RULES, noisy_rule])
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    evaluated_df = evaluate_quality(
        make_documents_df(spark, [(i, prose(i, 20 + 9 * i)) for i in range(40)])
    )
    assert evaluated_df.filter("kept").count() == 40


def test_handles_empty_input(spark):
    assert drop_rejected(make_documents_df(spark, [])).collect() == []
