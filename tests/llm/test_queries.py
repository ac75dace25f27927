"""Check corpus queries and the pipeline on the provided tables against plain Python references."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastemill.llm import queries
from tastemill.llm.corpus import read_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.test_ngrams import ReferenceNgramModel
from tests.llm.test_quality_rules import METRIC_COLUMNS, reference_counts
from tests.llm.test_simhash import expected_components


@pytest.fixture(scope="module")
def column(given_folder):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name: str, column_name: str) -> dict:
        arrow_table = pq.read_table(f"{given_folder}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column


@pytest.fixture(scope="module")
def texts(column) -> dict[int, str]:
    return column("documents", "text")


@pytest.mark.parametrize("name", ["chat_perspectives", "archived_pages"])
def test_queries_match_equivalent_sql(spark, given_folder, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(spark, given_folder), statement, given_folder
    )


def test_quality_verdicts(spark, given_folder, texts, column):
    verdicts_df = queries.quality_verdicts(spark, given_folder)
    assert_rows_equal(
        verdicts_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_counts(texts[doc_id])) for doc_id in texts],
    )
    labels = column("labels", "quality")
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_site_aware_quality(spark, given_folder, column):
    predictions = dict(
        queries.site_aware_quality(spark, given_folder)
        .select("doc_id", "kept")
        .collect()
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in column("labels", "quality").items()
            ]
        )
        > 0.98
    )


def test_simhash_components(spark, given_folder, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in expected_components(list(texts.items()))
    ]
    assert_rows_equal(queries.simhash_components(spark, given_folder), expected)


def test_language_model_scores(spark, given_folder, texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    }
    model = ReferenceNgramModel(
        text for doc_id, text in texts.items() if not is_held_out[doc_id]
    )
    actual = queries.language_model_scores(spark, given_folder).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual[::5]:
        tokens = model.tokens(text := texts[row.doc_id])
        in_vocab_count = sum(model.counts[token,] > 0 for token in tokens)
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(tokens),
            in_vocab_count,
            model.total,
        )
        assert row.base_score == pytest.approx(model.score(text, 1))
        assert row.score == pytest.approx(model.score(text, 3), abs=0.05 * len(tokens))
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_toxicity_scores(spark, given_folder, column):
    labels = column("labels", "toxic")
    held_out_rows = (
        queries.toxicity_scores(spark, given_folder).filter("held_out").collect()
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in held_out_rows
                if row.doc_id in labels
            ]
        )
        > 0.95
    )


def test_pipeline_stages_handle_empty_input(spark, given_folder):
    docs_df = read_table(spark, given_folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, given_folder)
        assert docs_df.collect() == []
