"""Tests for the site-aware quality classifier, using synthetic sites and text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.llm.site_quality import (
    classify,
    estimate_prior_strength,
    split_host_and_path,
    with_site_priors,
)
from tests.llm.helpers import prose, table, with_edge_case_rows
from tests.llm.test_quality_rules import make_low_quality_text


def make_pages_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), url=pa.string())


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.A.example/en/1?x=/y/",
        "http://b.example/top",
        "not a url",
        None,
    ]
    parsed_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *split_host_and_path("url")
    )
    assert parsed_df.collect() == [
        ("a.example", "en"),
        ("b.example", ""),
        (None, None),
        (None, None),
    ]


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 4000)
    good_counts = rng.binomial(sizes, rng.beta(9, 3, len(sizes))).astype(float)
    groups_df = spark.createDataFrame(pa.table({"n": sizes, "good": good_counts}))
    assert estimate_prior_strength(groups_df, []) == pytest.approx(12, rel=0.1)


def test_small_sites_shrink_toward_prior_more_than_large_sites(spark):
    sites = [
        ("good", "a", 300, 0.98),
        ("good", "ads", 100, 0.2),
        ("spam", "a", 200, 0.05),
    ]
    sites += [("fine", "a", 300, 0.95), ("tiny", "a", 1, 0.05), ("spam", "new", 1, 0.9)]
    rows = [
        (host, path, text_score)
        for host, path, n, text_score in sites
        for _ in range(n)
    ]
    scored_df = spark.createDataFrame(rows, "host string, path string, own double")
    actual = {
        (row.host, row.path): row
        for row in with_site_priors(scored_df).distinct().collect()
    }
    global_prior = (sum(row[2] for row in rows) + 1) / (len(rows) + 2)
    assert actual["tiny", "a"].prior == pytest.approx(global_prior)
    assert (
        actual["spam", "a"].host_quality
        < 0.1
        < 0.3
        < actual["tiny", "a"].host_quality
        < global_prior
    )
    assert actual["spam", "new"].prior < 0.1
    assert actual["good", "ads"].prior < 0.3 < 0.9 < actual["good", "a"].prior


def test_classifies_unlabelled_documents_using_site_priors(spark):
    rows = [
        (doc_id, text, "http://good.example/a/")
        for doc_id, text in with_edge_case_rows(map(prose, range(80)))
    ]
    rows += [
        (doc_id, make_low_quality_text(doc_id), "http://spam.example/a/")
        for doc_id in range(100, 160)
    ]
    rows += [(200, prose(5), "http://spam.example/a/"), (201, prose(201), None)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(40), *range(100, 130)]]
    labels_df = make_labels_df(
        spark, [*labels, labels[0], (None, 1), (41, None), (999, 0)]
    )
    predictions = classify(
        make_pages_df(spark, rows), labels_df, *split_host_and_path("url")
    ).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.quality <= 1 for row in predictions
    )
    assert all(predictions_by_id[doc_id].kept for doc_id in [*range(40, 80), 201])
    assert not any(predictions_by_id[doc_id].kept for doc_id in range(130, 160))
    assert (
        predictions_by_id[200].own == predictions_by_id[5].own
        and predictions_by_id[200].quality < predictions_by_id[5].quality
    )


def test_handles_empty_labels_and_documents(spark):
    site_columns = F.col("url"), F.col("url")
    predictions_df = classify(
        make_pages_df(spark, [(1, prose(1), "a"), (2, None, "b")]),
        make_labels_df(spark, []),
        *site_columns
    )
    assert [row.quality for row in predictions_df.collect()] == pytest.approx(
        [0.5, 0.5]
    )
    assert (
        classify(
            make_pages_df(spark, []), make_labels_df(spark, [(1, 1)]), *site_columns
        ).collect()
        == []
    )
