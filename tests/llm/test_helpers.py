"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import lookups
from tastemill.llm.corpus import sample_labels
from tastemill.llm.expressions import prefix_sums
from tastemill.llm.ordering import running_total
from tastemill.llm.words import Words, xxh64
from tests.llm.helpers import sort_rows, split_words


def test_xxh64_matches_reference_across_span_lengths():
    content = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    lengths = np.arange(80)
    expected = [
        xxhash.xxh64_intdigest(content[100 - n :].tobytes(), 42) for n in lengths
    ]
    assert xxh64(content, 100 - lengths, lengths).view(np.uint64).tolist() == expected


@given(st.lists(st.text("aZé😀 \t\n\x0b\x1c ", max_size=12), min_size=1, max_size=6))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    decoded_words = [
        words.content[i : i + n].tobytes().decode()
        for i, n in zip(words.starts, words.lengths)
    ]
    actual = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_words(text, lower=True) for text in texts]


def test_prefix_sums_across_array_lengths(spark):
    arrays = [list(range(3, 3 + n)) for n in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    actual = [row[0] for row in df.select(prefix_sums(F.col("numbers"))).collect()]
    assert actual == [list(accumulate(array)) for array in arrays]


def test_running_total_is_correct_when_hot_key_spans_partitions(spark):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 7, id % 50 - 20) AS key", "id", "id % 5 AS n"
    )
    totals_df = running_total(df, [F.col("key"), F.col("id")], F.col("n"))
    actual = sorted(totals_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row.before for row in actual] == list(
        accumulate((r.n for r in actual), initial=0)
    )[:-1]
    assert len({row.task for row in actual if row.key == 7}) > 1


def test_sparse_left_join_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    df = spark.range(400).selectExpr("nullif(id, 8) AS key")
    lookup_df = df.filter("key IS NULL OR key % 4 = 0").withColumn("hit", F.lit(True))
    expected = [(None if i == 8 else i, i % 4 == 0 or None) for i in range(400)]
    actual = lookups.sparse_left_join(df, lookup_df, ["key"]).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(3000).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS toxic"
    )
    sample, repartitioned = (
        sample_labels(labels_df.repartition(n), "toxic", 50).collect() for n in (1, 5)
    )
    assert len(sample) == 50 and sorted(sample) == sorted(repartitioned)
    assert all(row.label == row.doc_id % 3 for row in sample)
