"""Tests for each pipeline stage on edge-case rows. The texts and password are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastemill.llm.tokenizing import vocabulary_path
from tests.llm.helpers import sort_rows, prose, table
from tests.llm.test_packing import reference_token_ids

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
ITEM, PASSWORD = prose(50, 40), "n0t-a-real-one"


def make_row(doc_id: int | None, text: str, lang: str = "en") -> tuple:
    return doc_id, text, lang, "web", len(text)


NULLS = (None,) * len(COLUMN_TYPES)
EMPTY = make_row(1, "")
BLANK = make_row(2, " \t\n")
REPEATED = make_row(3, prose(3))
TIED = make_row(3, prose(3), "fr")
COPY = make_row(4, prose(3))
CONTAMINATED_ROW = make_row(5, f"{prose(5, 20_000)} {ITEM}")
SECRET_ROW = make_row(6, f"{prose(6, 20_000)} password = {PASSWORD}")
CLEAN_ROWS = [
    make_row(5, prose(7)),
    make_row(6, prose(8)),
    make_row(None, prose(9)),
    (7, prose(10), *NULLS[2:]),
]
ROWS = [
    NULLS,
    EMPTY,
    BLANK,
    REPEATED,
    REPEATED,
    TIED,
    COPY,
    CONTAMINATED_ROW,
    SECRET_ROW,
    *CLEAN_ROWS,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a benchmark table with duplicate, null and empty items, and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark = pa.table({"item_id": [1, 1, None, 2], "text": [ITEM, ITEM, None, ""]})
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "stage, gone, added",
    [
        (corpus_pipeline.filter_quality, [NULLS, EMPTY, BLANK], []),
        (corpus_pipeline.deduplicate, [NULLS, BLANK, REPEATED, TIED, COPY], []),
        (corpus_pipeline.decontaminate, [CONTAMINATED_ROW], []),
    ],
)
def test_stage_changes_only_expected_rows(spark, folder, tmp_path, stage, gone, added):
    docs_df = table(spark, ROWS, **COLUMN_TYPES)
    output_path = str(tmp_path / "result")
    stage(spark, docs_df, folder).write.parquet(output_path)
    result_df = spark.read.parquet(output_path)

    extra_values = tuple(docs_df.columns[len(COLUMN_TYPES) :])
    expected = (Counter(ROWS) - Counter(gone) + Counter(added)).elements()
    assert result_df.dtypes == docs_df.dtypes
    assert sort_rows(result_df.collect()) == sort_rows(
        row + extra_values for row in expected
    )


def test_pack_stage_preserves_all_tokens(spark, folder):
    chunks = corpus_pipeline.pack(
        spark, table(spark, ROWS, **COLUMN_TYPES), folder
    ).collect()
    token_ids = reference_token_ids([text for _, text, *_ in ROWS], vocabulary_path())
    expected_counts = [
        (doc_id, len(tokens) + 1) for (doc_id, *_), tokens in zip(ROWS, token_ids)
    ]
    actual_counts = [
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    ]
    assert sort_rows(actual_counts) == sort_rows(expected_counts)

    position = 0
    for sequence_id, offset, length in sorted(
        (c.sequence_id, c.offset, c.length) for c in chunks
    ):
        assert (sequence_id, offset) == divmod(
            position, 2048
        ) and offset + length <= 2048
        position += length
    assert position == sum(count for _, count in expected_counts)
