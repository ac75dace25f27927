"""Tests for export connector calls. The connectors are mocked, so no live data store is needed."""

import sys

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tastemill.plans import exchange
from tastemill.sources.external import DocumentDatabase, DocumentFolder, SearchIndex
from tastemill.sources.store import Replace
from tests.compare import assert_rows_equal

# Both endpoints are placeholders.
DATABASE = DocumentDatabase(
    "mongodb://documents.invalid", "shows", options={"maxBatchSize": "64"}
)
SEARCH_INDEX = SearchIndex(
    "search.invalid:9200", "items", options={"es.http.timeout": "5m"}
)


@pytest.fixture
def connectors(monkeypatch):
    """Mock connector I/O by recording writes per collection or index and returning them on read."""
    recorded_writes = {}
    original_save = DataFrameWriter.save
    original_load = DataFrameReader.load

    def mock_save(writer, path=None, **options):
        if path is not None:
            return original_save(writer, path, **options)
        recorded_writes[options.get("collection") or options["es.resource"]] = (
            writer._df,
            options,
        )

    def mock_load(reader, path=None, **options):
        if path is not None:
            return original_load(reader, path, **options)
        return recorded_writes[options["collection"]][0]

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    return recorded_writes


def test_file_export_overwrites_only_target_collection(spark, store, tmp_path):
    export_dir = tmp_path / "served"
    for collection in ("popularity", "accounts"):
        spark.range(3).write.json(str(export_dir / collection))
    target = DocumentFolder(str(export_dir), options={"compression": "gzip"})
    for item in (1, 2**60 + 1):
        store.commit(
            {"popularity": Replace(spark.range(item, item + 1).toDF("item_id"))}
        )
        assert exchange.run_result_export(spark, store.root.path, target) == [
            "popularity"
        ]
    exported_df = spark.read.json(str(export_dir / "popularity"))
    assert_rows_equal(exported_df, [(2**60 + 1,)])
    assert all(file.endswith(".json.gz") for file in exported_df.inputFiles())
    assert spark.read.json(str(export_dir / "accounts")).count() == 3
