"""Tests for file-writing operators when each task fails after writing and is retried."""

from collections import Counter

from pyspark import TaskContext

from tastemill.llm.archives import reader, writer
from tastemill.llm.ngrams import model
from tests.llm.helpers import make_documents_df, prose
from tests.llm.test_archives import make_pages_df


def fail_first_attempt(write_fn):
    def write_and_fail(*args, **kwargs):
        result = write_fn(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        return result

    return write_and_fail


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        writer, "_write_package", fail_first_attempt(writer._write_package)
    )
    pages_df = make_pages_df(
        spark, [(page_id, "u", prose(page_id)) for page_id in range(12)]
    )
    packages_df = writer.write_packages(pages_df, str(tmp_path / "archives"))
    records_df = reader.read_records(reader.read_index_entries(packages_df))
    assert sorted(row.page_id for row in records_df.collect()) == list(range(12))
    assert len(list(tmp_path.rglob("*.wacz"))) == 2 * packages_df.count()


def test_task_retry_does_not_change_language_model(spark, tmp_path, monkeypatch):
    docs_df = make_documents_df(spark, list(enumerate(map(prose, range(6)))))
    baseline_model = model.train(docs_df, str(tmp_path / "calm"))
    monkeypatch.setattr(model, "_build_shard", fail_first_attempt(model._build_shard))
    retried_model = model.train(docs_df, str(tmp_path / "shaken"))
    assert Counter(retried_model.score(docs_df).collect()) == Counter(
        baseline_model.score(docs_df).collect()
    )
    assert len(list(tmp_path.rglob("*.trie"))) == 3
