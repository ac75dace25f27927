from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastemill import scratch
from tastemill.scratch import materialise, scratch_scope, get_shared_root
from tastemill.session import map_concurrently
from tastemill.sources import store as store_module
from tastemill.sources.files import Folder, StagingArea
from tastemill.sources.store import Append, LookupLayout, Replace, Store, Upsert
from tests.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key bigint, value string"
    ).coalesce(1)


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def read_raw_rows(store: Store, name: str) -> list[dict]:
    """Read a table's Parquet files directly with PyArrow, as an external client would."""
    return pq.read_table(
        to_local_path(store.root.path_of(name)), columns=["key", "value"]
    ).to_pylist()


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 200)


def test_replace_removes_previous_table_version(store, rows):
    store.commit({"t": Replace(rows((1, "old")))})
    store.commit({"t": Replace(rows((2, "new")))})
    assert_rows_equal(Store(store.spark, store.root.path).read("t"), [(2, "new")])
    assert_rows_equal(read_raw_rows(store, "t"), [(2, "new")])
    assert (
        len(list(to_local_path(store.root.path).rglob("*.parquet"))) == 1
        and not store.superseded()
    )


def test_replace_archives_data_written_by_other_processes(store, rows, monkeypatch):
    rows((0, "foreign")).write.parquet(store.root.path_of("t"))
    store.commit({"t": Replace(rows((1, "earlier run")))})
    monkeypatch.setattr(StagingArea, "_published", {})
    store.commit({"t": Replace(rows((2, "new")))})
    assert_rows_equal(read_raw_rows(store, "t"), [(2, "new")])
    superseded_df = store.spark.read.parquet(
        *(f"{folder}/t" for folder in store.superseded())
    )
    assert_rows_equal(superseded_df, [(0, "foreign"), (1, "earlier run")])


@pytest.mark.parametrize("renames", [0, 2])
def test_interrupted_commit_is_visible_and_completed_on_resume(
    store, rows, small_buckets, monkeypatch, renames
):
    old, new = ([(key, value) for key in range(9)] for value in ("old", "new"))
    store.commit({"a": Replace(rows(*old)), "b": Replace(rows(*old))})
    store.commit({"b": Upsert(rows(*old), ["key"])})
    original_move_to = Folder.move_to
    allowed_renames = iter(range(renames))

    def move_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("made to fail")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store_module, "BYTES_PER_BUCKET", 1 << 20)
        patch.setattr(Folder, "move_to", move_or_fail)
        store.commit(
            {"a": Replace(rows(*new)), "b": Upsert(rows(*new), ["key"])}, {"run": 2}
        )
    assert_rows_equal(store.read("a").union(store.read("b")), new * 2)
    assert store.resume("run") == 2
    assert_rows_equal(read_raw_rows(store, "a") + read_raw_rows(store, "b"), new * 2)


def test_failed_commit_publishes_no_tables_or_progress_markers(store, rows):
    store.commit({"a": Replace(rows((1, "old")))}, {"run": 1})
    failing_df = rows((1, "x")).withColumn(
        "value", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        store.commit(
            {"a": Replace(rows((1, "new"))), "b": Replace(failing_df)}, {"run": 2}
        )
    assert (store.tables(), store.mark("run")) == (["a"], 1)
    assert_rows_equal(store.read("a"), [(1, "old")])


def test_concurrent_commits_to_different_tables_are_not_lost(spark, store, rows):
    def commit_table(name):
        Store(spark, store.root.path).commit({name: Replace(rows((1, name)))})

    map_concurrently(spark, commit_table, "abcd")
    assert store.tables() == list("abcd")


def test_upsert_updates_and_deletes_with_null_safe_key_matching(store, rows):
    store.commit({"t": Replace(rows((1, "a"), (2, "b"), (3, "c"), (None, "n")))})
    changes_df = rows((1, "A"), (2, None), (4, "D"), (None, "N"))
    store.commit({"t": Upsert(changes_df, ["key"], remove_if=F.isnull("value"))})
    assert_rows_equal(store.read("t"), [(1, "A"), (3, "c"), (4, "D"), (None, "N")])
    keys_df = rows((2, ""), (3, ""), (None, "")).select("key")
    assert_rows_equal(store.read("t", matching=keys_df), [(3, "c"), (None, "N")])


def test_repeated_commits_leave_one_row_per_key_and_no_stale_files(
    store, rows, small_buckets
):
    store.commit({"keyed": Replace(rows((0, "seed"), (9, "seed")))})
    for version in range(1, 7):
        changes_df = rows((version % 4, None if version % 4 == 0 else f"v{version}"))
        store.commit(
            {
                "log": Append(changes_df),
                "keyed": Upsert(changes_df, ["key"], F.isnull("value")),
            }
        )
    assert len(read_raw_rows(store, "log")) == store.read("log").count() == 6
    for table in (store.read("keyed"), read_raw_rows(store, "keyed")):
        assert_rows_equal(table, [(1, "v5"), (2, "v6"), (3, "v3"), (9, "seed")])
    assert store.superseded() == []


def test_upsert_rewrites_only_affected_buckets(spark, store, rows):
    df = spark.range(2000).selectExpr("id AS key", "'old' AS value")
    store.commit({"t": Replace(df, LookupLayout("key"))})
    files_before = set(store.read("t").inputFiles())
    store.commit({"t": Upsert(rows((7, "new")), ["key"])})
    assert (
        len(files_before) == 16
        and len(files_before - set(store.read("t").inputFiles())) == 1
    )
    assert_rows_equal(
        store.read("t").groupBy("value").count(), [("new", 1), ("old", 1999)]
    )
    assert store.read("t", matching=df.select("key").limit(0)).isEmpty()


def test_invalid_table_operations_are_rejected(store, rows):
    store.commit({"t": Upsert(rows((1, "a")), ["key"]), "log": Append(rows((1, "a")))})
    with pytest.raises(ValueError, match="key"):
        store.commit({"t": Append(rows((1, "a")))})
    with pytest.raises(ValueError, match="schema"):
        store.commit({"t": Upsert(rows((1, "a")).drop("value"), ["key"])})
    with pytest.raises(ValueError, match="lookups"):
        store.lookup("log", 1)
    with pytest.raises(LookupError):
        store.read("missing")


def test_lookup_reads_one_bucket(spark, store):
    df = spark.range(2000).selectExpr("id % 500 + 8589934592 AS key", "id AS value")
    store.commit({"t": Replace(df, LookupLayout.sized("key", 2000))})
    result_df = store.lookup("t", 2**33 + 7)
    assert_rows_equal(result_df.select("value"), [(7,), (507,), (1007,), (1507,)])
    assert len(result_df.inputFiles()) == 1
    assert (
        len(list(to_local_path(store.root.path_of("t")).glob("lookup_bucket=*"))) == 16
    )
    assert LookupLayout.sized("key", 10**12).buckets == 20_000


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = map_concurrently(spark, materialise, [spark.range(3)])
        inner_file = to_local_path(inner_df.inputFiles()[0])
        assert inner_file.exists() and inner_file.is_relative_to(
            to_local_path(get_shared_root(spark))
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(scratch, "_local_root", "/only/on/this/machine")

    class UnconfiguredSession:
        master, conf = "yarn", {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(UnconfiguredSession())
