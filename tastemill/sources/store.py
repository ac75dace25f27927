"""Atomic multi-table commits, so that a job that fails before committing changes nothing.

A table is a folder ``<root>/<name>`` of plain Parquet or JSON containing only its current rows,
so any client can read it. Spark first writes all changes under ``_staged``. Creating a small
marker file in ``_commits`` is the commit point; the file also stores progress markers such as a
stream's last batch id. Finally, the staged folders are renamed into place. If that is interrupted,
a :class:`Store` still reads the committed state, and the table's next writer finishes the renames.

Replaced data is deleted if this process wrote it. Otherwise it is moved to ``_retired`` for a
retention policy to clean up. Each table supports one writer at a time.
"""

import json
import math
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.scratch import new_scratch_path, scratch_scope, shuffles_removed
from tastemill.session import map_concurrently
from tastemill.sources.files import Folder, StagingArea

MIN_LOOKUP_BUCKETS = 16
ROWS_PER_LOOKUP_BUCKET = 50_000_000
# Target bucket size. A keyed table is rebucketed once its buckets average over four times this.
BYTES_PER_BUCKET = 64 << 20

_BUCKET, _REMOVED = "lookup_bucket", "_removed"
_commit_lock = threading.Lock()

ProgressMarker = int | str


class TableNotFoundError(LookupError):
    """Raised when a required table doesn't exist at a location."""

    def __init__(self, location: str, name: str):
        super().__init__(f"{location} holds no table '{name}'")


@dataclass(frozen=True)
class LookupLayout:
    """A layout that hash-partitions rows by an id ``column`` and sorts each file by it."""

    column: str
    buckets: int = MIN_LOOKUP_BUCKETS

    @classmethod
    def sized(cls, column: str, n_rows: int) -> "LookupLayout":
        """Create a layout with enough buckets to keep lookup cost steady as the table grows."""
        return cls(
            column, max(MIN_LOOKUP_BUCKETS, math.ceil(n_rows / ROWS_PER_LOOKUP_BUCKET))
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("int")

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the folder names of the buckets that the rows of ``df`` hash to."""
        bucket_ids = (
            df.select(self._bucket()).distinct().collect()
            if self.buckets > 1
            else [(0,)]
        )
        return [f"{_BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer partitioned by bucket. Rebalancing lets AQE split skewed buckets."""
        bucketed_df = df.withColumn(_BUCKET, self._bucket())
        sorted_df = bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, self.column
        )
        return sorted_df.write.partitionBy(_BUCKET)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. Setting a ``layout`` enables :meth:`Store.lookup`."""

    rows: DataFrame
    layout: LookupLayout | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows`` by key, deleting the keys for which ``remove_if`` is true.

    ``rows`` must have one row per key. The table is bucketed by the first key column, and only
    the affected buckets are read and rewritten.
    """

    rows: DataFrame
    key: Sequence[str]
    remove_if: Column | None = None


TableChange = Replace | Append | Upsert


@dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in the commit marker. ``staging`` and ``marks`` name the staging folder and
    progress markers of its last change; ``whole`` is true if that change was a full overwrite.
    """

    schema: dict
    format: str = "parquet"
    layout: dict | None = None
    key: list[str] = field(default_factory=list)
    bytes: int = 0
    staging: str = ""
    whole: bool = True
    marks: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Store:
    """A transactional store of published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = self.root.subfolder("_commits")
        self._last_read: dict | None = None

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(self._marker()["tables"])

    def is_keyed(self, name: str) -> bool:
        """Return whether the table exists and has had an upsert since it was last replaced."""
        return name in self.tables() and bool(self._table(name).key)

    def mark(
        self, name: str, default: ProgressMarker | None = None
    ) -> ProgressMarker | None:
        """Return the last committed value of a progress marker."""
        return self._marker()["marks"].get(name, default)

    def resume(
        self, mark_name: str, default: ProgressMarker | None = None
    ) -> ProgressMarker | None:
        """Finish any interrupted commit, then return :meth:`mark`. For the job that sets it."""
        self._move_in(
            name for name in self.tables() if mark_name in self._table(name).marks
        )
        return self.mark(mark_name, default)

    def superseded(self) -> list[str]:
        """Return folders that no table references, including running jobs' uncommitted output."""
        active_commits = {self._table(name).staging for name in self.tables()}
        return StagingArea.leftovers(self.root, active_commits)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the current state of a table. The DataFrame is invalid once the table changes.

        ``matching`` contains key columns and filters the result to those keys, including nulls. If
        it contains the table's bucketing column, only the buckets for those keys are read.
        """
        table = self._table(name)
        if matching is None:
            return self._scan(name, table)
        can_prune = table.layout and table.layout["column"] in matching.columns
        matching = matching.to(
            StructType([table.struct[c] for c in matching.columns]).toNullable()
        )
        buckets = (
            LookupLayout(**table.layout).folders_of(matching) if can_prune else None
        )
        return _null_safe_join(self._scan(name, table, buckets), matching, "left_semi")

    def lookup(self, name: str, key: int) -> DataFrame:
        """Return the rows for one id, reading only the pages of its bucket that contain it."""
        layout = self._table(name).layout
        if layout is None:
            raise ValueError(f"table '{name}' isn't laid out for lookups")
        key_df = self.spark.range(1, numPartitions=1).select(
            F.lit(key).alias(layout["column"])
        )
        return self.read(name, key_df).filter(F.col(layout["column"]) == key)

    def commit(
        self,
        changes: Mapping[str, TableChange],
        marks: Mapping[str, ProgressMarker] | None = None,
    ) -> None:
        """Stage all changes, then commit them atomically with the progress markers."""
        staging, marks = StagingArea(self.root, uuid.uuid4().hex), dict(marks or {})

        def stage_table(name: str) -> dict:
            table = self._write(name, changes[name], staging.folder.subfolder(name))
            return asdict(replace(table, staging=staging.name, marks=list(marks)))

        with staging.discarded_on_failure(), shuffles_removed(self.spark):
            tables = dict(
                zip(changes, map_concurrently(self.spark, stage_table, changes))
            )
            self._move_in(set(changes) & set(self.tables()))
        previous = self._record(tables, marks)["tables"]
        for name, table in tables.items():
            staging.publish(
                name, table["whole"], follows=previous.get(name, {}).get("staging")
            )
        staging.discard()

    def _record(self, tables: dict, marks: dict) -> dict:
        """Write the next commit marker and return the previous one."""
        with _commit_lock:
            while True:
                latest = self._marker()
                marker = {
                    "number": latest["number"] + 1,
                    "tables": latest["tables"] | tables,
                    "marks": latest["marks"] | marks,
                }
                file_name = _commit_file_name(marker["number"])
                if self._commits.create_text(file_name, json.dumps(marker)):
                    return latest
                if not self._commits.has(file_name):
                    raise OSError(
                        f"could not create {self._commits.path_of(file_name)}"
                    )

    def _move_in(self, names: Iterable[str]) -> None:
        for name in names:
            table = self._table(name)
            StagingArea(self.root, table.staging).complete(name, table.whole)

    def _marker(self) -> dict:
        """Return the latest commit marker, listing the folder once and then probing by number."""
        marker = self._last_read or {"number": 0, "tables": {}, "marks": {}}
        number = marker["number"]
        if self._last_read is None:
            stems = (name.removesuffix(".json") for name in self._commits.names())
            number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while self._commits.has(_commit_file_name(number + 1)):
            number += 1
        if number > marker["number"]:
            marker = json.loads(self._commits.read_text(_commit_file_name(number)))
        self._last_read = marker
        return marker

    def _table(self, name: str) -> _TableMetadata:
        entry = self._marker()["tables"].get(name)
        if entry is None:
            raise TableNotFoundError(self.root.path, name)
        return _TableMetadata(**entry)

    def _scan(
        self, name: str, table: _TableMetadata, buckets: Sequence[str] | None = None
    ) -> DataFrame:
        folders = StagingArea(self.root, table.staging).current(
            name, table.whole, buckets
        )
        paths = [folder.path for folder in folders]
        schema = table.struct
        df = self.spark.read.load(
            paths, format=table.format, schema=schema, mode="FAILFAST"
        )
        return df.select(*schema.names)

    def _write(self, name: str, change: TableChange, target: Folder) -> _TableMetadata:
        """Write a change to a new folder and return the updated table metadata."""
        df = change.rows
        if isinstance(change, Replace):
            writer = change.layout.writer(df) if change.layout else df.write
            writer.options(**change.options).save(target.path, format=change.format)
            layout = change.layout and asdict(change.layout)
            return _TableMetadata(
                df.schema.jsonValue(), change.format, layout, bytes=target.size()
            )

        exists = name in self.tables()
        table = self._table(name) if exists else _TableMetadata(df.schema.jsonValue())
        key = list(change.key) if isinstance(change, Upsert) else []
        if table.key not in ([], key) or (
            table.layout and [table.layout["column"]] != key[:1]
        ):
            raise ValueError(
                f"this change doesn't fit the key or the layout of table '{name}'"
            )
        if df.schema.simpleString() != table.struct.simpleString():
            raise ValueError(
                f"{df.schema.simpleString()} isn't the schema of table '{name}'"
            )
        if isinstance(change, Upsert):
            return self._rewrite_buckets(name, replace(table, key=key), change, target)
        df.write.save(target.path, format=table.format)
        return replace(table, whole=not exists, bytes=table.bytes + target.size())

    def _rewrite_buckets(
        self, name: str, table: _TableMetadata, change: Upsert, target: Folder
    ) -> _TableMetadata:
        is_removed = F.lit(False) if change.remove_if is None else change.remove_if
        unchanged_bytes = 0
        with scratch_scope(self.spark):
            changes_folder = Folder(self.spark, new_scratch_path(self.spark, "changes"))
            df = change.rows.withColumn(_REMOVED, is_removed)
            df.write.parquet(changes_folder.path)
            # Read through the store's session, because AQE is disabled in a stream's session.
            df = self.spark.read.schema(df.schema).parquet(changes_folder.path)
            n_buckets = math.ceil(
                (table.bytes + changes_folder.size()) / BYTES_PER_BUCKET
            )
            full_overwrite = (
                table.layout is None or n_buckets > 4 * table.layout["buckets"]
            )
            layout = (
                LookupLayout(table.key[0], n_buckets)
                if full_overwrite
                else LookupLayout(**table.layout)
            )
            affected_buckets = None if full_overwrite else layout.folders_of(df)
            if name in self.tables():
                existing_df = self._scan(name, table, affected_buckets)
                unchanged_df = _null_safe_join(
                    existing_df, df.select(*table.key), "left_anti"
                )
                df = df.unionByName(unchanged_df, allowMissingColumns=True)
            df = df.filter(f"{_REMOVED} IS NOT TRUE").drop(_REMOVED)
            layout.writer(df).save(target.path, format=table.format)
        if not full_overwrite:
            # A bucket whose rows were all deleted must still be replaced, so stage an empty folder.
            for bucket in affected_buckets:
                target.subfolder(bucket).make()
            old_buckets = StagingArea(self.root, table.staging).current(
                name, table.whole, affected_buckets
            )
            unchanged_bytes = table.bytes - sum(bucket.size() for bucket in old_buckets)
        return replace(
            table,
            layout=asdict(layout),
            whole=full_overwrite,
            bytes=unchanged_bytes + target.size(),
        )


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys_df`` using null-safe equality."""
    conditions = [F.expr(f"{column} <=> _key_{column}") for column in keys_df.columns]
    return df.join(
        keys_df.toDF(*(f"_key_{column}" for column in keys_df.columns)), conditions, how
    )
