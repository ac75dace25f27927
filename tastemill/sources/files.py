"""Folder and small-file utilities for any file system Spark is configured for (HDFS, S3, local)."""

import copy
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(raw_path).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def subfolder(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        child = copy.copy(self)
        child.path = self.path_of(name)
        return child

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        folder_path = self._hadoop_path(self.path)
        if not self._files.exists(folder_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder_path)
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def make(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder or file to a path that doesn't exist yet."""
        target_path = self._hadoop_path(target.path)
        self._files.mkdirs(target_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path(self.path), target_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _delete(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._entry(name))


class TemporaryFolder(Folder):
    """A uniquely named folder created under ``parent``.

    It is deleted when the application exits, unless :meth:`remove` is called first.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tastemill-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)


class StagingArea:
    """The staging folder from which one commit's tables are published to ``<root>/<table>``.

    With ``full_overwrite``, a staged table replaces the entire published table. Otherwise it is
    published one entry (file or bucket) at a time.
    """

    # Maps each table path to the last commit this process published there and the paths it has
    # published since the last commit by another writer. Only these paths are deleted on overwrite.
    _published: dict[str, tuple[str, set[str]]] = {}

    def __init__(self, root: Folder, name: str):
        self.name, self._root = name, root
        self.folder = root.subfolder(f"_staged/{name}")

    @staticmethod
    def leftovers(root: Folder, active_commits: Collection[str]) -> list[str]:
        """Return the paths of retired folders and of staging folders not in ``active_commits``."""
        retired = root.subfolder("_retired")
        staged = root.subfolder("_staged")
        orphaned = (name for name in staged.names() if name not in active_commits)
        return [*map(retired.path_of, retired.names()), *map(staged.path_of, orphaned)]

    @contextmanager
    def discarded_on_failure(self) -> Iterator[None]:
        """Wrap writes to a new staging folder, deleting it if the block raises."""
        try:
            yield
        except BaseException:
            self.discard()
            raise

    def discard(self) -> None:
        """Delete the staging folder, which must have been created by the caller."""
        self.folder._delete()

    def _waiting(self, table: str, full_overwrite: bool) -> list[str]:
        if full_overwrite:
            return [table] if self.folder.has(table) else []
        return [
            f"{table}/{entry}"
            for entry in _list_data_entries(self.folder.subfolder(table))
        ]

    def current(
        self, table: str, full_overwrite: bool, entries: Sequence[str] | None
    ) -> list[Folder]:
        """Resolve the current read locations of a committed table or its existing ``entries``."""
        pending = set(self._waiting(table, full_overwrite))
        base = (self.folder if table in pending else self._root).subfolder(table)
        if entries is None and pending <= {table}:
            return [base]
        staged = self.folder.subfolder(table)
        if entries is None:
            entries = sorted({*_list_data_entries(base), *_list_data_entries(staged)})
        candidates = (
            (staged if f"{table}/{e}" in pending else base).subfolder(e)
            for e in entries
        )
        return [entry for entry in candidates if entry.exists()]

    def complete(
        self, table: str, full_overwrite: bool, owned_paths: Collection[str] = ()
    ) -> list[str]:
        """Move pending paths into place and return them. Replaced data is deleted if covered by
        ``owned_paths``, otherwise moved to ``_retired``. Safe to retry after any interruption.
        """
        pending = self._waiting(table, full_overwrite)
        for path in pending:
            target = self._root.subfolder(path)
            if table in owned_paths or path in owned_paths:
                target._delete()
            elif target.exists():
                target.move_to(self._root.subfolder(f"_retired/{self.name}/{path}"))
            self.folder.subfolder(path).move_to(target)
        return pending

    def publish(self, table: str, full_overwrite: bool, follows: str | None) -> None:
        """:meth:`complete` a table staged by this process; ``follows`` is its previous commit."""
        last_commit, owned_paths = self._published.get(
            self._root.path_of(table), ("", set())
        )
        owned_paths = owned_paths if last_commit == follows else set()
        owned_paths.update(self.complete(table, full_overwrite, owned_paths))
        self._published[self._root.path_of(table)] = self.name, owned_paths


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
