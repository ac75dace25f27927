"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing that a job needs later lives only on an executor, so losing one costs no more than the
stages since the last written table.
"""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.files import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_root: str | None = None
_application_folders: dict[str, TemporaryFolder] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


class SharedFolderNotConfiguredError(RuntimeError):
    """Raised when the session has no shared folder configured for intermediate results."""


def set_local_root(folder: str | None) -> None:
    """Set the fallback scratch root for local-mode sessions with no checkpoint directory."""
    global _local_root
    _local_root = folder


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root folder shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if _local_root and sc.master.split("[")[0] == "local":
        return _local_root
    raise SharedFolderNotConfiguredError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, get_shared_root(spark)
            )
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up when the current scope or the application ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return folder.path_of(f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate results of a job or a micro-batch when it ends."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def iterate(spark: SparkSession, step: Callable[[T], T], state: T, times: int) -> T:
    """Apply ``step`` to ``state`` for ``times`` iterations.

    Each iteration's scratch data is deleted once the next one finishes, so every table in the
    state that ``step`` returns must have been materialised by that same call.
    """
    parent_folder = _scope_folder.get() or _get_application_folder(spark)
    previous_folder = None
    for _ in range(times):
        folder = TemporaryFolder(spark, parent_folder.path)
        token = _scope_folder.set(folder)
        try:
            state = step(state)
        finally:
            _scope_folder.reset(token)
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return state


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup when each query ends, instead of at a later garbage collection.

    Safe for concurrent use: the last thread to exit restores the original setting.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimiser the actual size of
    the result instead of an estimate. Shuffle files from the write are deleted immediately.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    with shuffles_removed(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialise_sequentially(frames: Iterable[DataFrame]) -> DataFrame:
    """Materialise and union ``frames``, with only one frame's shuffle files on disk at a time."""
    return reduce(DataFrame.union, map(materialise, frames))
