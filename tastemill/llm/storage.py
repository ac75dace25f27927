"""Files that tasks write and read themselves, in storage that all executors share."""

import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location as Hadoop spells it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def create(folder: str, name: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """The location of a new file, and a stream to it.

    The name is made unique, so attempts of one task can't disturb each other. A task hands the
    location back as its result, and a file that no result names is a lost attempt's leftover.
    """
    uri = f"{folder}/{name}-{uuid.uuid4().hex}{suffix}"
    system, path = _resolve_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    return uri, system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_ranges(uri: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


def map_or_read_file(uri: str) -> pa.Buffer:
    """A file's bytes: memory-mapped if the storage is mounted, else fetched in one read."""
    system, path = _resolve_uri(uri)
    mounted = isinstance(system, fs.LocalFileSystem)
    with pa.memory_map(path) if mounted else system.open_input_file(path) as file:
        return file.read_buffer()
