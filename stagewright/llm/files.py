"""Access to shared storage from inside Python tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that writes a file atomically, so that task retries are safe."""
    fs, path = _locate(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
