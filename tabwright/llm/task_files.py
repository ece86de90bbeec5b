"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tabwright import filesystem
from tabwright.errors import InvalidInput


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Check that ``path`` is empty or absent, and return its fully qualified URI for tasks to write to."""
    if filesystem.exists(spark, f"{path}/*"):
        raise InvalidInput(f"{path} is not empty.")
    return filesystem.qualify_path(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file, and rename it to ``uri`` on success.

    A failed attempt leaves a hidden temporary file that is never read. A retry writes to the same destination.
    """
    arrow_fs, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
