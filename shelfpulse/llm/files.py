"""Streaming file I/O between tasks and shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfpulse.sources import filesystem

_STREAMED_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "gs:", "abfs:", "abfss:")


def can_stream(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can open the files under ``path`` directly."""
    return filesystem.to_qualified_uri(spark, path).startswith(_STREAMED_SCHEMES)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of ``folder`` for use in tasks. Raise if it is not empty, to prevent overwrites."""
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.to_qualified_uri(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once the write completes.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites its own earlier output.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")
