"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources import filesystem

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_TO_FREE: ContextVar[list[Scratch]] = ContextVar("scratch_to_free")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output folder."""
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, so that multiple consumers share one pass over the data.

    Use :class:`Scratch` instead for iterative algorithms.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as soon as each action ends instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, original_value)


class Scratch:
    """Store one job's intermediate tables as Parquet in a new subfolder of the shared folder.

    A checkpoint inherits the size estimate of its plan. With iterative self-joins, that estimate is squared on
    every iteration until query planning hangs. Reading a table back resets the estimate to the size of its files.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = new_run_folder(spark, job)
        self._paths: dict[DataFrame, str] = {}
        _SCRATCH_TO_FREE.get([]).append(self)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` and read it back. The earlier table ``replacing`` is deleted and must not be read again."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        if replacing is not None:
            self.discard(replacing)
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files backing ``tables``. Only tables returned by :meth:`store` can be deleted."""
        for table in tables:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self._spark, self._paths.pop(table)
            )
            fs.delete(hadoop_path, True)

    def discard_all(self) -> None:
        self.discard(*self._paths)


@contextmanager
def scratch_freed() -> Iterator[None]:
    """On exit, delete the tables of every :class:`Scratch` created in the block. Write all results before exiting.

    An operator's result is lazy and may still need its intermediate tables, so the operator cannot delete them itself.
    """
    scratch_spaces: list[Scratch] = []
    token = _SCRATCH_TO_FREE.set(scratch_spaces)
    try:
        yield
    finally:
        _SCRATCH_TO_FREE.reset(token)
        for scratch in scratch_spaces:
            scratch.discard_all()
