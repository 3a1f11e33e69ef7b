"""Helpers for running job stages: timing, error context and concurrent execution."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a job fails in the named stage."""

    def __init__(self, name: str, cause: Exception) -> None:
        super().__init__(f"stage '{name}' failed: {cause}")
        self.stage = name


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the duration of a block or decorated function, and wrap any failure in a :class:`StageError`."""
    start_time = time.monotonic()
    try:
        yield
    except StageError:
        raise
    except Exception as error:
        raise StageError(name, error) from error
    log.info("Stage '%s' took %.1f s", name, time.monotonic() - start_time)


@contextmanager
def optional_stage(name: str) -> Iterator[None]:
    """Like :func:`stage`, but log a warning on failure and let the job continue."""
    try:
        with stage(name):
            yield
    except StageError as error:
        log.warning("Going on although %s", error)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small ones do not leave the cluster idle.

    Returns the results in submission order. If a step fails, its error is raised after all other steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
