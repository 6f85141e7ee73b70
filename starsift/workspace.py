"""Helpers for keeping intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/starsift-{uuid.uuid4().hex}"
        Location(spark, folder).make_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = _unique_scratch_location(spark)
    folder.make_temporary_folder()
    return folder.path


@contextmanager
def brief_folder(spark: SparkSession) -> Iterator[str]:
    """Like ``create_scratch_folder``, but delete the folder when the ``with`` block exits."""
    folder = _unique_scratch_location(spark)
    cleanup = folder.make_temporary_folder()
    try:
        yield folder.path
    finally:
        cleanup()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it in a plan that reads it multiple times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which is compact and supports column pruning."""
    path = f"{create_scratch_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _unique_scratch_location(spark: SparkSession) -> Location:
    return Location(spark, get_shared_folder(spark)) / f"starsift-{uuid.uuid4().hex}"
