"""Run this package's array code inside Spark tasks."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import tesoura

_sent: set[str] = set()
_remembered: list = []
_last_step: list[str] = []


def remembered(function: Callable) -> Callable:
    """Keep the last result for later tasks of the same step, as a tokenizer; a worker that turns to another step drops it."""
    cached = lru_cache(maxsize=1)(function)
    _remembered.append(cached)
    return cached


def make_room(step: str) -> None:
    """Give back what a worker still holds from earlier tasks: Spark uses workers again, and theirs is the executor's memory."""
    if _last_step != [step]:
        for cached in _remembered:
            cached.cache_clear()
        _last_step[:] = [step]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, so that nothing has to be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    root = Path(tesoura.__file__).resolve().parent
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tesoura-code-")), "tesoura_code.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    context.addPyFile(path)
    _sent.add(context.applicationId)


def map_batches(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the tasks."""
    send_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(step.__module__)
        yield from step(batches)

    return df.mapInArrow(run, schema)
