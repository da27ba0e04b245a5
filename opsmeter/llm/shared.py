"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from opsmeter.session import shared_dir

# Where tables go whose user removes them when done; None keeps them.
_FOLDER: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Later steps then neither repeat its work nor depend on the executors that
    did it.  Within ``scratch`` the table lives as long as that block.
    """
    path = shared_dir(frame.sparkSession, name)
    if folder := _FOLDER.get():
        path = f"{folder}/{path.rsplit('/', 1)[-1]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """A block's result, which outlives its other tables."""

    def __init__(self, outer: str | None) -> None:
        self.outer = outer

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Store a table beyond the end of the block."""
        inner = _FOLDER.set(self.outer)
        try:
            return stored(frame, name)
        finally:
            _FOLDER.reset(inner)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Tables stored in this block are removed at its end, but for those it keeps.

    What the block returns must not read any of the others any more.
    """
    folder = shared_dir(spark, "scratch")
    outer = _FOLDER.get()
    before = _FOLDER.set(folder)
    try:
        yield Scratch(outer)
    finally:
        _FOLDER.reset(before)
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
