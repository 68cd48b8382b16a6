"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import state_root


def _new_folder(spark: SparkSession) -> str:
    return f"{state_root(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared state folder and read it back.

    This cuts the lineage: later jobs read files that survive a lost executor
    instead of computing the rows again.
    """
    return _written(df, _new_folder(df.sparkSession))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` whose tables go when the block ends.

    For large steps on the way to a result. Whatever is read after the block
    must have been stored elsewhere by then.
    """
    folder = _new_folder(spark)
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
